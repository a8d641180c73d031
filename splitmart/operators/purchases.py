"""A fast path for analyses that only need exposures and purchases.

The outcome mart scans the events twice and shuffles all of them. The purchase ledger scans them
once and keeps only a few percent of the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.functions.money import exact_sum
from splitmart.operators.cleaning import has_event_name
from splitmart.operators.marts import agg_any_flag, is_in_outcome_window
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.skew import lookup
from splitmart.settings import Events

PURCHASE_COLUMNS = {
    "event_ts": "purchase_ts",
    "net_revenue": "net_revenue",
    "price_paid": "paid",
}


def build_purchase_ledger(
    events: DataFrame, event_settings: Events, exposure_event: str
) -> DataFrame:
    """Return exposed users' distinct purchases, with a ``copies`` count and ``exposure_ts``.

    Every exposed user is included, because exposure events produce a row with null purchase columns.
    """
    is_purchase = has_event_name(event_settings.purchase)
    is_exposure = has_event_name(exposure_event)
    purchase_cols = [
        F.when(is_purchase, F.col(old)).alias(new)
        for old, new in PURCHASE_COLUMNS.items()
    ]
    aggregated = cut_lineage(
        events.filter(has_event_name(event_settings.purchase, exposure_event))
        .groupBy("user_id", *purchase_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.when(is_exposure, F.col("event_ts"))).alias("since"),
        )
    )
    exposure = (
        aggregated.groupBy("user_id").agg(F.min("since").alias("exposure_ts")).dropna()
    )
    return lookup(aggregated.drop("since"), exposure, ["user_id"], "inner")


def agg_window_purchases(window_days: int) -> dict[str, Column]:
    """Return aggregate expressions for a user's ledger purchases within the outcome window."""
    in_window = is_in_outcome_window(window_days, "purchase_ts").eqNullSafe(True)
    purchase_count = F.when(in_window, F.col("copies"))
    return {
        "purchased": agg_any_flag(in_window),
        "first_purchase_ts": F.min(F.when(in_window, F.col("purchase_ts"))),
        "purchases": exact_sum(purchase_count),
        "unpriced_purchases": exact_sum(
            F.when(F.isnull("net_revenue"), purchase_count)
        ),
        "exact_revenue": exact_sum(purchase_count * F.col("net_revenue")),
        "exact_paid": exact_sum(purchase_count * F.col("paid")),
    }


def compute_purchase_outcomes(ledger: DataFrame, window_days: int) -> DataFrame:
    """Compute the ``agg_window_purchases`` metrics for each exposed user.

    ``purchased`` and ``revenue`` match the outcome mart.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in agg_window_purchases(window_days).items()
    ]
    per_user = ledger.groupBy("user_id").agg(
        F.min("exposure_ts").alias("exposure_ts"), *agg_exprs
    )
    return per_user.withColumn("revenue", F.col("exact_revenue").cast("double"))
