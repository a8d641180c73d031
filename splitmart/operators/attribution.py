"""First-touch, last-touch and linear attribution of purchases to session referrers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import explode_rows, union_batches
from splitmart.functions.json_text import string_property
from splitmart.functions.money import total
from splitmart.functions.times import add_days
from splitmart.operators.cleaning import has_event_name
from splitmart.scaling.ordering import add_running_aggregates
from splitmart.scaling.sizing import materialize_with_stats, stored
from splitmart.settings import Events

# Per model, the columns holding the first and last touch to credit. The range is credited equally.
ATTRIBUTION_MODELS = {
    "first": ("low", "low"),
    "last": ("high", "high"),
    "linear": ("low", "high"),
}

# Shares are added to and later subtracted from a running sum, so use decimals to cancel exactly.
_SHARE_TYPE = "decimal(38,18)"
_AMOUNT_COLUMNS = ("purchases", "revenue")


def purchase_attribution(
    events: DataFrame, event_settings: Events, lookback_days: int
) -> DataFrame:
    """Return the attributed purchases and revenue per model and referrer.

    A purchase's touches are the user's session starts in the preceding ``lookback_days``, both
    bounds inclusive. Purchases with no touches are attributed to the null referrer. Touches are
    numbered per user, each purchase credits a range of those numbers, and running sums distribute
    the credit. This avoids joining purchases to touches.
    """
    timeline = stored(_build_timeline(events, event_settings, lookback_days))
    touch_ranges = (
        timeline.filter("edge != 0")
        .groupBy("user_id", "bought_ts", *_AMOUNT_COLUMNS)
        .agg((F.min("touches") + 1).alias("low"), F.max("touches").alias("high"))
    )

    def build_delta(model: str, touch_number: Column, sign: int) -> dict:
        first, last = map(F.col, ATTRIBUTION_MODELS[model])
        shares = {
            name: (sign * F.col(name) / (last - first + 1)).cast(_SHARE_TYPE)
            for name in _AMOUNT_COLUMNS
        }
        return {"model": model, "number": touch_number, "ranges": sign, **shares}

    start_deltas = (
        build_delta(model, F.col(first), 1)
        for model, (first, _) in ATTRIBUTION_MODELS.items()
    )
    end_deltas = (
        build_delta(model, F.col(last) + 1, -1)
        for model, (_, last) in ATTRIBUTION_MODELS.items()
    )
    deltas = touch_ranges.filter("low <= high").select(
        "user_id", explode_rows([*start_deltas, *end_deltas])
    )
    model_column = F.explode(F.lit(list(ATTRIBUTION_MODELS))).alias("model")
    touches = timeline.filter("edge = 0 AND windows > 0").select(
        "user_id", model_column, (F.col("touches") + 1).alias("number"), "referrer"
    )
    running_totals = add_running_aggregates(
        union_batches(deltas, touches),
        ["user_id", "model"],
        ["number", F.asc_nulls_last("ranges")],
        {f"open_{name}": (F.sum, name) for name in ("ranges", *_AMOUNT_COLUMNS)},
    )
    attributed = running_totals.filter("ranges IS NULL AND open_ranges > 0").select(
        "model",
        "referrer",
        *(F.col(f"open_{name}").alias(name) for name in _AMOUNT_COLUMNS),
    )
    unattributed = touch_ranges.filter("low > high").select(
        model_column, *(F.col(name).cast(_SHARE_TYPE) for name in _AMOUNT_COLUMNS)
    )
    sums = (total(name).alias(name) for name in _AMOUNT_COLUMNS)
    return (
        union_batches(attributed, unattributed).groupBy("model", "referrer").agg(*sums)
    )


def _build_timeline(
    events: DataFrame, event_settings: Events, lookback_days: int
) -> DataFrame:
    """Union touches with the start and end (``edge``) of each purchase's lookback window.

    Each row carries per-user running counts of ``touches`` and open ``windows``.
    """
    touches = events.filter(has_event_name(event_settings.session_start)).select(
        *("user_id", "event_ts", "event_id"),
        string_property(F.col("properties"), "referrer").alias("referrer"),
        F.lit(0).alias("edge"),
    )
    purchase_ts = F.col("bought_ts")
    edges = [
        {"event_ts": add_days(purchase_ts, -lookback_days), "edge": 1},
        {"event_ts": purchase_ts, "edge": -1},
    ]
    windows = (
        events.filter(has_event_name(event_settings.purchase))
        .groupBy("user_id", F.col("event_ts").alias("bought_ts"))
        .agg(F.count("*").alias("purchases"), total("net_revenue").alias("revenue"))
        .select("*", explode_rows(edges))
    )
    timeline = materialize_with_stats(
        union_batches(touches, windows).withColumn("is_touch", F.expr("int(edge = 0)"))
    )
    order_by = [
        "event_ts",
        F.desc("edge"),
        *map(F.asc_nulls_last, ("event_id", "referrer")),
    ]
    running_counts = {"touches": (F.sum, "is_touch"), "windows": (F.sum, "edge")}
    return add_running_aggregates(
        timeline, ["user_id"], order_by, running_counts
    ).fillna(0, list(running_counts))
