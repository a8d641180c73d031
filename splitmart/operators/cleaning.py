"""Clickstream cleaning and event-level corrections and enrichment."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import (
    drop_null_keys,
    require_columns,
    min_per_key,
    add_missing_columns,
)
from splitmart.functions.json_text import pack_properties
from splitmart.functions.money import line_amount, net_revenue
from splitmart.functions.text import normalize_event_name
from splitmart.functions.times import clamp_to_session, event_date
from splitmart.scaling.ordering import add_row_number
from splitmart.scaling.skew import lookup
from splitmart.schemas import (
    AMOUNT_TYPE,
    CLEAN_EVENT_COLUMNS,
    EVENTS,
    ID_TYPE,
    TIMESTAMP_TYPE,
)
from splitmart.settings import Events

ARM_COLUMNS = ("variant", "experiment_id")


def normalize_events(
    raw_events: DataFrame,
    event_settings: Events,
    reports_discount: Column | None = None,
) -> DataFrame:
    """Normalize batch or streaming events row by row, keeping duplicates and extra columns.

    Drops rows with a null timestamp, user or session. Normalizes ``event_type`` to ``event_name``,
    defaults a null price to 0 and a null quantity to 1, and adds ``net_revenue`` and ``dt``. A
    purchase with a null discount has null revenue, unless its source never reports discounts.
    ``reports_discount`` indicates this per row and defaults to whether ``discount_amount`` exists.
    """
    require_columns(raw_events, [*EVENTS.essential, "event_type"], "raw events")
    if reports_discount is None:
        reports_discount = F.lit("discount_amount" in raw_events.columns)
    price = F.expr("coalesce(price_paid, 0BD)")
    quantity = F.expr("coalesce(quantity, 1)")
    discount = F.when(reports_discount, F.col("discount_amount")).otherwise(
        F.expr("0BD")
    )
    amount = (
        price
        if event_settings.price_basis == "line_total"
        else line_amount(price, quantity, discount)
    )
    return (
        drop_null_keys(
            add_missing_columns(raw_events, EVENTS.feed_columns), EVENTS.essential
        )
        .withColumn(
            "event_type",
            normalize_event_name(F.col("event_type"), event_settings.aliases),
        )
        .withColumnRenamed("event_type", "event_name")
        .withColumns(
            {
                "price_paid": price,
                "quantity": quantity,
                "net_revenue": net_revenue(
                    has_event_name(event_settings.purchase), amount
                ),
                "dt": event_date(F.col("event_ts")),
            }
        )
    )


def attach_variant(
    df: DataFrame,
    assignments: DataFrame,
    default: str | None = None,
    join: Callable = lookup,
) -> DataFrame:
    """Left join each user's variant and, if present, experiment ID. Unassigned users are kept."""
    user_variants = assignments.select(
        "user_id", *(name for name in ARM_COLUMNS if name in assignments.columns)
    )
    joined = join(df.drop(*ARM_COLUMNS), user_variants, ["user_id"])
    return joined if default is None else joined.fillna(default, "variant")


def to_clean_table(
    events: DataFrame, assignments: DataFrame, join: Callable = lookup
) -> DataFrame:
    """Add each user's variant to normalized events and conform them to the clean table schema.

    ``join`` is the left join function for the assignments, e.g. ``lookup_by_day`` before a write.
    """
    provenance_columns = {
        "received_ts": TIMESTAMP_TYPE,
        "line_id": ID_TYPE,
        "extra_columns": "map<string, string>",
    }
    enriched = add_missing_columns(
        attach_variant(events, assignments, join=join), provenance_columns
    )
    return enriched.select(
        *dict.fromkeys([*CLEAN_EVENT_COLUMNS, *provenance_columns, *enriched.columns])
    )


def has_event_name(*names: str) -> Column:
    """Return a predicate that matches clean events whose ``event_name`` is in ``names``."""
    return F.col("event_name").isin(*names)


def flag_events(events: DataFrame, event_settings: Events) -> DataFrame:
    """Add a boolean column for each funnel step, such as ``is_purchase``."""
    flags = ("is_view", "is_add_to_cart", "is_begin_checkout", "is_purchase")
    return events.withColumns(
        {flag: has_event_name(name) for flag, name in zip(flags, event_settings.funnel)}
    )


def eligible_events(
    events: DataFrame, event_name: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter events by name and inclusive date range, allowing partition pruning on ``dt``."""
    return events.filter(
        has_event_name(event_name) & F.col("dt").between(start_date, end_date)
    )


def price_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price order lines from the product catalog and add the difference from the amount paid."""
    prices = min_per_key(products, "product_id", ["base_price"])
    amount = line_amount(
        F.col("base_price"), F.col("quantity"), F.col("discount_amount")
    )
    line_total = F.when(amount < 0, 0).otherwise(amount).cast(AMOUNT_TYPE)
    return lookup(order_lines, prices, ["product_id"]).select(
        *order_lines.columns,
        "base_price",
        line_total.alias("line_total"),
        (F.col("price_paid") - line_total).cast(AMOUNT_TYPE).alias("price_gap"),
    )


def attach_session_bounds(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add each session's earliest start and latest end without dropping or duplicating events."""
    bounds = sessions.groupBy("session_id").agg(
        F.min("session_start_ts").alias("session_start_ts"),
        F.max("session_end_ts").alias("session_end_ts"),
    )
    return lookup(events, bounds, ["session_id"])


def clamp_event_times(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add ``clamped_ts``, the event time capped at the session end, and ``was_clamped``."""
    event_ts = F.col("event_ts")
    session_end_ts = F.col("session_end_ts")
    return attach_session_bounds(events, sessions).select(
        *events.columns,
        clamp_to_session(event_ts, session_end_ts).alias("clamped_ts"),
        (event_ts > session_end_ts).eqNullSafe(True).alias("was_clamped"),
    )


def pack_funnel_events(
    events: DataFrame, assignments: DataFrame, event_settings: Events
) -> DataFrame:
    """Serialize each funnel event's product, purchased quantity and variant to a JSON string."""
    funnel_events = events.filter(has_event_name(*event_settings.funnel)).select(
        "event_id",
        "event_name",
        "user_id",
        "product_id",
        F.when(has_event_name(event_settings.purchase), F.col("quantity")).alias(
            "quantity"
        ),
    )
    payload = pack_properties("product_id", "quantity", "variant")
    return attach_variant(funnel_events, assignments).select(
        "event_id", "event_name", payload.alias("packed")
    )


def event_type_counts(raw_events: DataFrame, event_settings: Events) -> DataFrame:
    """Count rows per raw event type and normalized name, ranked by descending event type count."""
    type_counts = raw_events.groupBy("event_type").agg(
        F.count("*").alias("event_count")
    )
    order_by = [F.desc("event_count"), F.asc_nulls_last("event_type")]
    ranked = add_row_number(type_counts, order_by, "sort_order").withColumn(
        "event_name", normalize_event_name(F.col("event_type"), event_settings.aliases)
    )
    name_counts = ranked.groupBy("event_name").agg(
        F.sum("event_count").alias("name_count")
    )
    return ranked.join(name_counts, "event_name").selectExpr(
        "event_type",
        "event_name",
        "event_count",
        "name_count",
        "int(sort_order) AS sort_order",
    )
