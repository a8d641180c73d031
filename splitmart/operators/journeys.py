"""Event sequence analyses: ordered funnels, cart abandonment and sessionization."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitmart.frames import drop_null_keys, union_batches
from splitmart.functions.times import (
    timestamp_literal,
    interval_literal,
    periods_between,
)
from splitmart.operators.cleaning import has_event_name
from splitmart.operators.marts import join_assignments
from splitmart.scaling.ordering import forward_asof_join
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import materialize_with_stats
from splitmart.scaling.skew import lookup
from splitmart.settings import Events

JOURNEY_KEYS = ["user_id", "session_id", "product_id"]


def select_product_events(events: DataFrame, *event_names: str) -> DataFrame:
    """Select the journey keys, name and timestamp of the given events that have a product ID."""
    product_events = drop_null_keys(events, ["product_id"]).filter(
        has_event_name(*event_names)
    )
    return product_events.select(*JOURNEY_KEYS, "event_name", "event_ts")


def ordered_session_funnel(
    events: DataFrame, assignments: DataFrame, event_settings: Events
) -> DataFrame:
    """Count, per variant, the viewed products that reach each funnel step in order within a session.

    A journey is complete if its first cart addition after the first view is no later than its last
    checkout before the last purchase. Computing the first view and last purchase up front requires
    one join instead of three.
    """

    def event_ts_when(event_name: str, condition: str = "true") -> Column:
        return F.when(has_event_name(event_name) & F.expr(condition), F.col("event_ts"))

    journey_bounds = (
        select_product_events(events, event_settings.view, event_settings.purchase)
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min(event_ts_when(event_settings.view)).alias("view_ts"),
            F.max(event_ts_when(event_settings.purchase)).alias("purchase_ts"),
        )
        .filter("view_ts IS NOT NULL")
    )
    mid_funnel_events = select_product_events(
        events, event_settings.add_to_cart, event_settings.begin_checkout
    )
    mid_funnel_times = (
        lookup(mid_funnel_events, journey_bounds, JOURNEY_KEYS, "inner")
        .groupBy(*JOURNEY_KEYS)
        .agg(
            F.min(
                event_ts_when(event_settings.add_to_cart, "event_ts >= view_ts")
            ).alias("cart_ts"),
            F.max(event_ts_when(event_settings.begin_checkout)).alias("checkout_ts"),
            F.max(
                event_ts_when(event_settings.begin_checkout, "event_ts <= purchase_ts")
            ).alias("paid_ts"),
        )
    )
    step_conditions = {
        "viewed": "view_ts IS NOT NULL",
        "carted": "cart_ts IS NOT NULL",
        "checked_out": "checkout_ts >= cart_ts",
        "purchased": "paid_ts >= cart_ts",
    }
    user_counts = (
        union_batches(journey_bounds, mid_funnel_times)
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {step}")
                for step, condition in step_conditions.items()
            )
        )
    )
    return (
        join_assignments(user_counts, assignments)
        .groupBy("variant")
        .agg(*(F.sum(step).alias(step) for step in step_conditions))
        .selectExpr("*", "purchased / viewed AS completion_rate")
    )


def abandoned_carts(
    events: DataFrame,
    assignments: DataFrame,
    event_settings: Events,
    cart_ttl: timedelta,
) -> DataFrame:
    """Return carts whose product the user does not buy, in any session, before ``cart_ttl`` elapses."""
    # Materialize this small subset of events first, since it is read several times.
    events = cut_lineage(
        select_product_events(
            events, event_settings.add_to_cart, event_settings.purchase
        )
    )
    added_col = "last_added_ts"
    purchase_col = "later_purchase_ts"
    cart_events = events.filter(has_event_name(event_settings.add_to_cart))
    carts = cart_events.groupBy(*JOURNEY_KEYS).agg(F.max("event_ts").alias(added_col))
    purchases = events.filter(
        has_event_name(event_settings.purchase)
    ).withColumnRenamed("event_ts", purchase_col)
    matched = forward_asof_join(
        carts, purchases, ["user_id", "product_id"], added_col, purchase_col
    )
    expiry_ts = F.col(added_col) + interval_literal(cart_ttl)
    abandoned = matched.filter(
        F.isnull(purchase_col) | (F.col(purchase_col) >= expiry_ts)
    )
    with_variant = lookup(
        abandoned,
        assignments.select("user_id", "variant"),
        ["user_id"],
        skewed_like=events,
    )
    return with_variant.select(*JOURNEY_KEYS, "variant", added_col, purchase_col)


def checkout_completion(
    events: DataFrame, event_settings: Events, checkout_ttl: timedelta
) -> DataFrame:
    """Match each distinct checkout to its journey's next purchase, at most ``checkout_ttl`` later."""
    checkouts, purchases = (
        select_product_events(events, name).select(
            *JOURNEY_KEYS, F.col("event_ts").alias(ts_col)
        )
        for name, ts_col in (
            (event_settings.begin_checkout, "checkout_ts"),
            (event_settings.purchase, "next_ts"),
        )
    )
    matched = forward_asof_join(
        checkouts.distinct(), purchases, JOURNEY_KEYS, "checkout_ts", "next_ts"
    )
    within_ttl = F.col("next_ts") <= F.col("checkout_ts") + interval_literal(
        checkout_ttl
    )
    return matched.select(
        *checkouts.columns,
        F.when(within_ttl, F.col("next_ts")).alias("purchase_ts"),
        within_ttl.eqNullSafe(True).alias("completed"),
    )


def sessionize(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Group each user's events into visits, split at inactivity gaps longer than ``timeout``.

    Events are bucketed into time slots of length ``timeout``, so a slot never spans two visits.
    Window functions run over slots rather than events, so partition size is bounded by the date
    range even for very active users.
    """
    slot_keys = ["user_id", "slot"]
    slot_index = periods_between(
        timestamp_literal(date.min), F.col("event_ts"), timeout
    )
    bucketed_events = events.withColumn("slot", slot_index)
    slot_sessions = materialize_with_stats(
        bucketed_events.groupBy(*slot_keys, "session_id").agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.count("*").alias("event_count"),
        )
    )
    time_range_aggs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    ]
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_visit = F.col("start_ts") <= F.lag("end_ts").over(
        user_window
    ) + interval_literal(timeout)
    visit_numbers = (
        slot_sessions.groupBy(*slot_keys)
        .agg(*time_range_aggs)
        .withColumn("opens", F.when(is_same_visit, 0).otherwise(1))
        .select(*slot_keys, F.sum("opens").over(user_window).alias("visit_no"))
    )
    return (
        lookup(slot_sessions, visit_numbers, slot_keys, "inner")
        .groupBy("user_id", "visit_no")
        .agg(
            *time_range_aggs,
            F.sum("event_count").alias("event_count"),
            F.count_distinct("session_id").alias("logged_sessions"),
        )
    )
