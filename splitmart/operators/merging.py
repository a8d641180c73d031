"""Compute idempotent change sets for incrementally updating stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import any_of, drop_null_keys, exclude_known_keys
from splitmart.functions.times import interval_since_epoch
from splitmart.scaling.ordering import agg_first_by, get_first_row_per_key
from splitmart.scaling.sizing import is_broadcastable, materialize_with_stats
from splitmart.scaling.skew import lookup
from splitmart.schemas import SESSIONS, USERS

USER_ATTRIBUTES = [name for name in USERS.columns if name != "user_id"]
ASSIGNMENT_COLUMNS = ["user_id", "experiment_id", "variant", "assignment_ts"]


def compute_user_changes(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute upserts from each user's latest staged record, labelled with a ``merge_action``.

    Null staged values do not overwrite existing values.
    """
    # Bitwise NOT reverses the ID order and, unlike negation, cannot overflow.
    records = staged.selectExpr(*USERS.columns, "~line_id AS age")
    old_values = existing.select("user_id", F.struct(*USER_ATTRIBUTES).alias("old"))
    joined = get_first_row_per_key(records, ["user_id"], ["age"]).join(
        old_values, "user_id", "left"
    )
    has_changes = any_of(
        F.expr(f"{name} IS NOT NULL AND NOT {name} <=> old.{name}")
        for name in USER_ATTRIBUTES
    )
    return joined.filter(F.isnull("old") | has_changes).selectExpr(
        "user_id",
        *(f"coalesce({name}, old.{name}) AS {name}" for name in USER_ATTRIBUTES),
        "if(old IS NULL, 'inserted', 'updated') AS merge_action",
    )


def compute_assignment_changes(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Flag staged assignments as ``inserted`` if new, or ``conflicting`` if the stored variant differs."""
    existing_variants = existing.selectExpr(
        "user_id", "variant AS stored_variant", "true AS is_stored"
    )
    return staged.join(existing_variants, "user_id", "left").selectExpr(
        *ASSIGNMENT_COLUMNS,
        "is_stored IS NULL AS inserted",
        "coalesce(variant != stored_variant, false) AS conflicting",
    )


def deduplicate_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest received delivery."""
    return get_first_row_per_key(events, ["event_id"], ["received_ts"])


def filter_new_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate incoming events and drop those already stored in any date partition.

    Only IDs up to the maximum stored ID can be duplicates. IDs increase with arrival time, so
    there are few such candidates, and a large history can be searched for them without a shuffle.
    """
    existing_ids = existing.select("event_id")
    if not is_broadcastable(existing_ids):
        existing_ids = prune_history(existing_ids, incoming, event_id="event_id")
        possible_duplicates = incoming.filter(
            F.col("event_id") <= existing_ids.agg(F.max("event_id")).scalar()
        )
        existing_ids = materialize_with_stats(
            filter_affected_rows(existing_ids, possible_duplicates, ["event_id"])
        )
    return exclude_known_keys(
        deduplicate_deliveries(incoming), existing_ids, "event_id"
    )


def prune_history(
    history: DataFrame, incoming: DataFrame, **bounds: Column | str
) -> DataFrame:
    """Push down lower bounds so a large history scan skips data too old to affect ``incoming``.

    Each keyword maps a history column to an expression on ``incoming``. The result includes at
    least the rows where any such column is at or above the minimum of its expression. Use IDs and
    dates: Spark does not push ``timestamp_ntz`` predicates down to Parquet.
    """
    if is_broadcastable(history):
        return history
    min_values = incoming.agg(*map(F.min, bounds.values())).first()
    return history.filter(
        any_of(F.col(name) >= value for name, value in zip(bounds, min_values))
    )


def filter_affected_rows(
    df: DataFrame, incoming: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows whose key appears in ``incoming``."""
    return lookup(
        df, materialize_with_stats(incoming.select(*keys).distinct()), keys, "left_semi"
    )


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Semi-join to distinct ``users``. Avoids a shuffle if ``users`` is small and materialized."""
    return lookup(df, users, ["user_id"], "left_semi")


def add_refresh_state(
    outcomes: DataFrame, previous_exposure: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Add ``refresh_state``: how the refresh affected each user, relative to ``previous_exposure``."""
    state_expr = """CASE
        WHEN earlier_ts IS NULL THEN 'new'
        WHEN earlier_ts != exposure_ts THEN 'moved'
        WHEN touched THEN 'recomputed'
        ELSE 'kept' END AS refresh_state"""
    return (
        outcomes.join(
            previous_exposure.selectExpr("user_id", "exposure_ts AS earlier_ts"),
            "user_id",
            "left",
        )
        .join(
            incoming.selectExpr("user_id", "true AS touched").distinct(),
            "user_id",
            "left",
        )
        .selectExpr(*outcomes.columns, state_expr)
    )


def current_sessions(reports: DataFrame) -> DataFrame:
    """Return the report with the latest end time per session, with ``report_count`` summed."""
    sort_keys = [
        -interval_since_epoch(F.col("session_end_ts")),
        "session_start_ts",
        "user_id",
        "device_type",
    ]
    report = F.struct(*(name for name in SESSIONS.columns if name != "session_id"))
    return (
        drop_null_keys(reports, ["session_id"])
        .groupBy("session_id")
        .agg(
            agg_first_by(report, sort_keys).alias("report"),
            F.sum("report_count").alias("report_count"),
        )
        .select("session_id", "report.*", "report_count")
    )
