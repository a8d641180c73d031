"""Data quality checks for raw events: referential integrity, session bounds and purchase fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import any_of, explode_rows, union_batches, exclude_known_keys
from splitmart.functions.money import exact_sum
from splitmart.functions.times import duration_seconds, interval_since_epoch
from splitmart.operators.constraints import flag_unknown_keys
from splitmart.scaling.ordering import add_running_aggregate
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import materialize_with_stats, set_aside
from splitmart.scaling.skew import lookup
from splitmart.settings import Events

PURCHASE_FIELDS = ("price_paid", "quantity", "discount_amount")
SESSION_BOUND_COLUMNS = ("session_start_ts", "session_end_ts")

_OUT_OF_BOUNDS_CONDITION = "event_ts < start OR event_ts > end"


def is_incomplete_purchase(event_settings: Events) -> Column:
    """Return whether a raw event is a purchase with a null price, quantity or discount."""
    return F.col("event_type").eqNullSafe(event_settings.purchase) & any_of(
        map(F.isnull, PURCHASE_FIELDS)
    )


def has_unexpected_purchase_fields(event_settings: Events) -> Column:
    """Return whether a raw event of a non-purchase or null type has any purchase field set."""
    is_non_purchase = ~F.col("event_type").eqNullSafe(event_settings.purchase)
    return is_non_purchase & any_of(map(F.isnotnull, PURCHASE_FIELDS))


def find_purchase_field_violations(
    events: DataFrame, event_settings: Events
) -> DataFrame:
    """Return events with missing or unexpected purchase fields, labelled by violation type."""
    violation = F.when(
        is_incomplete_purchase(event_settings), "incomplete_purchase"
    ).when(has_unexpected_purchase_fields(event_settings), "stray_purchase_fields")
    labelled_events = events.select(
        "event_id", "event_type", *PURCHASE_FIELDS, violation.alias("violation")
    )
    return labelled_events.filter("violation IS NOT NULL")


def orphan_events(
    events: DataFrame, users: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return events whose user or session is null or unknown, or whose product is unknown."""
    parent_tables = {"user_id": users, "session_id": sessions, "product_id": products}
    return (
        flag_unknown_keys(events.select("event_id", *parent_tables), parent_tables)
        .selectExpr(
            "event_id",
            *parent_tables,
            "unknown_user_id OR user_id IS NULL AS bad_user",
            "unknown_session_id OR session_id IS NULL AS bad_session",
            "unknown_product_id AS bad_product",
        )
        .filter("bad_user OR bad_session OR bad_product")
    )


def events_outside_session(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Pair each event with every record of its session whose bounds it falls strictly outside."""
    event_times = events.select("event_id", "session_id", "event_ts")
    out_of_bounds_events = (
        _join_session_bounds(event_times, sessions, "inner")
        .filter(_OUT_OF_BOUNDS_CONDITION)
        .select(*event_times.columns)
    )
    timeline = _build_violation_timeline(cut_lineage(out_of_bounds_events), sessions)
    join_keys = ["session_id", "side", "rank"]
    session_records = timeline.filter("is_report = 1").selectExpr(
        "*", "passed + 1 AS rank"
    )
    violations = timeline.filter("is_report = 0 AND passed > 0").selectExpr(
        "event_id",
        "event_ts",
        "session_id",
        "side",
        "explode(sequence(1, passed)) AS rank",
    )
    seconds_outside = F.when(
        F.col("side") == "before",
        duration_seconds(F.col("event_ts"), F.col("session_start_ts")),
    ).otherwise(duration_seconds(F.col("session_end_ts"), F.col("event_ts")))
    return lookup(
        violations,
        session_records.select(*join_keys, *SESSION_BOUND_COLUMNS),
        join_keys,
        "inner",
    ).select(
        "event_id",
        "session_id",
        "event_ts",
        *SESSION_BOUND_COLUMNS,
        "side",
        seconds_outside.alias("seconds_outside"),
    )


def build_quality_report(
    events: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    products: DataFrame,
    event_settings: Events,
) -> DataFrame:
    """Return the violation count for each check in this module and the row count of each table.

    Events are pre-aggregated in a single pass: by user, by product and, for out-of-bounds events,
    by session and timestamp.
    """

    def aggregate_checks(df: DataFrame, **counts: Column) -> DataFrame:
        return df.agg(
            explode_rows(
                {"check_name": name, "row_count": count}
                for name, count in counts.items()
            )
        )

    violation_flags = {
        "incomplete_purchases": is_incomplete_purchase(event_settings),
        "stray_purchase_fields": has_unexpected_purchase_fields(event_settings),
    }
    key_columns = "session_id", "user_id", "product_id", "event_ts"
    flagged_events = events.withColumns(violation_flags).select(
        *key_columns, *violation_flags
    )
    stack_expr = f"""stack(3,
        'user', bigint(user_id), NULL,
        if(product_id IS NULL, NULL, 'product'), bigint(product_id), NULL,
        if({_OUT_OF_BOUNDS_CONDITION}, 'session', NULL), bigint(session_id), event_ts) AS (kind, id, at)"""
    event_counts = set_aside(
        _join_session_bounds(flagged_events, sessions, "left")
        .selectExpr(stack_expr, "reports IS NULL AS bad_session_refs", *violation_flags)
        .filter("kind IS NOT NULL")
        .groupBy("kind", "id", F.col("at").alias("event_ts"))
        .agg(
            F.count("*").alias("event_rows"),
            *(
                F.count_if(name).alias(name)
                for name in ("bad_session_refs", *violation_flags)
            ),
        )
    )
    counts_by_user, counts_by_product, out_of_bounds_counts = (
        event_counts.filter(F.col("kind") == kind).withColumnRenamed("id", f"{kind}_id")
        for kind in ("user", "product", "session")
    )
    row_count = F.count("*")
    total_events = exact_sum("event_rows")
    return union_batches(
        aggregate_checks(
            counts_by_user,
            **{name: exact_sum(name) for name in event_counts.columns[3:]},
        ),
        aggregate_checks(
            exclude_known_keys(counts_by_user, users, "user_id"),
            bad_user_refs=total_events,
        ),
        aggregate_checks(
            exclude_known_keys(counts_by_product, products, "product_id"),
            bad_product_refs=total_events,
        ),
        aggregate_checks(
            _build_violation_timeline(out_of_bounds_counts, sessions).filter(
                "is_report = 0"
            ),
            events_outside_session=exact_sum(F.col("passed") * F.col("event_rows")),
        ),
        aggregate_checks(users, user_rows=row_count),
        aggregate_checks(products, product_rows=row_count),
        aggregate_checks(sessions, session_rows=row_count),
    )


def _join_session_bounds(events: DataFrame, sessions: DataFrame, how: str) -> DataFrame:
    """Join each event to its session's record count (``reports``), latest start and earliest end."""
    tightest_bounds = sessions.groupBy("session_id").agg(
        F.count("*").alias("reports"),
        F.max("session_start_ts").alias("start"),
        F.min("session_end_ts").alias("end"),
    )
    return lookup(events, tightest_bounds, ["session_id"], how)


def _build_violation_timeline(
    out_of_bounds_events: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Union out-of-bounds events and session records into a timeline per session and ``side``.

    Each timeline is ordered from inside the session outwards, and ``passed`` is the running count
    of preceding session records. An event violates exactly the records that precede it. With this
    sweep-line approach, a session with many events and records costs a sort, whereas a join would
    compare every event with every record.
    """
    affected_session_ids = materialize_with_stats(
        out_of_bounds_events.select("session_id").distinct()
    )
    session_records = lookup(
        sessions.select("session_id", *SESSION_BOUND_COLUMNS),
        affected_session_ids,
        ["session_id"],
        "left_semi",
    )

    def explode_sides(
        df: DataFrame, is_report: int, start_ts: Column, end_ts: Column
    ) -> DataFrame:
        sides = [
            {"side": "before", "at": -interval_since_epoch(start_ts)},
            {"side": "after", "at": interval_since_epoch(end_ts)},
        ]
        return df.select("*", F.lit(is_report).alias("is_report"), explode_rows(sides))

    # If a session ends before it starts, events between the two bounds count only as "before".
    adjusted_end_ts = F.expr("""if(session_end_ts < session_start_ts,
              session_start_ts - INTERVAL 1 MICROSECOND, session_end_ts)""")
    timeline = union_batches(
        explode_sides(out_of_bounds_events, 0, F.col("event_ts"), F.col("event_ts")),
        explode_sides(session_records, 1, F.col("session_start_ts"), adjusted_end_ts),
    ).filter("at IS NOT NULL")
    sort_columns = ["at", "is_report", *SESSION_BOUND_COLUMNS]
    running_counts = add_running_aggregate(
        timeline, ["session_id", "side"], sort_columns, F.sum, "is_report", "passed"
    )
    return running_counts.fillna(0, "passed")
