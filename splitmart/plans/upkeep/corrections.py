"""Steps that apply new and corrected records from landed files to events, sessions and marts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.functions.times import EPOCH, event_date, timestamp_literal
from splitmart.operators.cleaning import ARM_COLUMNS, to_clean_table
from splitmart.operators.merging import filter_by_users, filter_affected_rows
from splitmart.operators.staging import clean_event_records
from splitmart.plans.ingest.steps import report_rejects, stage_feed
from splitmart.plans.marts.steps import (
    build_marts_directly,
    publish_marts,
    recompute_users,
)
from splitmart.plans.shop import ShopContext
from splitmart.plans.upkeep.steps import load_assignments, merge_assignments
from splitmart.scaling.concurrency import run_concurrently
from splitmart.scaling.days import rebalance_by_day, lookup_by_day
from splitmart.scaling.sizing import is_broadcastable, materialize_with_stats, stored
from splitmart.scaling.skew import lookup
from splitmart.schemas import ASSIGNMENTS, EVENTS, SESSIONS
from splitmart.sources.files import DatePartitionedTable, read_with_schema_of
from splitmart.sources.landing import FILE_KEY_COLUMNS, LandedFeeds, filter_feed_lines

TABLES = (ASSIGNMENTS, SESSIONS, EVENTS)


def load_current_tables(shop: ShopContext) -> None:
    """Rebuild the current events, sessions, assignments and both marts from the source tables."""
    lake = shop.lake
    events = shop.events_to_store(shop.settings.events)
    empty_file_log = shop.spark.range(0).selectExpr(
        "'' AS feed", "'' AS file_name", "id AS digest"
    )

    def load_events() -> None:
        lake.current_events.replace(
            to_clean_table(events, shop.arms, lookup_by_day), gathered=True
        )

    run_concurrently(
        shop.spark,
        partial(lake.applied_files.replace, empty_file_log),
        load_events,
        partial(lake.current_sessions.replace, _add_partition_date(shop.sessions)),
        partial(load_assignments, shop),
        partial(build_marts_directly, shop, shop.events),
    )


def apply_landed_files(shop: ShopContext) -> None:
    """Merge new or changed landed files, recompute the affected users, and publish the marts.

    A landed event or session replaces all stored rows with the same id. Affected users are recorded
    before those rows change, and files are marked as applied only at the end, so an interrupted
    run is safe to retry.
    """
    lake = shop.lake
    lines = filter_feed_lines(shop.landed_lines(TABLES), TABLES)
    file_digests = lines.groupBy(*FILE_KEY_COLUMNS).agg(
        F.bit_xor(F.xxhash64("line_no", "line")).alias("digest")
    )
    new_files = stored(
        file_digests.join(lake.applied_files.read(), file_digests.columns, "left_anti")
    )
    feeds = LandedFeeds(
        lookup(lines, new_files, FILE_KEY_COLUMNS, "left_semi"),
        shop.settings.landing,
        TABLES,
    )
    staged_arms, sessions, _ = run_concurrently(
        shop.spark,
        partial(stage_feed, shop, ASSIGNMENTS, feeds),
        partial(stage_feed, shop, SESSIONS, feeds),
        partial(report_rejects, shop, feeds, EVENTS),
    )
    merge_assignments(shop)
    arms = lake.assignments.read().select("user_id", *ARM_COLUMNS)
    event_records = clean_event_records(feeds.records(EVENTS), shop.settings.events)
    events = to_clean_table(event_records, arms, lookup_by_day)
    sessions = rebalance_by_day(_add_partition_date(sessions))

    # Key events without an id by their source line, so a retry does not duplicate stored rows.
    fallback_key_sql = (
        "if(event_id IS NULL, xxhash64(line_id, event_ts, user_id, session_id), NULL)"
    )
    event_key = F.struct("event_id", F.expr(fallback_key_sql))
    landed_arms = stored(filter_by_users(arms, staged_arms.select("user_id")))
    merge_plans = run_concurrently(
        shop.spark,
        partial(_plan_merge, lake.current_events, events, event_key, landed_arms),
        partial(_plan_merge, lake.current_sessions, sessions, F.col("session_id")),
    )
    affected_user_days = union_batches(*(plan.touched for plan in merge_plans))
    lake.stale_users.upsert(affected_user_days.select("user_id").distinct())
    merged_tables = run_concurrently(
        shop.spark, *(plan.carry_out for plan in merge_plans)
    )

    stale_users = stored(lake.stale_users.read())
    exposure = recompute_users(shop, stale_users, *merged_tables, arms)
    unexposed_users = materialize_with_stats(
        stale_users.join(exposure, "user_id", "left_anti")
    )
    for mart in (lake.user_exposure, lake.user_outcomes):
        mart_df = mart.read()
        mart.delete(filter_by_users(mart_df, unexposed_users).select(*mart_df.columns))
    publish_marts(shop)
    lake.applied_files.upsert(new_files)
    lake.stale_users.replace(stale_users.limit(0))


@dataclass(frozen=True)
class _MergePlan:
    """A pending merge: the target table, its merged rows, and the affected (user_id, dt) pairs."""

    table: DatePartitionedTable
    rows: DataFrame
    touched: DataFrame

    def carry_out(self) -> DataFrame:
        """Overwrite only the affected date partitions and return the full table."""
        if affected_days := [
            row.dt for row in self.touched.select("dt").distinct().collect()
        ]:
            self.table.rewrite_days(
                affected_days,
                self.rows.filter(F.col("dt").isin(affected_days)),
                gathered=True,
            )
        return read_with_schema_of(self.rows, self.table.path)


def _plan_merge(
    table: DatePartitionedTable,
    landed: DataFrame,
    key: Column,
    arms: DataFrame | None = None,
) -> _MergePlan:
    """Plan an upsert of ``landed`` on ``key`` that also updates arm columns for users in ``arms``.

    ``landed`` must already be partitioned by day, and the merged rows are too. Changed rows are
    identified first from a narrow projection. If they are small enough to broadcast, the remaining
    rows are copied without a shuffle.
    """
    table.finish_rewrite()
    landed = stored(landed)
    existing = table.read() if table.has_days() else landed.limit(0)
    existing = existing.withColumn("_key", key)
    landed = landed.withColumn("_key", key)
    replaced_keys = materialize_with_stats(
        filter_affected_rows(existing.select("_key"), landed, ["_key"]).distinct()
    )
    changed_dfs = [
        landed,
        lookup(
            existing.select("_key", "user_id", "dt"),
            replaced_keys,
            ["_key"],
            "left_semi",
        ),
    ]
    retained = lookup(existing, replaced_keys, ["_key"], "left_anti")
    if arms:
        arm_updates = arms.select("user_id", F.struct(*ARM_COLUMNS).alias("_arm"))
        user_days = (
            existing.select("user_id", "dt", *ARM_COLUMNS)
            .distinct()
            .join(arm_updates, "user_id")
        )
        arm_changed = F.col("_arm") != F.struct(*ARM_COLUMNS)
        changed_dfs.append(stored(user_days.filter(arm_changed).drop(*ARM_COLUMNS)))
        arm_updates = materialize_with_stats(changed_dfs[-1].drop("dt").distinct())
        join_func = (
            lookup
            if is_broadcastable(replaced_keys) and is_broadcastable(arm_updates)
            else lookup_by_day
        )
        retained = join_func(
            retained.drop("_key"), arm_updates, ["user_id"]
        ).withColumns(
            {
                name: F.expr(f"if(_arm IS NULL, {name}, _arm.{name})")
                for name in ARM_COLUMNS
            }
        )
    elif not is_broadcastable(replaced_keys):
        retained = rebalance_by_day(retained)
    affected_user_days = stored(
        union_batches(*(df.select("user_id", "dt") for df in changed_dfs)).distinct()
    )
    merged = union_batches(retained, landed).drop("_key", "_arm")
    return _MergePlan(
        table,
        rebalance_by_day(merged) if is_broadcastable(existing) else merged,
        affected_user_days,
    )


def _add_partition_date(sessions: DataFrame) -> DataFrame:
    """Add the ``dt`` partition column: the session start date, or the epoch date if it is null."""
    partition_date = event_date(
        F.coalesce("session_start_ts", timestamp_literal(EPOCH))
    ).alias("dt")
    return sessions.select(
        *SESSIONS.columns, "session_duration_seconds", partition_date
    )
