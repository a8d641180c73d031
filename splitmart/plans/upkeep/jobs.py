"""Jobs that run an initial load of a table and then apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.functions.money import total
from splitmart.operators.merging import add_refresh_state
from splitmart.plans.events.steps import backfill, merge_events, store_clean_events
from splitmart.plans.ingest.steps import stage_feed
from splitmart.plans.marts.steps import (
    build_marts_directly,
    read_published_users,
    refresh_marts,
)
from splitmart.plans.shop import ShopContext
from splitmart.plans.upkeep import corrections, steps
from splitmart.scaling.concurrency import run_concurrently
from splitmart.schemas import ASSIGNMENTS, USERS
from splitmart.settings import DEFAULTS, Settings


def upsert_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the users, upsert the landed records, and return each user with its merge action."""
    shop = ShopContext(spark, data_dir, settings)
    users = shop.lake.users
    run_concurrently(
        spark, lambda: steps.load_users(shop), lambda: stage_feed(shop, USERS)
    )
    merge_actions = steps.merge_users(shop).select("user_id", "merge_action")
    return (
        users.read()
        .join(merge_actions, "user_id", "left")
        .fillna("unchanged", "merge_action")
    )


def merge_new_assignments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the assignments and insert the landed ones, never reassigning a user to another arm."""
    shop = ShopContext(spark, data_dir, settings)
    assignments = shop.lake.assignments
    run_concurrently(
        spark,
        lambda: steps.load_assignments(shop),
        lambda: stage_feed(shop, ASSIGNMENTS),
    )
    merge_flags = steps.merge_assignments(shop).select(
        "user_id", "inserted", "conflicting"
    )
    return assignments.read().join(merge_flags, "user_id", "left").fillna(False)


def merge_late_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the initial events, merge late arrivals with deduplication, and count both per day."""
    shop = ShopContext(spark, data_dir, settings)
    in_first_load = shop.in_first_load
    merge_events(shop, shop.events.filter(in_first_load))
    merge_events(shop)
    merged = shop.lake.unique_events.read()
    return merged.groupBy("dt").agg(
        F.count_if(in_first_load).alias("rows_before"),
        F.count_if(~in_first_load).alias("rows_added"),
        F.count("*").alias("rows_after"),
        total("net_revenue").alias("revenue_after"),
    )


def backfill_clean_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write clean events, backfill a date range with new aliases, and count by day and name."""
    shop = ShopContext(spark, data_dir, settings)
    store_clean_events(shop)
    backfill(shop)
    return (
        shop.lake.clean_events.read()
        .groupBy("dt", "event_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def refresh_user_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the marts from the initial load, then recompute only users with late arrivals."""
    shop = ShopContext(spark, data_dir, settings)
    build_marts_directly(shop, shop.events.filter(shop.in_first_load))
    previous_exposure = shop.lake.user_exposure.read()
    refresh_marts(shop)
    return add_refresh_state(
        shop.lake.user_outcomes.read(), previous_exposure, shop.later_events
    )


def apply_landed_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the source tables, apply the landed files with their corrections, and publish."""
    shop = ShopContext(spark, data_dir, settings)
    corrections.load_current_tables(shop)
    previously_exposed = shop.lake.user_exposure.read().selectExpr(
        "user_id", "false AS newly_exposed"
    )
    corrections.apply_landed_files(shop)
    published = read_published_users(shop)
    flagged = published.join(previously_exposed, "user_id", "left").fillna(
        True, "newly_exposed"
    )
    return flagged.select(*published.columns, "newly_exposed")
