"""Jobs that build the marts and drill down into their source rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.operators import marts, metrics
from splitmart.operators.assignments import variant_split
from splitmart.plans.events.steps import store_clean_events, store_sessions
from splitmart.plans.marts import steps
from splitmart.plans.shop import ShopContext
from splitmart.scaling.concurrency import run_concurrently
from splitmart.schemas import EXPOSURE_MART_SCHEMA
from splitmart.settings import DEFAULTS, Settings


def build_user_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the clean events and rebuild the exposure mart from each user's first product view."""
    shop = ShopContext(spark, data_dir, settings)
    store_clean_events(shop)
    return steps.write_exposure_mart(shop, shop.lake.clean_events.read())


def build_user_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write clean events and sessions, rebuild both marts and return each user's outcomes."""
    shop = ShopContext(spark, data_dir, settings)
    run_concurrently(
        spark, partial(store_clean_events, shop), partial(store_sessions, shop)
    )
    return steps.build_marts(shop)


def publish_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build both marts, load them into the warehouse and return the published row for each user."""
    shop = ShopContext(spark, data_dir, settings)
    steps.build_and_publish_marts(shop)
    return steps.read_published_users(shop)


def verify_published_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish both marts and read back their row counts and variant splits, which should match."""
    shop = ShopContext(spark, data_dir, settings)
    steps.build_and_publish_marts(shop)

    def read_variant_counts(table_name: str) -> DataFrame:
        variant_counts = variant_split(shop.warehouse.read(table_name), numbered=True)
        return variant_counts.select(
            F.lit(table_name).alias("mart"),
            "variant",
            "row_count",
            variant_counts.agg(F.sum("row_count")).scalar().alias("mart_rows"),
            F.col("sort_order").cast("int"),
        )

    table_names = steps.EXPOSURE_TABLE, steps.OUTCOME_TABLE
    return union_batches(
        *run_concurrently(
            spark, *(partial(read_variant_counts, name) for name in table_names)
        )
    )


def eligible_exposures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's first product view during the experiment period."""
    shop = ShopContext(spark, data_dir, settings)
    exposures = marts.eligible_exposures(shop.events, settings.experiment)
    return marts.join_assignments(exposures, shop.arms).select(
        *EXPOSURE_MART_SCHEMA, "eligible_events"
    )


def activity_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report overall and post-exposure activity for each exposed user."""
    shop = ShopContext(spark, data_dir, settings)
    activity = metrics.activity_diagnostics(shop.events, shop.exposure_times)
    return marts.join_assignments(activity, shop.arms).select(
        "user_id", "variant", *activity.columns[1:]
    )


def outcome_window_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the events in each user's outcome window, to trace a metric to its source rows."""
    shop = ShopContext(spark, data_dir, settings)
    events = shop.events.select(
        "user_id", "event_id", "event_ts", "event_name", "net_revenue"
    )
    window_days = settings.experiment.outcome_window_days
    window_events = marts.events_in_window(events, shop.exposure_times, window_days)
    return window_events.select(*events.columns, "exposure_ts")


def outcome_window_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the sessions used to compute each user's mean session duration."""
    shop = ShopContext(spark, data_dir, settings)
    sessions = shop.sessions.select(
        "user_id", "session_id", "session_start_ts", "session_duration_seconds"
    )
    window_days = settings.experiment.outcome_window_days
    window_sessions = marts.filter_sessions_in_window(
        sessions, shop.exposure_times, window_days
    )
    return window_sessions.select(*sessions.columns, "exposure_ts")


def exposure_session_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the events in each user's exposure session, which determine whether they bounced."""
    shop = ShopContext(spark, data_dir, settings)
    events = shop.events.select(
        "user_id", "session_id", "event_id", "event_ts", "event_name"
    )
    session_events = marts.exposure_session_events(events, shop.exposure)
    return session_events.select(*events.columns, "exposure_ts")
