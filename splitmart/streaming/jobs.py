"""Jobs that populate each streaming table by replaying the stored source table in batches."""

from pyspark.sql import DataFrame, SparkSession

from splitmart.plans.shop import ShopContext
from splitmart.settings import DEFAULTS, Settings
from splitmart.streaming.marts import (
    CheckoutCompletionTable,
    FirstExposureTable,
    UserOutcomesTable,
)
from splitmart.streaming.monitors import HourlyFunnelTable, QualityMonitorTable
from splitmart.streaming.records import (
    CleanEventsTable,
    CurrentSessionsTable,
    DeduplicatedEventsTable,
)
from splitmart.streaming.replay import replay


def stream_clean_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean incoming events and append them to a date-partitioned table."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(CleanEventsTable(shop), shop.raw_events, "received_ts")


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate events, keeping the first delivery no matter how late a duplicate arrives."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(DeduplicatedEventsTable(shop), shop.raw_events, "received_ts")


def stream_session_upserts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest record for each session, handling out-of-order updates."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(CurrentSessionsTable(shop), shop.raw_sessions, "session_end_ts")


def stream_first_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the exposure mart, correcting it when an earlier view arrives late."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(FirstExposureTable(shop), shop.raw_events, "received_ts")


def stream_user_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain conversion, revenue, engagement, bounce and retention metrics per exposed user."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(UserOutcomesTable(shop), shop.raw_events, "received_ts")


def stream_checkout_completion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match incoming checkouts to the purchases that follow within half an hour."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(CheckoutCompletionTable(shop), shop.raw_events, "received_ts")


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain hourly funnel counts and revenue per variant, routing late events to a side table."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(HourlyFunnelTable(shop), shop.raw_events, "received_ts")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run data quality checks on incoming raw events and report the results by arrival hour."""
    shop = ShopContext(spark, data_dir, settings)
    return replay(QualityMonitorTable(shop), shop.raw_events, "received_ts")
