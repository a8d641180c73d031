"""Jobs that ingest the CSV files in the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.operators import staging
from splitmart.plans.ingest.steps import (
    STAGED_TABLES,
    ingest_feeds,
    stage_feed,
    stage_feeds,
)
from splitmart.plans.shop import ShopContext
from splitmart.scaling.concurrency import run_concurrently
from splitmart.schemas import (
    ASSIGNMENTS,
    CLEAN_EVENT_COLUMNS,
    EVENTS,
    PRODUCTS,
    SESSIONS,
    USERS,
)
from splitmart.settings import DEFAULTS, Settings
from splitmart.sources.files import read_parquet, write_parquet
from splitmart.sources.landing import (
    build_file_report,
    parse_lines,
    parse_typed_records,
)


def read_csv_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each landed file by its own header; report line and record counts and missing columns."""
    lines = ShopContext(spark, data_dir, settings).landed_lines()
    return build_file_report(parse_lines(lines, settings.landing), settings.landing)


def coerce_csv_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the valid, missing and unparseable values in each typed column of each feed."""
    return staging.build_coercion_report(
        ShopContext(spark, data_dir, settings).landed_lines(), settings.landing
    )


def stage_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the staged users with the landed records that have a valid ID."""
    return stage_feed(ShopContext(spark, data_dir, settings), USERS).drop(
        "extra_columns"
    )


def stage_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the staged products with the landed records; unparseable prices become null."""
    return stage_feed(ShopContext(spark, data_dir, settings), PRODUCTS).drop(
        "extra_columns"
    )


def stage_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the staged sessions with the landed records, adding each session's duration."""
    return stage_feed(ShopContext(spark, data_dir, settings), SESSIONS).drop(
        "extra_columns"
    )


def stage_assignments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the staged assignments with each user's first landed record."""
    staged = stage_feed(ShopContext(spark, data_dir, settings), ASSIGNMENTS)
    return staged.select(
        "user_id", "experiment_id", "variant", "assignment_ts", "line_id"
    )


def stage_all_feeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage all four feeds and report file, line, record and staged row counts per feed."""
    shop = ShopContext(spark, data_dir, settings)
    staged_counts = [
        staged.agg(F.lit(table.feed).alias("feed"), F.count("*").alias("staged_rows"))
        for table, staged in zip(STAGED_TABLES, stage_feeds(shop))
    ]
    return (
        union_batches(shop.landed(STAGED_TABLES).files(), *staged_counts)
        .groupBy("feed")
        .agg(
            F.count("file_name").alias("file_count"),
            F.count("missing_columns").alias("refused_files"),
            F.expr("coalesce(sum(data_lines), 0) AS data_lines"),
            F.expr("coalesce(sum(records), 0) AS records"),
            F.sum("staged_rows").alias("staged_rows"),
        )
    )


def clean_csv_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load landed events into the daily clean table, with variants from landed assignments."""
    tables_by_feed = ingest_feeds(ShopContext(spark, data_dir, settings), [ASSIGNMENTS])
    return tables_by_feed[EVENTS.feed].select("line_id", *CLEAN_EVENT_COLUMNS)


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine lines rejected during staging or cleaning, with the reason, for later repair."""
    shop = ShopContext(spark, data_dir, settings)
    rejected_lines = staging.find_rejected_lines(shop.landed_lines(), settings.landing)
    return write_parquet(rejected_lines, shop.lake.quarantine)


def union_event_batches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write loaded and landed events as two batches and read them back with a merged schema."""
    shop = ShopContext(spark, data_dir, settings)
    batches_dir = shop.lake.event_batches

    def write_landed_batch() -> DataFrame:
        records = parse_typed_records(
            shop.landed_lines([EVENTS]), EVENTS, settings.landing
        )
        landed_events = records.select(
            *EVENTS.feed_columns, "extra_columns.device_type"
        )
        return write_parquet(landed_events, f"{batches_dir}/batch_name=landed")

    def write_loaded_batch() -> DataFrame:
        return write_parquet(shop.raw_events, f"{batches_dir}/batch_name=loaded")

    run_concurrently(spark, write_landed_batch, write_loaded_batch)
    batches = read_parquet(spark, batches_dir, mergeSchema=True)
    return batches.select("batch_name", *EVENTS.columns, "device_type")
