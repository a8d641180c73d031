"""Data quality checks on the raw source tables. Violations are reported but never fail a job."""

from pyspark.sql import DataFrame, SparkSession

from splitmart.frames import union_batches
from splitmart.operators import constraints, validation
from splitmart.plans.quality.steps import load_source_tables
from splitmart.plans.shop import ShopContext
from splitmart.schemas import ASSIGNMENTS, SESSIONS, SOURCE_TABLES
from splitmart.settings import DEFAULTS, Settings


def validate_raw_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count key violations, out-of-session events and invalid purchase fields before a load."""
    shop = ShopContext(spark, data_dir, settings)
    return validation.build_quality_report(
        shop.raw_events, shop.users, shop.raw_sessions, shop.products, settings.events
    )


def orphan_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List events that reference an unknown user, session or product."""
    shop = ShopContext(spark, data_dir, settings)
    return validation.orphan_events(
        shop.raw_events, shop.users, shop.raw_sessions, shop.products
    )


def events_outside_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List events that fall outside the time range of a matching session record."""
    shop = ShopContext(spark, data_dir, settings)
    return validation.events_outside_session(shop.raw_events, shop.raw_sessions)


def purchase_field_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List purchases missing price, quantity or discount, and other events with any of them set."""
    events = ShopContext(spark, data_dir, settings).raw_events
    return validation.find_purchase_field_violations(events, settings.events)


def duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    shop = ShopContext(spark, data_dir, settings)
    duplicates = [
        constraints.duplicate_keys(shop.source(table), table) for table in SOURCE_TABLES
    ]
    return union_batches(*duplicates).select(
        "table_name", "key_id", "experiment_name", "row_count", "version_count"
    )


def null_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List violations of the warehouse's NOT NULL constraints."""
    shop = ShopContext(spark, data_dir, settings)
    return union_batches(
        *(constraints.find_null_violations(shop.source(t), t) for t in SOURCE_TABLES)
    )


def orphan_user_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List sessions and assignments whose user is missing from the users table."""
    shop = ShopContext(spark, data_dir, settings)
    child_tables = SESSIONS, ASSIGNMENTS
    return union_batches(
        *(
            constraints.find_orphan_rows(shop.source(t), t, shop.users, "user_id")
            for t in child_tables
        )
    )


def domain_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List device types, variants and event types outside the warehouse's allowed values."""
    shop = ShopContext(spark, data_dir, settings)
    tables = [table for table in SOURCE_TABLES if table.domains]
    return union_batches(
        *(constraints.find_domain_violations(shop.source(t), t) for t in tables)
    )


def range_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List negative amounts, quantities below one, and sessions that end before they start."""
    shop = ShopContext(spark, data_dir, settings)
    tables = [table for table in SOURCE_TABLES if table.ranges]
    return union_batches(
        *(constraints.range_violations(shop.source(t), t) for t in tables)
    )


def invalid_event_properties(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List events whose properties are not valid JSON."""
    events = ShopContext(spark, data_dir, settings).raw_events
    return constraints.find_invalid_json(
        events.select("event_id", "properties"), "properties"
    )


def constraint_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count violations per table and warehouse constraint, including zero counts."""
    shop = ShopContext(spark, data_dir, settings)
    source_dfs = {table.name: shop.source(table) for table in SOURCE_TABLES}
    reports = []
    for table in SOURCE_TABLES:
        parent_dfs = {key: source_dfs[name] for key, name in table.parents.items()}
        reports.append(
            constraints.constraint_report(source_dfs[table.name], table, parent_dfs)
        )
    return union_batches(*reports)


def load_warehouse_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load rows that satisfy all constraints into SQL tables and quarantine the rest."""
    return load_source_tables(ShopContext(spark, data_dir, settings))
