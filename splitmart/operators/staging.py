"""Build staged tables from typed CSV records, and report type coercions and rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import any_of, drop_null_keys
from splitmart.functions.text import collection_literal, normalize_event_name
from splitmart.functions.times import duration_seconds
from splitmart.operators.assignments import first_assignments
from splitmart.operators.cleaning import normalize_events
from splitmart.scaling.skew import lookup
from splitmart.schemas import (
    ASSIGNMENTS,
    EVENTS,
    MONEY_TYPE,
    PRODUCTS,
    SESSIONS,
    SOURCE_TABLES,
    USERS,
    SourceTable,
)
from splitmart.settings import Events, Landing, Settings
from splitmart.sources.landing import (
    get_field,
    cast_field,
    is_missing,
    parse_lines,
    add_typed_fields,
)

LINE_COLUMNS = ["line_id", "feed", "file_name", "line_no", "reason", "line"]


def stage_users(records: DataFrame) -> DataFrame:
    """Drop user records with a null key. Duplicates are kept."""
    return drop_null_keys(records, USERS.essential).drop("absent")


def stage_products(records: DataFrame) -> DataFrame:
    """Drop product records with a null key. Duplicates are kept."""
    return drop_null_keys(records, PRODUCTS.essential).drop("absent")


def stage_sessions(records: DataFrame) -> DataFrame:
    """Drop session records with a null key and add the signed duration. Duplicates are kept."""
    duration = duration_seconds(F.col("session_start_ts"), F.col("session_end_ts"))
    valid_records = drop_null_keys(records, SESSIONS.essential).drop("absent")
    return valid_records.withColumn("session_duration_seconds", duration)


def stage_assignments(records: DataFrame, default_experiment: str) -> DataFrame:
    """Keep each user's first record. Files with no experiment column use ``default_experiment``."""
    with_experiment = _fill_experiment_name(records, default_experiment)
    return first_assignments(with_experiment.drop("absent"), "line_id")


def clean_event_records(records: DataFrame, event_settings: Events) -> DataFrame:
    """Normalize event records, using ``event_ts`` as ``received_ts``. Variants are not attached."""
    with_received_ts = records.withColumn("received_ts", F.col("event_ts"))
    return normalize_events(
        with_received_ts, event_settings, has_column("discount_amount")
    ).drop("absent")


def to_source_table(
    records: DataFrame, table: SourceTable, settings: Settings
) -> DataFrame:
    """Map all records to the source table schema, in file sequence and with no ingestion delay.

    A table cannot record that a file lacked a column, so the staging and cleaning defaults are
    applied here: the default experiment for assignments and a discount of 0 for purchases.
    """
    if table is ASSIGNMENTS:
        records = _fill_experiment_name(records, settings.experiment.name)
    if table is EVENTS:
        event_name = normalize_event_name(F.col("event_type"), settings.events.aliases)
        needs_default = (event_name == settings.events.purchase) & ~has_column(
            "discount_amount"
        )
        discount = F.when(needs_default, F.lit(0).cast(MONEY_TYPE)).otherwise(
            F.col("discount_amount")
        )
        records = records.withColumn("discount_amount", discount)
    source_columns = {"assignment_seq": "line_id", "received_ts": "event_ts"}
    return records.select(
        *(F.col(source_columns.get(name, name)).alias(name) for name in table.columns)
    )


def has_column(name: str) -> Column:
    """Check whether a typed record's source file has the given column."""
    return ~F.array_contains("absent", name)


def build_coercion_report(lines: DataFrame, landing: Landing) -> DataFrame:
    """Count readable, missing and unreadable fields per feed and non-string column."""
    types_by_feed = {
        table.feed: {
            name: dtype
            for name, dtype in table.feed_columns.items()
            if dtype != "string"
        }
        for table in SOURCE_TABLES
    }
    declared_types = collection_literal(
        types_by_feed, "map<string, map<string, string>>"
    )[F.col("feed")]
    field = F.col("field")
    cast_status = F.when(is_missing(field, landing), "missing")
    for dtype in sorted(
        {dtype for columns in types_by_feed.values() for dtype in columns.values()}
    ):
        is_readable = cast_field(field, dtype, landing).isNotNull()
        cast_status = cast_status.when(
            (F.col("kind") == dtype) & is_readable, "readable"
        )
    cast_statuses = "readable", "missing", "unreadable"
    return (
        parse_lines(lines, landing)
        .filter("status = 'record'")
        .select("*", F.explode(declared_types).alias("column_name", "kind"))
        .select(
            "feed",
            "column_name",
            "kind",
            get_field(F.col("column_name")).alias("field"),
        )
        .filter("field IS NOT NULL")
        .withColumn("verdict", cast_status.otherwise("unreadable"))
        .groupBy("feed", "column_name")
        .agg(
            *(
                F.count_if(F.col("verdict") == name).alias(name)
                for name in cast_statuses
            )
        )
    )


def find_rejected_lines(lines: DataFrame, landing: Landing) -> DataFrame:
    """Return data lines excluded from the staged and clean tables, with the first rejection reason."""
    other_tables = [table for table in SOURCE_TABLES if table is not ASSIGNMENTS]
    assignments = _add_rejection_reason(lines, landing, [ASSIGNMENTS])
    first_lines = (
        assignments.filter("reason IS NULL")
        .groupBy("user_id")
        .agg(F.min("line_id").alias("first_line_id"))
    )
    reason = F.expr(
        "coalesce(reason, if(line_id > first_line_id, 'repeated_assignment', NULL))"
    )
    assignments = lookup(assignments, first_lines, ["user_id"]).withColumn(
        "reason", reason
    )
    return (
        _add_rejection_reason(lines, landing, other_tables)
        .select(*LINE_COLUMNS)
        .unionByName(assignments.select(*LINE_COLUMNS))
        .filter("reason IS NOT NULL")
    )


def _fill_experiment_name(records: DataFrame, default: str) -> DataFrame:
    experiment = F.when(has_column("experiment_name"), F.col("experiment_name"))
    return records.withColumn("experiment_name", experiment.otherwise(default))


def _add_rejection_reason(
    lines: DataFrame, landing: Landing, tables: list[SourceTable]
) -> DataFrame:
    """Return the data lines for ``tables`` with a row-level rejection ``reason``, null if valid."""
    key_types = {
        name: table.columns[name] for table in tables for name in table.essential
    }
    has_null_key = any_of(
        (F.col("feed") == table.feed) & any_of(map(F.isnull, table.essential))
        for table in tables
    )
    reason = F.when(F.col("status") != "record", F.col("status")).when(
        has_null_key, "missing_key"
    )
    data_lines = parse_lines(lines, landing, tables).filter("status != 'header'")
    validated = add_typed_fields(data_lines, key_types, landing).withColumn(
        "reason", reason
    )
    return validated.select(*LINE_COLUMNS, "user_id")
