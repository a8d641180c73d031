"""Warehouse constraint checks for auditing violations and validating rows before loading.

Parquet does not enforce constraints, so each one declared in ``splitmart.schemas`` runs as a query.
Values are compared without normalization, and duplicate rows count as separate violations.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import any_of, drop_null_keys, explode_rows, exclude_known_keys
from splitmart.functions.json_text import is_json
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import is_broadcastable, materialize_with_stats
from splitmart.scaling.skew import lookup
from splitmart.schemas import SourceTable


def null_checks(table: SourceTable) -> dict[str, Column]:
    """Return a violation predicate for each non-nullable column."""
    return {
        name: F.isnull(name)
        for name in table.feed_columns
        if name not in table.nullable
    }


def domain_checks(table: SourceTable) -> dict[str, Column]:
    """Return a violation predicate for each column with a set of allowed values. Nulls pass."""
    return {
        name: ~F.col(name).isin(*allowed) for name, allowed in table.domains.items()
    }


def range_checks(table: SourceTable) -> dict[str, Column]:
    """Return a violation predicate for each column with a range constraint. Nulls pass."""
    return {name: ~F.expr(rule) for name, rule in table.ranges.items()}


def json_checks(table: SourceTable) -> dict[str, Column]:
    """Return a violation predicate for each JSON column. Nulls pass."""
    return {name: ~is_json(F.col(name)) for name in table.json_columns}


ROW_CHECKS = {
    "not_null": null_checks,
    "domain": domain_checks,
    "range": range_checks,
    "json": json_checks,
}


def find_null_violations(df: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row for each null in a non-nullable column."""
    return _violations(df, table, null_checks(table)).drop("bad_value")


def find_domain_violations(df: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row for each value outside its column's allowed values."""
    return _violations(df, table, domain_checks(table))


def range_violations(df: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row for each out-of-range value."""
    return _violations(df, table, range_checks(table)).drop("bad_value")


def find_invalid_json(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is non-null and not valid JSON."""
    return drop_null_keys(df, [column]).filter(~is_json(F.col(column)))


def duplicate_keys(df: DataFrame, table: SourceTable) -> DataFrame:
    """Return each duplicate primary key with its row count and number of distinct versions."""
    first_key, *other_keys = table.primary_key
    return (
        drop_null_keys(df, table.primary_key)
        .groupBy(*table.feed_columns)
        .count()
        .groupBy(
            F.lit(table.name).alias("table_name"),
            F.col(first_key).alias("key_id"),
            *other_keys,
        )
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def find_unknown_keys(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` value missing from ``parent``, including null, with its row ``count``."""
    return exclude_known_keys(df.groupBy(key).count(), parent, key)


def flag_unknown_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add an ``unknown_<key>`` flag per parent, true for non-null keys missing from that table.

    If a parent is too large to broadcast, the typically small set of unknown keys is computed first
    and joined instead, which usually avoids shuffling full rows.
    """
    flagged = df
    for key, parent in parents.items():
        parent_keys = parent.select(key).distinct()
        if is_broadcastable(parent_keys):
            lookup_keys = parent_keys
            is_unknown = f"listed IS NULL AND {key} IS NOT NULL"
        else:
            unknown_keys = find_unknown_keys(df, parent, key).select(key)
            lookup_keys = materialize_with_stats(unknown_keys)
            is_unknown = "listed IS NOT NULL"
        lookup_df = lookup_keys.selectExpr(key, "true AS listed")
        joined = lookup(flagged, lookup_df, [key], skewed_like=df)
        flagged = joined.withColumn(f"unknown_{key}", F.expr(is_unknown)).drop("listed")
    return flagged


def find_orphan_rows(
    df: DataFrame, table: SourceTable, parent: DataFrame, key: str
) -> DataFrame:
    """Return the identifiers of rows whose non-null foreign ``key`` is missing from ``parent``."""
    row_keys = df.select(*_row_identity_columns(table), key)
    return (
        flag_unknown_keys(row_keys, {key: parent})
        .filter(f"unknown_{key}")
        .select(*row_keys.columns)
    )


def constraint_report(
    df: DataFrame, table: SourceTable, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the violations of every constraint on a table, including zero counts."""
    counts = [
        (kind, name, F.count_if(is_violation))
        for kind, build_checks in ROW_CHECKS.items()
        for name, is_violation in build_checks(table).items()
    ]
    counts += [("foreign_key", key, F.count_if(f"unknown_{key}")) for key in parents]
    row_level_report = flag_unknown_keys(df, parents).agg(
        explode_rows(
            {"kind": kind, "column_name": name, "violations": n}
            for kind, name, n in counts
        )
    )
    primary_key_report = (
        drop_null_keys(df, table.primary_key)
        .groupBy(*table.primary_key)
        .count()
        .agg(
            F.lit("primary_key").alias("kind"),
            F.lit(",".join(table.primary_key)).alias("column_name"),
            F.expr("coalesce(sum(count - 1), 0) AS violations"),
        )
    )
    return row_level_report.unionByName(primary_key_report).select(
        F.lit(table.name).alias("table_name"), "*"
    )


def classify_rows(
    df: DataFrame, table: SourceTable, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``row_class``: invalid, orphan, duplicate or loaded, in that order of precedence.

    Rows are materialized with a unique ID, so deduplication only has to group keys and IDs to pick
    one row per primary key, even among exact duplicates.
    """
    is_invalid = any_of(
        is_violation
        for build_checks in ROW_CHECKS.values()
        for is_violation in build_checks(table).values()
    )
    is_orphan = any_of(F.col(f"unknown_{key}") for key in parents)
    validated = cut_lineage(
        flag_unknown_keys(df, parents).select(
            *(F.col(name).cast(data_type) for name, data_type in table.columns.items()),
            F.when(is_invalid, "invalid").when(is_orphan, "orphan").alias("row_class"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    # Keep the earliest delivery and break ties by content hash, so reruns load the same version.
    precedence = F.struct(*table.log_columns, F.xxhash64(*table.columns), "serial")
    duplicates = (
        validated.filter("row_class IS NULL")
        .groupBy(*table.primary_key)
        .agg(
            F.min_by("serial", precedence).alias("winner"),
            F.count("*").alias("versions"),
        )
        .filter("versions > 1")
    )
    row_class = (
        "coalesce(row_class, if(serial != winner, 'duplicate', 'loaded')) AS row_class"
    )
    joined = lookup(validated, materialize_with_stats(duplicates), table.primary_key)
    return joined.selectExpr(*table.columns, row_class)


def _violations(
    df: DataFrame, table: SourceTable, checks: Mapping[str, Column]
) -> DataFrame:
    check_results = explode_rows(
        {
            "column_name": name,
            "bad_value": F.col(name).cast("string"),
            "offends": is_violation,
        }
        for name, is_violation in checks.items()
    )
    invalid_rows = df.filter(any_of(checks.values()))
    return (
        invalid_rows.select(*_row_identity_columns(table), check_results)
        .filter("offends")
        .drop("offends")
    )


def _row_identity_columns(table: SourceTable) -> list[Column]:
    return [F.lit(table.name).alias("table_name"), F.col(table.row_id).alias("row_id")]
