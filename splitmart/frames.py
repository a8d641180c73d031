"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.errors import MissingColumnsError


def require_columns(df: DataFrame, required: Iterable[str], label: str) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing every missing required column."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{label} lack required columns: {', '.join(missing)}"
        )
    return df


def map_columns(
    df: DataFrame, mapping: Mapping[str, str], required: Iterable[str], label: str
) -> DataFrame:
    """Rename columns to their canonical names, unless taken, and validate the required ones."""
    existing = df.columns
    renames = {
        old: new
        for old, new in mapping.items()
        if old in existing and new not in existing
    }
    return require_columns(
        df.withColumnsRenamed(renames) if renames else df, required, label
    )


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry of ``types`` that is missing from ``df``."""
    existing = df.columns
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in existing
    }
    return df.withColumns(missing) if missing else df


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null key. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def min_per_key(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Deduplicate a dimension to one row per non-null key, taking each column's non-null minimum."""
    min_exprs = [F.min(name).alias(name) for name in columns]
    return drop_null_keys(df, [key]).groupBy(key).agg(*min_exprs)


def exclude_known_keys(df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df``, already unique by key, whose key is not in ``known_df``.

    Uses a left join because the optimiser would push an anti join below the aggregate that
    deduplicated the rows, sending all rows of a hot key to one task. An outer join is not moved.
    """
    known_keys = known_df.select(key).distinct().withColumn("_known", F.lit(True))
    return df.join(known_keys, key, "left").filter("_known IS NULL").drop("_known")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    The optimiser inlines a regular column's expression into every filter that references it. It
    does not inline through a generator, so these columns are produced by a single-row generator.
    """
    values = F.struct(
        *(column.alias(f"_once_{name}") for name, column in columns.items())
    )
    return (
        df.select("*", F.inline(F.array(values)))
        .drop(*columns)
        .withColumnsRenamed({f"_once_{name}": name for name in columns})
    )


def explode_rows(row_specs: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that yields one row per mapping of column names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row_spec.items()))
        for row_spec in row_specs
    ]
    return F.inline(F.array(*structs))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))
