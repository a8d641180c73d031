"""Order-dependent operators that avoid sorting a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from splitmart.frames import union_batches
from splitmart.functions.text import collection_literal
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import get_shuffle_partitions
from splitmart.scaling.skew import detect_hot_keys

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def agg_first_by(value: Column | str, order_by: SortOrder) -> Column:
    """Return an aggregate of the first ``value`` by ``order_by``, ascending with nulls last."""
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in order_by]
    return F.min_by(
        value, F.struct(*(field for col in sort_cols for field in (col.isNull(), col)))
    )


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order_by``, with nulls last.

    Each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if any(isinstance(field.dataType, MapType) for field in df.schema):
        first_row = agg_first_by(F.struct(*value_cols), order_by)
    else:
        # Rows without map columns are orderable, which avoids a separate sort-key struct.
        sort_fields = [f"isnull(`{name}`), `{name}`" for name in order_by]
        remaining_fields = [f"`{name}`" for name in value_cols if name not in order_by]
        first_row = F.expr(f"min(struct({', '.join(sort_fields + remaining_fields)}))")
    first_rows_df = df.groupBy(*keys).agg(first_row.alias("_first"))
    return first_rows_df.selectExpr(*keys, *(f"_first.`{name}`" for name in value_cols))


def preview(df: DataFrame, order_by: SortOrder, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered in a ``sort_order`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("sort_order"), "*")


def add_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number, offsetting each sorted partition by the rows before it."""
    id_cols = {
        _SLICE_COLUMN: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = cut_lineage(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy(_SLICE_COLUMN).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = cumulative_count + 1 - first_id
        cumulative_count += row_count
    offset = collection_literal(offsets, "array<bigint>")[F.col(_SLICE_COLUMN)]
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop(
        _SLICE_COLUMN
    )


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[str], Column],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the aggregate of ``input_col`` over preceding rows with the same key.

    The result is null on each key's first row. ``agg_func`` must be ``sum``, ``min`` or ``max``.
    """
    return add_running_aggregates(
        df, keys, order_by, {output_col: (agg_func, input_col)}
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, tuple[Callable[[str], Column], str]],
) -> DataFrame:
    """Apply ``add_running_aggregate`` for several aggregates in a single sort.

    Each aggregate must use a distinct input column. Non-hot keys use a plain window. Hot keys are
    range-partitioned, and each partition starts with a carry-in row that aggregates the preceding
    partitions.
    """

    def build_window_exprs(
        partition_cols: SortOrder, sort_cols: SortOrder
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        return {
            name: agg_func(column).over(window)
            for name, (agg_func, column) in aggregates.items()
        }

    hot_keys = detect_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumns(build_window_exprs(keys, order_by))
    non_hot_result = df.filter(~hot_keys.is_hot).withColumns(
        build_window_exprs(keys, order_by)
    )

    # Break ties on the input partition id so that even exact duplicates can span partitions.
    # Materialize the result, since re-evaluation could sample different range boundaries.
    partitioned_df = cut_lineage(
        df.filter(hot_keys.is_hot)
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(4 * get_shuffle_partitions(df), *keys, *order_by, "_origin")
        .select(*df.columns, F.spark_partition_id().alias(_SLICE_COLUMN))
    )
    carry_in_exprs = build_window_exprs(keys, [_SLICE_COLUMN])
    carry_in_df = (
        partitioned_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(
                agg_func(column).alias(column)
                for agg_func, column in aggregates.values()
            )
        )
        .withColumns(
            {column: carry_in_exprs[name] for name, (_, column) in aggregates.items()}
        )
        .withColumn("_carried", F.lit(True))
    )
    hot_result = (
        union_batches(partitioned_df, carry_in_df)
        .withColumns(
            build_window_exprs([*keys, _SLICE_COLUMN], [F.desc("_carried"), *order_by])
        )
        .filter("_carried IS NULL")
    )
    return non_hot_result.unionByName(hot_result.drop(_SLICE_COLUMN, "_carried"))


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
) -> DataFrame:
    """Add to each left row its key's earliest ``right_time_col`` at or after ``left_time_col``.

    Unions both inputs and takes a running minimum in descending time order, which avoids the row
    explosion of a range join.
    """
    timeline = union_batches(
        left.withColumn("_at", F.col(left_time_col)),
        right.select(
            *keys,
            F.col(right_time_col).alias("_at"),
            F.col(right_time_col).alias("_mark"),
        ),
    )
    descending_order = [F.desc("_at"), F.desc("_mark")]
    with_next_time = add_running_aggregate(
        timeline, keys, descending_order, F.min, "_mark", right_time_col
    )
    return with_next_time.filter("_mark IS NULL").drop("_at", "_mark")
