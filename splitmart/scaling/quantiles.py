"""Exact quantiles without collecting all of a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitmart.frames import explode_rows
from splitmart.scaling.sizing import materialize_with_stats
from splitmart.scaling.skew import lookup

SKETCH_ACCURACY = 10_000

# Fraction of rows included on each side of a quantile: five times the sketch's rank error.
RANK_ERROR_MARGIN = 5 / SKETCH_ACCURACY


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``column`` per key, one column per probability.

    Spark's ``percentile`` holds all values of a group in memory. Instead, this uses a sketch to
    bound each quantile. Values outside the bounds are only counted, and those inside (about 0.1%
    of a large group) are ranked. The input is scanned twice, and keys must not be null.
    """
    values_df = df.select(*keys, F.col(column).cast("double").alias("value")).dropna()
    bounded_df = lookup(
        values_df,
        materialize_with_stats(
            _estimate_quantile_bounds(values_df, keys, probabilities)
        ),
        keys,
        "inner",
    )
    clamp_expr = """CASE
        WHEN value < low THEN double('-inf') WHEN value > high THEN double('inf') ELSE value
        END AS value"""
    counts_df = bounded_df.groupBy(
        *keys, "name", "position", F.expr(clamp_expr)
    ).count()
    value_window = Window.partitionBy(*keys, "name").orderBy("value")
    neighbours_df = (
        counts_df.withColumn("passed", F.sum("count").over(value_window))
        .groupBy(*keys, "name", "position")
        .agg(
            F.expr("min(value) FILTER (WHERE passed > floor(position)) AS below"),
            F.expr("min(value) FILTER (WHERE passed > ceil(position)) AS above"),
        )
    )
    quantile = F.expr("""if(abs(below) + abs(above) < double('inf'),
              below + (above - below) * (position - floor(position)),
              raise_error('a quantile lies outside the bracket of its sketch'))""")
    return neighbours_df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("name") == name, quantile)).alias(name)
            for name in probabilities
        )
    )


def _estimate_quantile_bounds(
    values_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each quantile's zero-based ``position`` and bounds per key (null if unbounded)."""
    bound_probabilities = [
        min(1.0, max(0.0, q + sign * RANK_ERROR_MARGIN))
        for q in probabilities.values()
        for sign in (-1, 1)
    ]
    sketch_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.percentile_approx("value", bound_probabilities, SKETCH_ACCURACY).alias(
            "edges"
        ),
    )
    # Rank small groups in full, since the margin would not cover both interpolation points.
    bounds = F.when(F.col("size") > SKETCH_ACCURACY, F.col("edges"))
    return sketch_df.select(
        *keys,
        explode_rows(
            {
                "name": name,
                "position": (F.col("size") - 1) * float(probability),
                "low": bounds[2 * index],
                "high": bounds[2 * index + 1],
            }
            for index, (name, probability) in enumerate(probabilities.items())
        ),
    )
