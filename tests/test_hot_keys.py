"""Test that skew-aware operators return exact results and spread hot keys across partitions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitmart.scaling import ordering, skew
from splitmart.scaling.quantiles import SKETCH_ACCURACY, compute_exact_quantiles
from splitmart.scaling.sizing import is_broadcastable, materialize_with_stats
from splitmart.sources.files import write_parquet
from tests.comparing import assert_rows_equal, collect_rows


def make_skewed_df(session, num_rows=6000):
    """Return a DataFrame with 1/3 of keys 7 and 1/6 null. Rows sharing a key are identical."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id END"
    return session.range(num_rows, numPartitions=12).selectExpr(f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(large, how):
    facts_df = make_skewed_df(large)
    lookup_df = large.range(3000).selectExpr("int(id) AS key", "id * 2 AS label")
    assert_rows_equal(
        skew.lookup(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = skew.lookup(
        make_skewed_df(session), session.range(3000).toDF("key"), ["key"]
    )
    hot_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key = 7")
    partition_sizes = [size for _, size in hot_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 800


def test_uniform_keys_are_not_salted(large):
    assert skew.detect_hot_keys(large.range(5000), ["id"]) is None


def test_detects_hot_key_confined_to_one_of_many_files(large, tmp_path, monkeypatch):
    path = str(tmp_path / "rows")
    write_parquet(make_skewed_df(large, 60_000).repartition(40), path)
    large.range(10_000, numPartitions=1).selectExpr("-1L AS key").write.mode(
        "append"
    ).parquet(path)
    stored_df = large.read.parquet(path)
    monkeypatch.setattr(skew, "PROBE_BYTES", skew.estimate_size_bytes(stored_df) // 10)
    monkeypatch.setattr(skew, "PROBE_BYTES_PER_PARTITION", 1)
    assert next(skew._iter_samples(stored_df)).count() < 10_000
    for df in (stored_df, stored_df.union(stored_df)):
        hot_keys_df = df.filter(skew.detect_hot_keys(df, ["key"]).is_hot).distinct()
        assert_rows_equal(hot_keys_df, [(-1,), (7,), (None,)])


def test_hot_key_count_is_not_capped(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(60_000).selectExpr("if(id < 45000, id % 1500, id) AS key")
    hot_keys = skew.detect_hot_keys(df, ["key"])
    assert_rows_equal(
        df.groupBy(hot_keys.pieces).agg(F.count_distinct("key")),
        [(16, 1500), (1, 15_000)],
    )


def test_large_compressible_table_is_not_broadcastable(spark):
    assert not is_broadcastable(
        materialize_with_stats(spark.range(3_000_000).selectExpr("id % 2 AS flag"))
    )


def test_lookup_joins_few_facts_to_large_table(spark):
    lookup_df = spark.range(5_000_000).selectExpr("id AS key", "id * 2 AS label")
    facts_df = spark.range(-1, 2).toDF("key")
    assert_rows_equal(
        skew.lookup(facts_df, lookup_df, ["key"]), [(-1, None), (0, 0), (1, 2)]
    )


def test_filtered_large_table_is_broadcastable_after_materializing(spark):
    filtered_df = spark.range(5_000_000).filter("id < 10")
    assert not is_broadcastable(filtered_df) and is_broadcastable(
        materialize_with_stats(filtered_df)
    )


@pytest.mark.parametrize("combine, fold", [(F.sum, sum), (F.min, min), (F.max, max)])
def test_running_aggregate_carries_across_partitions(large, combine, fold):
    rng = random.Random(5)
    # Tied rows have equal values, so their order does not matter.
    key_times = [
        (rng.choice([0, 0, None, n % 90]), rng.randrange(40)) for n in range(1500)
    ]
    rows = [(key, time, time * 37 % 11) for key, time in key_times]
    preceding, expected = defaultdict(list), []
    for key, time, value in sorted(rows, key=lambda row: -row[1]):
        expected.append(
            (key, time, value, fold(preceding[key]) if preceding[key] else None)
        )
        preceding[key].append(value)
    df = large.createDataFrame(rows, "key int, time int, value int")
    assert skew.detect_hot_keys(df, ["key"])
    assert_rows_equal(
        ordering.add_running_aggregate(
            df, ["key"], [F.desc("time")], combine, "value", "x"
        ),
        expected,
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    numbered_df = ordering.add_row_number(session.range(1000), [F.desc("id")], "number")
    assert_rows_equal(numbered_df, [(n, 1000 - n) for n in range(1000)])
    assert (
        collect_rows(ordering.add_row_number(session.range(0), ["id"], "number")) == []
    )


@pytest.mark.parametrize("payload", ["label", "map('label', label)"])
def test_first_row_per_key_keeps_whole_row_and_sorts_nulls_last(spark, payload):
    rows = [(1, None, 1, "a"), (1, 2, None, "b"), (1, 2, 9, None), (2, None, None, "c")]
    df = spark.createDataFrame(rows, "key int, x int, y int, label string")
    first_rows_df = ordering.get_first_row_per_key(
        df.withColumn("extra", F.expr(payload)), ["key"], ["x", "y"]
    )
    assert_rows_equal(first_rows_df.drop("extra"), rows[2:])


def test_quantiles_are_exact_in_large_tied_and_tiny_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "large": rng.lognormal(size=4 * SKETCH_ACCURACY),
        "just_large": rng.normal(size=SKETCH_ACCURACY + 1),
        "tied": rng.choice([0.0, 0.0, 0.0, -1.0, 5.0], 2 * SKETCH_ACCURACY),
        "pair": np.array([1.0, 3.0]),
        "single": np.array([2.5]),
    }
    probabilities = {"least": 0, "median": 0.5, "tail": 0.99, "most": 1}
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    actual = compute_exact_quantiles(
        spark.createDataFrame(rows, "g string, x double"), ["g"], "x", probabilities
    )
    quantiles = list(probabilities.values())
    assert_rows_equal(
        actual, [(g, *np.quantile(x, quantiles).tolist()) for g, x in groups.items()]
    )


def test_hot_struct_key_joins_to_table_with_nullable_fields(large):
    facts_df = large.range(300).selectExpr("struct(if(id < 200, 0L, id) AS id) AS key")
    lookup_df = large.range(250).selectExpr(
        "struct(nullif(id, 1L) AS id) AS key", "id AS value"
    )
    joined_df = skew.lookup(facts_df, lookup_df, ["key"], "inner")
    assert sorted(row.value for row in joined_df.collect()) == [0] * 200 + list(
        range(200, 250)
    )
