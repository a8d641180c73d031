import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from splitmart.llm.jobs import rotating_weights, source_mix
from splitmart.llm.mixing import mix_sources
from splitmart.llm.quota_flow import STEPS_PER_EPOCH, capped_targets, min_cost_max_flow
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns


def test_excess_is_redistributed_until_all_targets_fit_their_caps():
    caps = {"a": 30, "b": 150, "c": 900, None: 0}
    assert capped_targets({"a": 5, "b": 2, "c": 1, None: 5}, caps, 360) == {
        "a": 30,
        "b": 150,
        "c": 180,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "c")], 3)
    pools = {pattern: rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in pools for source in pattern]

    def score_flow(amounts) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = inflow <= Counter(quotas) and all(
            outflow[p] <= 2 * pools[p] for p in pools
        )
        cost = sum(
            STEPS_PER_EPOCH * (n + 1) // pools[p]
            for p in pools
            for n in range(outflow[p])
        )
        return is_feasible, inflow.total(), -cost

    flow = min_cost_max_flow(pools, quotas, max_epochs=2)
    candidates = product(
        *(range(min(2 * pools[pool], quotas[source]) + 1) for pool, source in arcs)
    )
    assert score_flow([flow[pool][source] for pool, source in arcs]) == max(
        map(score_flow, candidates)
    )


def test_overlapping_sources_share_documents_before_repeating_any(large):
    sources = ["web"] * 300 + ["web,code"] * 200 + ["code"] * 100
    docs = documents(
        large, [(n, prose(n, 10), source) for n, source in enumerate(sources)]
    )
    mix = mix_sources(docs, {"web": 2, "code": 1}, memberships=F.split("source", ","))
    assert Counter((row.source, *row.draws) for row in mix.documents.collect()) == {
        ("web", "web"): 300,
        ("web,code", "web"): 100,
        ("web,code", "code"): 100,
        ("code", "code"): 100,
    }
    assert sorted(mix.sources.collect()) == [
        ("code", 3000, 2000, 2000),
        ("web", 5000, 4000, 4000),
    ]


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, large):
    rows = [(n, prose(n, 5 + n % 7), "hot" if n % 3 else "cold") for n in range(300)]

    def get_sampled_sizes(docs, seed: int) -> dict:
        mix = mix_sources(docs, {"hot": 1, "cold": 1}, seed=seed)
        return dict(mix.documents.select("doc_id", "taken").collect())

    baseline = get_sampled_sizes(documents(spark, rows), 1)
    assert baseline == get_sampled_sizes(
        documents(large, reversed(rows)).repartition(5), 1
    )
    assert baseline != get_sampled_sizes(documents(spark, rows), 2)


def test_each_source_in_sample_is_within_half_a_document_of_target(spark, sample_dir):
    sources = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "source"
    )
    rows = source_mix(spark, sample_dir).join(sources, "doc_id").collect()
    assert len(rows) == sources.count()
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [*EDGE_CASE_ROWS, (1, prose(1), "rare"), (2, "", "nil")]
    docs = add_conflicting_columns(documents(spark, rows))
    mix = mix_sources(docs, rotating_weights)
    targets = dict(mix.sources.select("source", "target").collect())
    assert targets == {"nil": 0, "rare": 360, None: 40_360}
    assert mix.documents.count() == len(EDGE_CASE_ROWS) + 2
    counts = Counter(row.doc_id for row in mix.rows().collect())
    assert (
        counts[1],
        counts[904],
        counts[901],
        counts[902],
        counts[2],
        counts.total(),
    ) == (3, 1, 0, 0, 0, 7)
    assert mix_sources(documents(spark, []), rotating_weights).rows().isEmpty()
