import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from splitmart.llm.corpus import create_local_df
from splitmart.llm.jobs import near_duplicate_groups
from splitmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_pairs(
    nodes: list, fingerprints: list[int], max_distance: int
) -> list[tuple]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    is_near = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return [(nodes[a], nodes[b]) for a, b in zip(*np.nonzero(is_near))]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \v",
        "One",
        "ÉTÉ\u00a0x  Y",
        "a b c d",
        "a a a a a\x1c",
        prose(1),
        prose(2, 40_000),
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "bucket_limit"), [(3, 128), (4, 2048), (1, 2048)])
def test_edges_yield_same_components_as_brute_force(large, distance, bucket_limit):
    rng, values = random.Random(distance), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    # Add a hot bucket: many fingerprints that share one segment and differ in the other.
    values |= {
        sum(1 << bit for bit in rng.sample(range(32, 64), 4)) for _ in range(150)
    }
    nodes = [value - 2**63 for value in values]
    fingerprints_df = create_local_df(
        large, [(node,) for node in nodes], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, bucket_limit).collect()
    expected = reference_connected_components(
        nodes, find_near_pairs(nodes, nodes, distance)
    )
    assert reference_connected_components(nodes, edges) == expected
    assert 1 < len(set(expected.values())) < len(nodes)


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = near_duplicate_groups(spark, sample_dir).collect()
    ids = [row.doc_id for row in rows]
    fingerprints = [int(row.fingerprint, 16) for row in rows]
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows)
    expected = reference_connected_components(
        ids, find_near_pairs(ids, fingerprints, 3)
    )
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_handles_edge_case_rows_and_large_duplicate_group(large):
    duplicates = [
        (doc_id, prose(5).replace("a", "A", doc_id % 3)) for doc_id in range(10, 310)
    ]
    docs = add_conflicting_columns(documents(large, EDGE_CASE_ROWS + duplicates))
    group_sizes = Counter(
        row.component_id for row in find_near_duplicates(docs).collect()
    )
    assert group_sizes == {10: 300, 901: 4, 904: 1, 905: 2, 906: 2, None: 1}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [10, 901, 904, 905, 906, 906, None]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_deduplication_shuffles_rows_and_representatives_once_each(large):
    deduped_df = drop_near_duplicates(documents(large, [(1, prose(1))]))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(\S*leader", plan)) == 2


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
