import random
import re
from collections import Counter
from math import log

import pytest

from splitmart.llm.corpus import create_local_df, read_table
from splitmart.llm.decontamination import (
    MatchConfig,
    find_benchmark_passages,
    flag_contaminated,
    window_fingerprints,
    join_within_hamming_radius,
)
from splitmart.llm.jobs import benchmark_contamination
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns


def benchmark(spark, rows):
    return create_local_df(spark, list(rows), "item_id long, text string")


def test_window_fingerprint_is_bitwise_majority(spark):
    rng = random.Random(0)
    windows = [[rng.getrandbits(64) - 2**63 for _ in range(n)] for n in range(1, 49)]
    windows += [[-1] * 48, [0] * 48, [-1] * 32]
    hashes_df = create_local_df(
        spark, list(enumerate(windows)), "n int, hashes array<long>"
    )
    actual = {
        n: value % 2**64 for n, value in window_fingerprints(hashes_df, 48).collect()
    }
    assert actual == {
        n: sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )
        for n, hashes in enumerate(windows)
    }


@pytest.mark.parametrize("radius", [3, 7])
def test_hamming_join_returns_exactly_the_fingerprints_within_radius(spark, radius):
    rng, centre = random.Random(0), 0x0123456789ABCDEF
    masks = [
        sum(1 << bit for bit in rng.sample(range(63), n % 12)) for n in range(3000)
    ]
    rows = [(n, 8, centre ^ mask) for n, mask in enumerate(masks)] + [(-1, 12, centre)]
    probes = create_local_df(spark, rows, "n int, window int, fingerprint long")
    entries = create_local_df(spark, [(8, centre)], "window int, fingerprint long")
    actual = sorted(
        row.n for row in join_within_hamming_radius(probes, entries, radius).collect()
    )
    assert actual == [n for n, mask in enumerate(masks) if mask.bit_count() <= radius]


def test_multi_pass_search_finds_copies_at_every_length_and_offset(large):
    items = {n: prose(1000 + n, n) for n in [*range(3, 62), 200]}
    rows = [
        (
            100 * n + offset,
            f"{'pad ' * offset}{item.replace(' ', ',\n').title()}{' end' * (n % 2)}",
        )
        for n, item in items.items()
        for offset in range(13)
    ]
    items = {n: item.title() for n, item in items.items()}
    config = MatchConfig(broadcast_bytes=5_000_000)
    matches = find_benchmark_passages(
        documents(large, rows), benchmark(large, items.items()), config
    )
    assert {
        (r.doc.doc_id, r.item_id, r.first_word, r.similarity) for r in matches.collect()
    } == {(doc_id, *divmod(doc_id, 100), 1.0) for doc_id, _ in rows}


def test_matches_are_scored_by_weighted_shingle_similarity(spark):
    instruction = prose(1, 44)
    words = prose(2, 100).split()
    items = [" ".join(words), *(f"{instruction} {prose(n, 10)}" for n in (3, 4, 5))]
    rows = [
        (1, " ".join([*words[:50], "changed", *words[51:]])),
        (2, " ".join([*words[:60], prose(6, 40)])),
        (3, " ".join(reversed(words))),
        (4, f"{instruction} {prose(7, 10)}"),
        (5, items[1].rpartition(" ")[0] + " changed"),
    ]
    matches = find_benchmark_passages(
        documents(spark, rows), benchmark(spark, enumerate(items))
    )
    shared_weight = 40 / (1 + log(3))
    # The best-matching passage in the last row ends before the changed word.
    assert {
        (r.doc.doc_id, r.item_id): r.similarity for r in matches.collect()
    } == pytest.approx(
        {(1, 0): 91 / 101, (5, 1): (shared_weight + 9) / (shared_weight + 10)}
    )


def test_embedded_copies_with_insertions_or_deletions_are_scored_in_full(spark):
    short, medium, long = (prose(n, n).split() for n in (38, 45, 200))
    copies = {
        (1, 0, 30 / 34): short[:34],
        (2, 0, 30 / 34): short[4:],
        (3, 1, 37 / 46): [*medium[:22], "inserted", *medium[22:]],
        (4, 1, 36 / 45): [*medium[:22], *medium[23:]],
        (5, 2, 192 / 240): [*long[:100], *(f"new{n}" for n in range(40)), *long[100:]],
        (6, 2, 162 / 200): [*long[:80], *long[110:]],
        (7, 0, 27 / 34): short[:31],
        (8, 2, 192 / 241): [*long[:100], *(f"new{n}" for n in range(41)), *long[100:]],
    }
    rows = [
        (key[0], " ".join([prose(1, 60), *copy, prose(2)]))
        for key, copy in copies.items()
    ]
    items = enumerate(map(" ".join, (short, medium, long)))
    matches = find_benchmark_passages(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert {(r.doc.doc_id, r.item_id, r.similarity, r.first_word) for r in matches} == {
        (*key, 60) for key in copies if key[2] >= 0.8
    }


def test_passage_has_highest_jaccard_similarity_of_all_spans(spark):
    def get_shingles(words: list[str]) -> list[tuple]:
        return list(zip(*(words[n:] for n in range(5))))

    rng, item = random.Random(0), prose(1, 90).split()
    item += item[20:30]
    item_shingles = set(get_shingles(item))
    rows = []
    expected = {}
    for doc_id in range(60):
        copy = list(item)
        for pos in rng.sample([*range(20), *range(80, 100)], 3):
            replacement = rng.choice([[], ["odd"], ["odd"] * 7, item[40:47]])
            copy[pos : pos + rng.randrange(3)] = replacement
        words = [*prose(2, 10).split(), *copy, *prose(3, 10).split()]
        rows.append((doc_id, " ".join(words)))
        doc_shingles = get_shingles(words)
        spans = (
            set(doc_shingles[a:b])
            for b in range(len(doc_shingles) + 1)
            for a in range(b)
        )
        if (
            best := max(len(s & item_shingles) / len(s | item_shingles) for s in spans)
        ) >= 0.8:
            expected[doc_id] = best
    matches = find_benchmark_passages(
        documents(spark, rows), benchmark(spark, [(0, " ".join(item))])
    )
    assert {row.doc.doc_id: row.similarity for row in matches.collect()} == expected
    assert 0 < len(expected) < len(rows)


def test_finds_exact_and_edited_copies_of_very_long_item(large):
    words = prose(1, 8000).split()
    rows = [
        (1, " ".join([prose(2, 13), *words, prose(3)])),
        (
            2,
            " ".join(
                [*words[:10], "changed", *words[11:4000], "changed", *words[4001:]]
            ),
        ),
        (3, " ".join([*words[:4000], prose(4, 4000)])),
        *EDGE_CASE_ROWS,
    ]
    items = [(7, " ".join(words)), (8, prose(905)), (9, prose(908))]
    matches = find_benchmark_passages(
        documents(large, rows), benchmark(large, items)
    ).collect()
    assert {
        (r.doc.doc_id, r.item_id, r.first_word): r.similarity for r in matches
    } == pytest.approx(
        {(1, 7, 13): 1.0, (2, 7, 0): 7986 / 8006, (905, 8, 0): 1.0, (None, 9, 0): 1.0}
    )
    assert len(matches) == 4


def test_handles_edge_case_rows_and_empty_tables(spark):
    tail = " ".join(prose(904, 40_000).split()[-20:])
    items = [
        (1, None),
        (2, " . "),
        (None, prose(905)),
        (3, prose(908)),
        (3, prose(908)),
        (4, tail),
    ]
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    rows = flag_contaminated(
        docs, add_conflicting_columns(benchmark(spark, items))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    flagged = Counter((row.doc_id, row.n_items) for row in rows if row.contaminated)
    assert flagged == {(904, 1): 1, (905, 1): 2, (None, 1): 1}
    assert (
        flag_contaminated(docs, benchmark(spark, [])).filter("contaminated").isEmpty()
    )
    assert flag_contaminated(documents(spark, []), benchmark(spark, items)).isEmpty()


def test_exact_matches_in_sample_agree_with_substring_search(spark, sample_dir):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = read_table(spark, sample_dir, table).collect()
        return {
            row[0]: f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} "
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        key
        for key, text in read_normalized_texts("documents").items()
        if any(i in text for i in items)
    }
    matches = benchmark_contamination(spark, sample_dir).collect()
    assert {row.doc_id for row in matches if row.similarity == 1} == expected != set()
