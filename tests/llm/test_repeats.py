import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from splitmart.llm.jobs import repeated_passage_report
from splitmart.llm.repeats import deduplicate_substrings, remove_repeats
from splitmart.llm.suffix_index import SamplingConfig, SuffixIndex
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns
from tests.measuring import measure_task_metrics


def brute_force(rows, window_size: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_windows(text: bytes):
        return (
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        )

    counts = Counter(window for _, text in texts for window in iter_windows(text))
    results = Counter()
    for doc_id, text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for start, window in enumerate(iter_windows(text)):
            if counts[window] > 1:
                is_duplicate[start : start + window_size] = True
        retained = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        results[
            doc_id,
            len(text),
            sum(removed for removed, _ in groupby(is_duplicate.tolist())),
            retained,
        ] += 1
    return results


def summarize_removals(deduped_df) -> Counter:
    return Counter(
        (r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in deduped_df.collect()
    )


def test_identical_windows_select_same_anchor():
    sampling = SamplingConfig(12, 8)
    text = bytes(random.Random(0).choices(b"ab", k=300_000))
    offsets, n_covered = {}, 0
    for runs in sampling.runs(text):
        for anchor, run_start, n_windows in zip(*runs):
            assert run_start == n_covered
            n_covered += n_windows
            for start in range(run_start, n_covered):
                window = text[start : start + 12]
                assert offsets.setdefault(window, anchor - start) == anchor - start
    assert n_covered == len(text) - 11 and set(offsets.values()) == set(
        range(sampling.reach)
    )


def test_incremental_index_merges_equal_size_levels_and_matches_brute_force(
    large, tmp_path
):
    rng = random.Random(1)
    sampling = SamplingConfig(30, 8)
    blocks = ["".join(rng.choices("abcé", k=rng.randint(3, 20))) for _ in range(25)]
    rows = [
        (n, "".join(rng.choices(blocks, k=n % 12)) + prose(n, n % 9))
        for n in range(250)
    ]
    for batch, expected_levels in enumerate([{1}, {2}, {1, 2}, {4}, {1, 4}]):
        index = SuffixIndex(large, str(tmp_path), 3, sampling)
        index.add(documents(large, rows[batch::5]))
        assert set(index.levels()) == expected_levels
    assert summarize_removals(
        remove_repeats(documents(large, rows), index)
    ) == brute_force(rows, 30)
    assert not any(
        path.endswith(tuple(index.levels().values())) for path in index.superseded()
    )
    with pytest.raises(ValueError, match="buckets"):
        SuffixIndex(large, str(tmp_path), 4, sampling)


def test_adding_batch_does_not_shuffle_existing_levels(large, tmp_path):
    index = SuffixIndex(large, str(tmp_path), 4)
    index.add(documents(large, [(1, prose(1, 40_000))]))
    metrics = measure_task_metrics(
        large, lambda: index.add(documents(large, [(2, prose(2))]))
    )
    assert metrics["shuffled"] < 20 < 1000 < metrics["read"] and set(
        index.levels()
    ) == {2}


def test_handles_boundary_lengths_long_runs_skew_and_edge_case_rows(large):
    passage = prose(0, 200).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"1{passage[:399]}1"),
        (2, f"2{passage[:399]}2"),
        (3, f"3{passage[400:800]}3{passage[400:800]}4"),
        (4, "x" * 400),
        (5, "y" * 401),
        (6, "é" + "ha " * 100_000 + "!"),
        (7, prose(904, 40_000)[-900:-300]),
        *(
            (n, f"{prose(n, 40)} {prose(1, 70)[n % 60 :]} {prose(-n - 999, 40)}")
            for n in range(10, 200)
        ),
    ]
    deduped_df = deduplicate_substrings(
        add_conflicting_columns(documents(large, rows)), n_batches=2
    )
    assert summarize_removals(deduped_df) == brute_force(rows, 400)


def test_sample_report_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(repeated_passage_report(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            n_spans,
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained in brute_force(rows, 400)
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, []), n_batches=2).isEmpty()


def test_rejects_depth_larger_than_window():
    with pytest.raises(ValueError, match="depth"):
        SamplingConfig(30, 40)
