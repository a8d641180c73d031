from collections import Counter

import pytest

import corpus_pipeline
from splitmart.llm.corpus import create_local_df
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns

BENCHMARK_ITEM = prose(77, 30)


def write_corpus(spark, corpus_dir, rows) -> str:
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    items = create_local_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    rows = [
        *((n, prose(n), "b") for n in range(1, 6)),
        (6, prose(6), "a"),
        (7, prose(7), "a"),
        (8, prose(1), "a"),
        (9, "too short", "a"),
        (10, f"{prose(10)} {BENCHMARK_ITEM}", "a"),
    ]
    sequences = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows), f"{tmp_path}/out"
    )
    ids_by_stage = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == documents(spark, []).dtypes
        ids_by_stage.append(sorted(row.doc_id for row in stage_df.collect()))
    assert ids_by_stage[:3] == [[*range(1, 9), 10], [*range(1, 8), 10], [*range(1, 8)]]
    assert Counter(doc_id > 5 for doc_id in ids_by_stage[3]) == {True: 5, False: 2}
    assert (
        sorted(doc_id for row in sequences.collect() for doc_id in row.doc_ids)
        == ids_by_stage[3]
    )


@pytest.mark.parametrize(("stage", "n_rows"), [(0, 6), (1, 6), (2, 10), (3, 6)])
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_rows):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = corpus_pipeline.STAGES[stage][1](spark, docs, corpus_dir)
    assert result.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
    assert result.count() == n_rows


def test_pack_stage_includes_every_edge_case_row(spark):
    sequences = corpus_pipeline.pack(
        spark, add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), ""
    )
    assert sum(row.parts.count(0) for row in sequences.collect()) == len(EDGE_CASE_ROWS)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
