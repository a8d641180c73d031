import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from splitmart.llm.jobs import VOCABULARY_FILE, packed_sequences
from splitmart.llm.packing import to_matrices, best_fit_decreasing, pack_documents
from splitmart.llm.token_ids import load_vocabulary, shared_encoder
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns

EOS_TOKEN_ID = 50256


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def unpack_segments(sequences) -> list[tuple]:
    """Validate position IDs and padding, then return (doc_id, part, token IDs) per segment."""
    table, segments = sequences.toArrow(), []
    for row, ids, positions in zip(table.to_pylist(), *to_matrices(table)):
        assert (
            row["cu_seqlens"][-1] == row["n_tokens"]
            and (ids[row["n_tokens"] :] == EOS_TOKEN_ID).all()
        )
        for doc_id, part, (start, end) in zip(
            row["doc_ids"], row["parts"], pairwise(row["cu_seqlens"])
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((doc_id, part, tuple(ids[start:end].tolist())))
    return segments


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    sizes = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [load for load in loads if load + size <= capacity]
        loads.append(
            size + (loads.pop(loads.index(max(candidates))) if candidates else 0)
        )
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(400))


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("   \n\t\x1c\x85\xa0\u2003\u3000'slé1.…語😀", max_size=24), max_size=6
    )
)
def test_encoding_distinct_words_matches_full_text_encoding(
    vocabulary, encoding, texts
):
    batch = pa.array(["sliced off ", *texts]).slice(1)
    actual = shared_encoder(vocabulary, "<u2").encode(batch)
    assert [ids.tolist() for ids in actual] == [
        encoding.encode_ordinary(text) for text in texts
    ]


def test_written_sample_decodes_to_original_texts(
    spark, sample_dir, encoding, tmp_path
):
    sequences = packed_sequences(spark, sample_dir, str(tmp_path / "packed"))
    tokens = defaultdict(list)
    for doc_id, _, ids in sorted(unpack_segments(sequences)):
        tokens[doc_id] += ids
    texts = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert {key: encoding.decode(ids[:-1]) for key, ids in tokens.items()} == dict(
        texts.collect()
    )
    assert sum(map(len, tokens.values())) > 0.99 * 2048 * sequences.count()


def test_edge_case_rows_keep_all_tokens_and_only_long_documents_are_split(
    large, vocabulary, encoding
):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|> 😀\x00")]
    docs = add_conflicting_columns(documents(large, rows))
    expected = Counter()
    for doc_id, text in rows:
        ids = (*encoding.encode_ordinary(text or ""), EOS_TOKEN_ID)
        expected.update(
            (doc_id, i // 512, ids[i : i + 512]) for i in range(0, len(ids), 512)
        )
    assert (
        Counter(unpack_segments(pack_documents(docs, vocabulary, 512, 20_000)))
        == expected
    )
    assert pack_documents(documents(large, []), vocabulary).isEmpty()


@pytest.mark.parametrize("char", ["a", " "])
def test_long_single_character_run_round_trips(spark, vocabulary, encoding, char):
    docs = documents(spark, [(1, char * 1_100_000)])
    segments = sorted(unpack_segments(pack_documents(docs, vocabulary)))
    assert (
        encoding.decode([token for *_, ids in segments for token in ids][:-1])
        == char * 1_100_000
    )


def test_output_is_independent_of_partitioning(spark, large, vocabulary):
    rows = [(n, prose(n, 10 + n % 50)) for n in range(200)]
    docs = documents(spark, rows)
    repartitioned = documents(large, reversed(rows)).repartition(3)
    packed = [
        sorted(pack_documents(df, vocabulary, 256, 9000).collect())
        for df in (docs, repartitioned)
    ]
    assert packed[0] == packed[1]
