"""All names, addresses and numbers in this module are synthetic test data."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from splitmart.llm import personal_data
from splitmart.llm.corpus import create_local_df
from splitmart.llm.jobs import personal_data_report
from splitmart.llm.personal_data import (
    find_personal_data,
    label_texts,
    build_prior_crf,
    train_crf,
)
from splitmart.llm.personal_patterns import find_pattern_spans
from splitmart.llm.skip_chain import NUM_SWEEPS, Field, Graph, propagate_beliefs
from splitmart.llm.token_bounds import split_tokens
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_luhn_valid(number: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_marginals(
    scores: np.ndarray, graph: Graph, couplings: np.ndarray
) -> np.ndarray:
    edge_types, src, dst = graph.edges.T
    factors = np.exp(graph.strengths[:, None, None] * couplings[edge_types])
    beliefs, to_src, to_dst = np.exp(scores), 1, 1
    for _ in range(NUM_SWEEPS):
        to_src, to_dst = (
            np.einsum("eab,eb->ea", factors, beliefs[dst] / to_dst),
            np.einsum("eab,ea->eb", factors, beliefs[src] / to_src),
        )
        beliefs = np.exp(scores)
        for nodes, messages in ((src, to_src), (dst, to_dst)):
            np.multiply.at(
                beliefs, nodes, messages / messages.sum(axis=1, keepdims=True)
            )
        beliefs /= beliefs.sum(axis=1, keepdims=True)
    return beliefs


@pytest.fixture(scope="module")
def field(spark, sample_dir):
    return train_crf(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def get_labelled_spans(text: str, crf) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in next(label_texts([text], crf))
    ]


def test_pattern_spans_match_reference_regexes():
    rng, kind_counts = random.Random(0), Counter()
    fragments = [
        *"@@..+ -_()aé0",
        "b.c",
        "1.2.",
        "256",
        "007",
        "4111",
        "4111 1111",
        "+49 ",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert find_pattern_spans(text) == reference_spans(text), text
        kind_counts.update(kind for kind, *_ in reference_spans(text))
    assert len(kind_counts) == 4


def test_belief_propagation_is_exact_on_trees_and_approximate_on_loops():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    couplings = rng.normal(size=(2, 3, 3)) / 2
    tree = [(0, 0, 1), (1, 1, 2), (0, 3, 1)]
    for edges, tolerance in ((tree, 1e-9), ([*tree, (1, 0, 2)], 0.03)):
        node_weights = np.zeros((5, 3))
        pair_weights = np.zeros((2, 3, 3))
        for labels in product(range(3), repeat=5):
            indices = [
                (edge_type, labels[src], labels[dst]) for edge_type, src, dst in edges
            ]
            weight = np.exp(
                scores[range(5), labels].sum() + sum(couplings[idx] for idx in indices)
            )
            node_weights[range(5), labels] += weight
            np.add.at(pair_weights, tuple(zip(*indices)), weight)
        actual = propagate_beliefs(
            scores, Graph([], None, np.array(edges), np.ones(len(edges))), couplings
        )
        assert actual[0] == pytest.approx(
            node_weights / node_weights[0].sum(), abs=tolerance
        )
        assert actual[1] == pytest.approx(
            pair_weights / node_weights[0].sum(), abs=tolerance
        )


def test_marginals_match_reference_sweeps_over_all_edges():
    rng, n_nodes = np.random.default_rng(0), 24_000
    # Many small connected components, one very large component, and some isolated nodes.
    small_component_edges = 50 * rng.integers(200, size=(9000, 1)) + rng.integers(
        50, size=(9000, 2)
    )
    endpoints = np.concatenate(
        [small_component_edges, rng.integers(10_000, 23_000, (16_000, 2))]
    )
    edges = np.column_stack([rng.integers(3, size=len(endpoints)), endpoints])
    features = rng.integers(2, size=(n_nodes, 1))
    values = rng.normal(size=(n_nodes, 1))
    graph = Graph(features, values, edges, rng.choice([0.5, 1], len(edges)), ["a", "b"])
    weights = rng.normal(size=(3, 4))
    couplings = 3 * rng.normal(size=(3, 4, 4))
    couplings[1] = 0
    crf = Field({"a": 1, "b": 2}, weights, couplings)
    expected = reference_marginals(
        weights[features[:, 0] + 1] * values, graph, couplings
    )
    assert (
        np.abs(crf.marginals(graph, np.ones((n_nodes, 4), bool)) - expected).max()
        < 1e-12
    )


def test_skips_messages_that_cannot_change_a_marginal():
    # A four-node chain, closed into a cycle by an edge with zero coupling.
    edges = np.array([(0, 0, 1), (0, 1, 2), (0, 2, 3), (1, 3, 0)])
    graph = Graph(np.zeros((4, 1), int), np.ones((4, 1)), edges, np.ones(4), ["a"])
    crf = Field(
        {"a": 1}, np.array([[0.0, 0], [0, 1]]), np.stack([np.eye(2), np.zeros((2, 2))])
    )
    with patch.object(np, "matmul", wraps=np.matmul) as matmul_spy:
        crf.marginals(graph, np.ones((4, 2), bool))
    n_messages = sum(call.args[1].shape[1] for call in matmul_spy.call_args_list)
    # Per direction: all edges in the first and last sweep, and only the middle edge in two more.
    assert n_messages == 2 * (2 + 4 + 2)


def test_features_of_ordinary_words_are_extracted_in_bulk():
    texts = [f"{prose(n)} Ask Dr. Quorvin" for n in range(300)]
    with patch.object(
        personal_data, "_describe", wraps=personal_data._describe
    ) as describe_spy:
        actual = list(label_texts(texts, build_prior_crf()))
    assert actual == [[("name", len(text) - 7, len(text), False)] for text in texts]
    assert describe_spy.call_count < 20


def test_split_tokens_matches_reference_regex():
    pattern = re.compile(r"(?<![\w.%+@-])([+@]?\w+(?:[.%+@-]\w+)*|\([0-9]+\))")
    rng = random.Random(0)
    fragments = [*"@.+%- _()aÉ07²中😀\n\0", "(12)", "bc"]
    texts = ["".join(rng.choices(fragments, k=n % 20)) for n in range(5000)]
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for text in (*texts, all_chars):
        bounds, gaps, tokens = split_tokens(text)
        assert bounds.tolist() == [
            list(match.span()) for match in pattern.finditer(text)
        ]
        assert gaps.to_pylist() == pattern.split(text)[:-1:2]
        assert tokens.to_pylist() == pattern.findall(text)


def test_name_label_propagates_to_all_mentions(field):
    filler = prose(1, 500)
    text = (
        f"Quorvin left. {filler} Ask Dr. Ilsabet Quorvin {filler}" + " and Quorvin" * 30
    )
    name_counts = Counter(get_labelled_spans(text, field))
    assert name_counts == {("name", "Quorvin"): 31, ("name", "Ilsabet Quorvin"): 1}
    assert get_labelled_spans(text.replace("Dr. ", "old "), field) == []


@pytest.mark.parametrize(
    ("text", "added"),
    [
        ("so Quorvin wrote from i.quorvin@example.com", [("name", "Quorvin")]),
        ("qv77@example.com posts as qv77 and not as zk12", [("handle", "qv77")]),
        (
            "+1 202 5550143 or else 2025550143 but not 2025550199",
            [("phone", "2025550143")],
        ),
        ("call me at (202) 555-0143 today", [("phone", "(202) 555-0143")]),
        ("it is 4000000000000001 with a slip", [("card", "4000000000000001")]),
        ("her number was 000-12-3456", [("id", "000-12-3456")]),
        ("In 2019 The Big Red Book Of Old Tales sold 350 copies, version 2.0.", []),
    ],
)
def test_crf_detects_spans_missed_by_patterns(field, text, added):
    pattern_spans = [
        (kind, text[start:end]) for kind, start, end in reference_spans(text)
    ]
    assert get_labelled_spans(text, field) == pattern_spans + added


@pytest.mark.parametrize(
    ("text", "added"),
    [
        ("username: jsmith", [("handle", "jsmith")]),
        ("jsmith@example.com posts as jsmith", [("handle", "jsmith")]),
        ("my name is maria keller", [("name", "maria keller")]),
        ("my name is maria and that is all", [("name", "maria")]),
        (
            "Dr. Quorvin left early, so ask quorvin",
            [("name", "Quorvin"), ("name", "quorvin")],
        ),
        ("@jsmith signs as jsmith", [("handle", "@jsmith"), ("handle", "jsmith")]),
        ("Dr. Will said that it will pass", [("name", "Will")]),
        ("the user clicked on the name of the game", []),
        ("ask info@example.com for more info", []),
    ],
)
def test_lowercase_words_are_labelled_from_context(field, text, added):
    pattern_spans = [
        (kind, text[start:end]) for kind, start, end in reference_spans(text)
    ]
    assert get_labelled_spans(text, field) == pattern_spans + added


def test_cues_and_mentions_do_not_leak_across_texts(field):
    texts = [
        "Dr. Quorvin has a username",
        " jsmith or quorvin",
        "",
        "jsmith@example.com",
    ] * 2000
    assert list(label_texts(texts, field)) == 2000 * [
        next(label_texts([text], field)) for text in texts[:4]
    ]


def test_crf_learns_cue_for_lowercase_names_from_annotations(spark):
    def make_example(n: int) -> tuple:
        name, place = (f"z{word}" for word in re.findall("[a-z]{5}", prose(n))[:2])
        return n, f"witness {name} drove to {place}", [("name", 8, 14)]

    schema = "doc_id long, text string, marked array<struct<kind: string, start: int, end: int>>"
    crf = train_crf(
        create_local_df(spark, [make_example(n) for n in range(200)], schema), "marked"
    )
    held_out = [make_example(n)[1] for n in range(200, 300)]
    assert (
        sum(
            get_labelled_spans(text, crf) == [("name", text[8:14])] for text in held_out
        )
        >= 95
    )
    assert not any(get_labelled_spans(text, build_prior_crf()) for text in held_out)


def test_cue_learned_from_annotations_generalizes_to_held_out_texts(spark):
    def make_example(n: int) -> tuple:
        name, place = (f"Z{word}" for word in re.findall("[a-z]{4}", prose(n))[:2])
        return n, f"witness {name} drove to {place}", [("name", 8, 13)]

    schema = "doc_id long, text string, marked array<struct<kind: string, start: int, end: int>>"
    crf = train_crf(
        create_local_df(spark, [make_example(n) for n in range(200)], schema), "marked"
    )
    held_out = [make_example(n)[1] for n in range(200, 300)]
    assert (
        sum(
            get_labelled_spans(text, crf) == [("name", text[8:13])] for text in held_out
        )
        >= 95
    )
    assert not any(get_labelled_spans(text, build_prior_crf()) for text in held_out)


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_runs = " ".join(unit * 100_000 for unit in ("a", "1", "1.", "a.", "1 ", "@"))
    rows = [*EDGE_CASE_ROWS, (1, "😀 a@example.com!"), (2, f"{long_runs} at 192.0.2.1")]
    docs = add_conflicting_columns(documents(spark, rows))
    redacted = find_personal_data(docs, train_crf(docs), redact=True).collect()
    assert Counter((row.doc_id, row.text) for row in redacted) == Counter(
        [*((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS), (1, "😀 [EMAIL]!")]
    ) + Counter([(2, f"{long_runs} at [IP]".replace("1." * 100_000, "[IP]." * 25_000))])
    empty_df = documents(spark, [])
    assert find_personal_data(empty_df, train_crf(empty_df)).isEmpty()


def test_sample_report_includes_pattern_spans_and_leaves_clean_texts_unflagged(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in personal_data_report(spark, sample_dir).join(docs, "doc_id").collect():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", row.text) or not row.spans
