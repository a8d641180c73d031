"""All credentials in this module are synthetic test data."""

import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256

import pytest

from splitmart.llm.guess_cost import GuessCostEstimator, brute_force_bits
from splitmart.llm.jobs import secret_report
from splitmart.llm.secret_scan import find_secrets, find_secret_spans
from tests.llm.samples import EDGE_CASE_ROWS, documents, add_conflicting_columns

GUESSER = GuessCostEstimator()


def reference_spans(text: str) -> list[tuple]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    detectors = [
        ("assign", key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd1987", ["word", "date"]),
        ("dragon24.12.1999", ["word", "date"]),
        ("zxcvbnm,./", ["keyboard_walk"]),
        ("k7k7k7k7k7k7", ["repeat"]),
        ("hunterX9v!Lq", ["word", "brute_force"]),
    ],
)
def test_min_cost_segmentation_has_expected_segment_kinds(value, kinds):
    assert [segment.kind for segment in GUESSER.cheapest(value)[1]] == kinds


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_segmentation_matches_exhaustive_search(seed):
    fragments = [
        "pass",
        "word",
        "Admin",
        "2001",
        "0304",
        "qwer",
        "asdf",
        "aaa",
        "x",
        "7",
        "_",
        "é",
    ]
    value = "".join(random.Random(seed).choices(fragments, k=6))
    matches = list(GUESSER.matches(value))

    @cache
    def min_cost_from(start: int) -> float:
        candidates = [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        for end in range(start + 1, len(value) + 1):
            candidates.append((end, (end - start) * brute_force_bits(value)))
        return min(
            (1 + bits + min_cost_from(end) for end, bits in candidates), default=0
        )

    bits, segments = GUESSER.cheapest(value)
    assert bits == pytest.approx(min_cost_from(0))
    assert bits == pytest.approx(sum(1 + segment.bits for segment in segments))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@pytest.mark.parametrize(
    ("text", "added"),
    [
        ("DB_PWD=xT9#kq2Lm!", ["xT9#kq2Lm!"]),
        ("the password is vR8m2Kq9zu now", ["vR8m2Kq9zu"]),
        ("db://app:Zq81mXp2Lw@db.example.com/x", ["Zq81mXp2Lw"]),
        ("Authorization: Bearer mF9xQ2pLr8Tz", ["mF9xQ2pLr8Tz"]),
        ("run --passphrase 'plum Ovid 7 kayak'", ["plum Ovid 7 kayak"]),
        ("DB_PWD=xkqjzhvbnwptrm", ["xkqjzhvbnwptrm"]),
        ("pwd := xkqjzhvbnwptrm", ["xkqjzhvbnwptrm"]),
        ("pwd => Xkqjzhvbnwptrm", ["Xkqjzhvbnwptrm"]),
        ("run --password xkqjzhvbnwptrm", ["xkqjzhvbnwptrm"]),
        ("Authorization: Bearer xkqjzhvbnwptrm", ["xkqjzhvbnwptrm"]),
        ("DB_PWD=changeme", []),
        ("run --password placeholder", []),
        ("pwd: forgotten", []),
        ("das Kennwort ist abgelaufen", []),
        ("le mot de passe est incorrect", []),
        ("pwd = 'your_password_here'", []),
        ("pwd: XXXXXXXXXXXXXXXX", []),
        ("pwd=qwertyuiop123456", []),
        ("the password is incorrect.", []),
        ("pwd = read_from_vault(name)", []),
    ],
)
def test_detects_high_entropy_values_and_ignores_placeholders(text, added):
    spans = find_secret_spans(text, GUESSER, 32)
    assert [
        text[start:end]
        for _, start, end, is_pattern_match, *_ in spans
        if not is_pattern_match
    ] == added


def test_pattern_spans_match_reference_regexes():
    rng, kind_counts = random.Random(0), Counter()
    fragments = [*"==: \"'é😀K", "ToKen", "api_key", "ſecret"]
    fragments += ["AKIA", "0A1B2C3D", "0123456789ab", "x"]
    for _ in range(10_000):
        text = "".join(rng.choices(fragments, k=12))
        pattern_spans = [
            span[:3] for span in find_secret_spans(text, GUESSER, 32) if span[3]
        ]
        assert pattern_spans == reference_spans(text)
        kind_counts.update(kind for kind, *_ in reference_spans(text))
    assert len(kind_counts) == 3


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f"😀 Token = '{'0f' * 12}' passwd:short API_KEY:AKIA{'Z' * 16}"),
        (2, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35,assign:50:78,access:58:78"
    assert sorted(row[:6] for row in secret_report(spark, str(tmp_path)).collect()) == [
        (1, 2, 1, 1, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "😀 token = 'qwerty'!"),
        (2, "secret=" + "0f" * 50_000),
    ]
    redacted = find_secrets(
        add_conflicting_columns(documents(spark, rows)), redact=True
    ).collect()
    unchanged = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert Counter((row.doc_id, row.text) for row in redacted) == Counter(
        [*unchanged, (1, "😀 token = '[ASSIGN]'!"), (2, "secret=[ASSIGN]")]
    )
    assert find_secrets(documents(spark, [])).isEmpty()


def test_sample_report_contains_only_pattern_spans(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in secret_report(spark, sample_dir).join(docs, "doc_id").collect():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(row.text)
        ]
        assert row.spans == ",".join(spans)
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
