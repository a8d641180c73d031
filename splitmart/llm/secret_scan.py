"""Detect secrets in text: known formats, and hard-to-guess values in credential contexts."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from splitmart.llm.corpus import map_documents, select_decodable_texts
from splitmart.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from splitmart.llm.redaction import redact_spans

SECRET_KINDS = ("assign", "access", "hex", "credential")

_ASSIGNMENT = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_AWS_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX_DIGITS = bytes(byte in b"0123456789abcdef" for byte in range(256))
_HEX_RUN = re.compile(b"\x01" * 24 + b"\x01*")
_MIN_VALUE_LENGTH = 6

# Additional credential contexts. Each pattern matches lowercased text and has a keyword prefilter.
_CREDENTIAL_KEYWORDS = (
    b"pass",
    b"pwd",
    b"secret",
    b"token",
    b"key",
    b"credential",
    b"kennwort",
)
_CREDENTIAL_NAME = (
    rb"(?:pass(?:word|wort|wd|phrase|e)?|pwd|secret|token|credentials?|kennwort"
    rb"|(?:api|access|private|secret|auth)[_ -]?key)"
)
_CREDENTIAL_VALUE = (
    rb"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"',;()<>{}\[\]]++)(?![(\[{]))"""
)
_SEPARATOR = rb"""["']?[ \t]*+(?:=>|:=|=|(?P<prose>:|is |ist |est ))[ \t]*+"""
_CREDENTIAL_CONTEXTS = (
    (
        _CREDENTIAL_KEYWORDS,
        re.compile(_CREDENTIAL_NAME + _SEPARATOR + _CREDENTIAL_VALUE),
    ),
    ((b"--",), re.compile(b"--" + _CREDENTIAL_NAME + b" ++" + _CREDENTIAL_VALUE)),
    ((b"://",), re.compile(rb"://[^\s/:@]++:([^\s/@]++)@")),
    ((b"bearer ",), re.compile(rb"bearer ([a-z0-9+/_.~=-]++)")),
)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, certain: boolean, "
    "guess_bits: double, segments: array<string>, value_start: int>>"
)


def find_secrets(
    docs: DataFrame,
    min_guess_bits: float = 32.0,
    words: Sequence[str] = COMMON_WORDS,
    redact: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, plus the redacted ``text`` if ``redact``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. An assignment's span
    includes the name, but only the value, which begins at ``value_start``, is redacted.
    Assignments, access key ids and long hex strings are ``certain`` and always reported. Any other
    value in a credential context is reported if its guess cost is at least ``min_guess_bits``, which
    filters out placeholders. Values in a credential context include their ``guess_bits`` and the
    kinds of their ``segments``. Spans are sorted by start, then in ``SECRET_KINDS`` order.

    Rows are scanned independently and without truncation, so duplicate rows and null ids are
    preserved. Null or empty text has no spans. Other columns are ignored, and empty input produces
    an empty result.
    """
    estimator = GuessCostEstimator(words)

    def scan_texts(texts: list[str]) -> Iterator[tuple]:
        for text in texts:
            spans = find_secret_spans(text, estimator, min_guess_bits)
            value_spans = (
                (kind, value_start, end) for kind, _, end, *_, value_start in spans
            )
            yield (spans, redact_spans(text, value_spans)) if redact else (spans,)

    return map_documents(
        select_decodable_texts(docs),
        scan_texts,
        _SPANS_SCHEMA + ", text string" * redact,
    )


def find_secret_spans(
    text: str, estimator: GuessCostEstimator, min_guess_bits: float
) -> list[tuple]:
    def score_span(kind: str, start: int, value_start: int, end: int) -> tuple:
        guess_bits, segments = estimator.cheapest(text[value_start:end])
        segment_kinds = [segment.kind for segment in segments]
        return (
            kind,
            start,
            end,
            kind != "credential",
            guess_bits,
            segment_kinds,
            value_start,
        )

    # Encode one byte per code point so that offsets match the original text and searches are fast.
    ascii_text = text.encode("ascii", "replace")
    lower_text = ascii_text.lower()
    assignments = [
        match
        for match in _ASSIGNMENT.finditer(lower_text)
        if len(match[1]) >= _MIN_VALUE_LENGTH
    ]
    spans = [
        score_span("assign", match.start(), *match.span(1)) for match in assignments
    ]
    for kind, matches in (
        ("access", _AWS_ACCESS_KEY.finditer(ascii_text)),
        ("hex", _HEX_RUN.finditer(ascii_text.translate(_HEX_DIGITS))),
    ):
        spans += [
            (kind, *match.span(), True, None, None, match.start()) for match in matches
        ]

    value_bounds = set(_find_credential_values(text, lower_text)) - {
        match.span(1) for match in assignments
    }
    candidates = (
        score_span("credential", start, start, end) for start, end in value_bounds
    )
    spans += [span for span in candidates if span[4] >= min_guess_bits]
    return sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )


def _find_credential_values(text: str, lower_text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of values in credential contexts.

    An unquoted plain word after a verb or colon may just continue a sentence, so it is skipped.
    """
    for keywords, pattern in _CREDENTIAL_CONTEXTS:
        if any(keyword in lower_text for keyword in keywords):
            for match in pattern.finditer(lower_text):
                start, end = match.span(match.lastindex)
                word = text[start:end].rstrip(".!?:")
                is_plain_word = (
                    end == match.end() and word.isalpha() and word[1:].islower()
                )
                is_prose = is_plain_word and match.groupdict().get("prose")
                if end - start >= _MIN_VALUE_LENGTH and not is_prose:
                    yield start, end
