"""Redact detected spans from text."""

from collections.abc import Iterable


def redact_spans(text: str, spans: Iterable[tuple]) -> str:
    """Replace each (kind, start, end) span with a ``[KIND]`` placeholder, merging overlaps."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
