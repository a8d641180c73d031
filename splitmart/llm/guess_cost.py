"""Estimate password guess cost, based on Wheeler, "Low-Budget Password Strength Estimation" (2016).

Costs are in bits: log2 of the number of guesses.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

# Placeholders and common password words, ordered from most to least likely.
COMMON_WORDS = tuple("""
    password secret token key api your my the here example sample test admin user pass root
    change me default none null true false empty dummy fake placeholder redacted hidden insert
    enter replace todo value string name access auth private public client required optional
    invalid unknown undefined new old demo guest login welcome let in hello world foo bar baz
    love you master dragon monkey shadow sunshine princess football baseball soccer hockey hunter
    superman batman trust no one star wars freedom whatever computer internet server system
    database local host dev prod temp spring summer autumn winter correct horse battery staple
    """.split())

# US keyboard rows as (unshifted, shifted). Each row is offset half a key right of the row above.
_KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    char: complex(column, row)
    for row, layers in enumerate(_KEYBOARD)
    for layer in layers
    for column, char in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {1, -1, 1j, -1j, 1 - 1j, -1 + 1j}

_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ4@310$57", "abcdefghijklmnopqrstuvwxyzaaeiosst"
)
_ALPHABETS = (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^A-Za-z0-9]", 33))

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERNS = (
    (re.compile(f"(?=({_YEAR}))"), log2(200)),
    (re.compile(rf"(?=({_YEAR}([-./_]?){_MONTH}\2{_DAY}))"), log2(200 * 366)),
    (
        re.compile(rf"(?=({_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|[0-9]{{2}})))"),
        log2(200 * 366),
    ),
    (
        re.compile(rf"(?=({_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|[0-9]{{2}})))"),
        log2(200 * 366),
    ),
)
_REPEAT_PATTERNS = (re.compile(r"(.{1,32}?)\1++"), re.compile(r"(.{2,32})\1++"))

# Per-segment penalty: the cost of guessing that another segment follows, and its kind.
_SEGMENT_BITS = 1.0


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimate guess cost from a ranked ``words`` dictionary, dates, repeats and keyboard walks."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        ranked = reversed(list(enumerate(words, start=2)))
        self._word_bits = {
            word.translate(_LEET_TRANSLATION): log2(rank) for rank, word in ranked
        }
        self._stems = {
            word[:end] for word in self._word_bits for end in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the cost in bits and the segments of the minimum-cost segmentation of ``value``.

        A single dynamic programming pass tracks the minimum cost of each prefix, both overall and
        when it ends in a brute-force segment.
        """
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        char_bits = brute_force_bits(value)
        min_costs, last_segments = [0.0], [None]
        brute_force_cost, brute_force_start = inf, 0
        for end in range(1, len(value) + 1):
            if min_costs[-1] + _SEGMENT_BITS < brute_force_cost:
                brute_force_cost = min_costs[-1] + _SEGMENT_BITS
                brute_force_start = end - 1
            cost = brute_force_cost = brute_force_cost + char_bits
            segment = Segment(
                "brute_force",
                brute_force_start,
                end,
                (end - brute_force_start) * char_bits,
            )
            for match in matches_by_end.pop(end, ()):
                if (
                    candidate_cost := min_costs[match.start]
                    + _SEGMENT_BITS
                    + match.bits
                ) < cost:
                    cost, segment = candidate_cost, match
            min_costs.append(cost)
            last_segments.append(segment)

        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = last_segments[end].start
        return min_costs[-1], segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all dictionary word, repeat, date and keyboard walk matches in ``value``."""
        return chain(
            self._words(value),
            self._repeats(value),
            _find_dates(value),
            _find_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            for end in range(start + 1, len(value) + 1):
                if (word := normalized[start:end]) not in self._stems:
                    break
                if word in self._word_bits:
                    original = value[start:end]
                    n_substitutions = sum(a != b for a, b in zip(original, word))
                    bits = self._word_bits[word] + (
                        1 if original == word.upper() else n_substitutions
                    )
                    yield Segment("word", start, end, bits)
                    if value[end : end + 1] in ("-", "_", ".", " "):
                        yield Segment("word", start, end + 1, bits + 1)

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in chain(*(pattern.finditer(value) for pattern in _REPEAT_PATTERNS)):
            n_repeats = len(match[0]) / len(match[1])
            yield Segment(
                "repeat", *match.span(), self.cheapest(match[1])[0] + log2(n_repeats)
            )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    return log2(
        sum(size for pattern, size in _ALPHABETS if re.search(pattern, value)) or 1
    )


def _find_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), bits)


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Find runs of three or more adjacent keys.

    Each turn adds the cost of guessing its position and direction.
    """
    steps = [
        (
            _KEY_POSITIONS[curr] - _KEY_POSITIONS[prev]
            if prev in _KEY_POSITIONS and curr in _KEY_POSITIONS
            else 0
        )
        for prev, curr in pairwise(value)
    ]
    start = 0
    for is_adjacent, run in groupby(steps, _ADJACENT_KEY_OFFSETS.__contains__):
        run = list(run)
        if is_adjacent and len(run) >= 2:
            straight_lengths = (len(list(group)) for _, group in groupby(run))
            bits = log2(len(_KEY_POSITIONS)) + sum(
                log2(len(_ADJACENT_KEY_OFFSETS) * (length + 1))
                for length in straight_lengths
            )
            yield Segment("keyboard_walk", start, start + len(run) + 1, bits)
        start += len(run)
