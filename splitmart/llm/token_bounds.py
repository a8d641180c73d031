"""Split text into tokens and their preceding gaps without creating a Python object for each.

A token is either a run of word characters, with optional single signs (``.%-+@``) between them and
an optional leading ``+`` or ``@``, or digits in parentheses. A token never starts immediately after
a word character or a sign.
"""

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa

_OTHER, _WORD, _SIGN, _LEADING_SIGN = range(4)
_PARENTHESIZED_DIGITS = re.compile(r"\((?<![\w.%+@-]\()[0-9]++\)")


def split_tokens(text: str) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the token bounds (end-exclusive, in code points), the preceding gaps, and the tokens."""
    classes = _code_point_classes()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    is_word = classes == _WORD
    is_sign = classes >= _SIGN
    is_leading_sign = (classes[1:-1] == _LEADING_SIGN) & (classes[:-2] == _OTHER)
    in_token = is_word | np.pad(
        (is_leading_sign | is_sign[1:-1] & is_word[:-2]) & is_word[2:], 1
    )
    bounds = np.flatnonzero(np.diff(in_token)).reshape(-1, 2)
    # Because of the leading space, a start offset indexes the class of the preceding character.
    bounds = bounds.compress(~is_sign[bounds[:, 0]], axis=0)
    paren_starts = [match.start() for match in _PARENTHESIZED_DIGITS.finditer(text)]
    bounds[bounds[:, 0].searchsorted(paren_starts)] += (-1, 1)

    utf8_bytes = np.frombuffer(f"{text} ".encode(), np.uint8)
    offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[np.append(0, bounds)]
    substrings = pa.LargeStringArray.from_buffers(
        bounds.size, *map(pa.py_buffer, (offsets, utf8_bytes))
    )
    gap_indices = np.arange(0, bounds.size, 2)
    return bounds, substrings.take(gap_indices), substrings.take(gap_indices + 1)


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.where(np.strings.isalnum(chars), _WORD, _OTHER).astype(np.uint8)
    for symbols, char_class in (("_", _WORD), (".%-", _SIGN), ("+@", _LEADING_SIGN)):
        classes[list(map(ord, symbols))] = char_class
    return classes
