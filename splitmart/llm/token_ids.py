"""Byte-level BPE tokenization. Words are deduplicated per batch, so each is encoded only once."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from splitmart.errors import SettingsError
from splitmart.llm.corpus import flatten_bytes

# Pre-tokenization regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 encoded whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

# tiktoken cannot handle arbitrarily long runs of similar characters, so longer words are chunked.
_MAX_WORD_LENGTH = 2**15


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``pattern`` must start a new token at a space before a word."""

    ranks: dict[bytes, int] = field(hash=False)
    pattern: str = SPLIT_PATTERN

    @property
    def end_id(self) -> int:
        """The end-of-document and padding token ID, one greater than the highest rank."""
        return max(self.ranks.values()) + 1


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file from ``directory``, which defaults to ``TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError("name the folder of the vocabulary, or set TOKENIZER_DIR")
    pairs = map(bytes.split, Path(directory, name).read_bytes().splitlines())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})


class Encoder:
    """Encodes batches of texts as token IDs of the NumPy type ``dtype``."""

    def __init__(self, vocabulary: Vocabulary, dtype: str):
        self._dtype = dtype
        self._encoding = tiktoken.Encoding(
            "bpe",
            pat_str=vocabulary.pattern,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(vocabulary.end_id, np.int32)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text. Texts must be non-null, valid UTF-8."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = np.flatnonzero(
            _space_before_word_mask(data, text_offsets) | _boundary_mask(text_offsets)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        token_ids = self._merged(words.dictionary).take(words.indices)
        end_offsets = token_ids.offsets.to_numpy()[
            word_offsets.searchsorted(text_offsets[1:])
        ]
        return np.split(token_ids.values.to_numpy(), end_offsets)[:-1]

    def _merged(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token IDs, batching adjacent words when no token can span them."""
        data, offsets = flatten_bytes(words)
        is_long = np.append(np.diff(offsets) > _MAX_WORD_LENGTH, True)
        is_boundary = (
            ~_space_before_word_mask(data, offsets)[offsets]
            | is_long
            | np.roll(is_long, 1)
        )
        encoded_chunks = [np.empty(0, np.uint32)]
        for (start, end), needs_split in zip(
            pairwise(offsets[is_boundary]), is_long[is_boundary]
        ):
            text = data[start:end].tobytes().decode()
            for chunk in _split_at_spaces(text) if needs_split else [text]:
                encoded_chunks.append(
                    self._encoding.encode_to_numpy(chunk, disallowed_special=())
                )
        token_ids = np.concatenate(encoded_chunks).astype(self._dtype)
        token_offsets = (
            self._token_bytes[token_ids].cumsum().searchsorted(offsets, "right")
        )
        return pa.LargeListArray.from_arrays(token_offsets, token_ids)


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: Vocabulary, dtype: str) -> Encoder:
    """Return a cached encoder that is reused across the tasks of a worker process."""
    return Encoder(vocabulary, dtype)


def _boundary_mask(offsets: np.ndarray) -> np.ndarray:
    mask = np.zeros(offsets[-1] + 1, bool)
    mask[offsets] = True
    return mask


def _space_before_word_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that precede a word, which always start a new token."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]
    # A trailing space in one value does not belong to the first word of the next value.
    mask[offsets - 1] = False
    return mask


def _split_at_spaces(text: str) -> Iterator[str]:
    """Yield chunks split before a space (a token boundary), falling back to the length limit."""
    start = 0
    while start < len(text):
        end = start + _MAX_WORD_LENGTH
        if end < len(text):
            end = start + (
                len(text[start:end].rpartition(" ")[0].rstrip()) or _MAX_WORD_LENGTH
            )
        yield text[start:end]
        start = end
