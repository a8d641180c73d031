"""Detect PII with a skip-chain conditional random field, or CRF (Sutton and McCallum, 2004).

Chain edges link adjacent tokens. Skip edges link all mentions of a token at any distance, and link
an email address to the names it contains. A name that is unambiguous in one place is therefore
detected throughout the text. Every word is a node, regardless of case.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.llm.corpus import bounded_sample, map_documents, select_decodable_texts
from splitmart.llm.personal_patterns import find_pattern_spans
from splitmart.llm.redaction import redact_spans
from splitmart.llm.skip_chain import Field, Graph
from splitmart.llm.token_bounds import split_tokens

Span = tuple[str, int, int]

PII_KINDS = ("email", "ip", "card", "phone", "id", "name", "handle")
LABELS = ("none", *PII_KINDS)
NEXT, SAME, NAMED_IN, NEXT_UNLIKE = range(4)

# Cue words that precede PII, and filler words that may appear between a cue and the value.
CUES = {
    "name": "mr mrs ms dr prof dear name herr frau monsieur madame señor señora",
    "phone": "phone tel telephone mobile call fax telefon téléphone teléfono",
    "card": "card visa mastercard amex kreditkarte tarjeta",
    "id": "ssn passport",
    "handle": "user username login handle",
}
_CUE_WORD_FEATURES = frozenset(
    f"word {cue}" for cues in CUES.values() for cue in cues.split()
)
_COPULAS = frozenset("is ist est es".split())
_FILLER_WORDS = _COPULAS | frozenset("number no at me".split())

# Separators between a cue and the next word. Lowercase words need a stronger cue than other
# tokens: compare "user: jsmith" with "the user clicked".
_SEPARATORS = ("", ".", ":", " is")
_TITLES = "mr mrs dr prof dear herr frau monsieur madame señor señora".split()
_FULL_NAME_CUES = ("name:", "name is")
_LOWERCASE_CUES = {
    "name": (*_FULL_NAME_CUES, *_TITLES, "mr.", "mrs.", "ms.", "dr.", "prof."),
    "handle": (
        "username",
        "username is",
        *(f"{cue}:" for cue in CUES["handle"].split()),
    ),
}

# In lowercase these words get their own shape, and "will" does not count as a mention of "Will".
_COMMON_WORDS = _FILLER_WORDS.union(
    *(cues.split() for cues in CUES.values()),
    """
    a an the this that these those my your his her its our their i you he she it we they and or but
    if as of to in on by for from with about not also so very just still now too all any some who
    which what when how are was were be been has have had do does did will would can could may must
    should required optional invalid unknown missing wrong empty field hello hi please sir friends
    info contact support sales admin mail email office help team news service
    der die das den dem ein eine und oder nicht mit von zu im auf für hat war
    le la les un une et ou de des du en pas pour avec dans que qui el los las y o una con por del
    """.split(),
)

# Prior log odds of each label given a token's shape, before context and training are applied.
_UNLIKELY_LOG_ODDS = -12.0
_SHAPE_LOG_ODDS = {
    "name": {"Aa": -4, "Aa-Aa": -4, "AaAa": -4, "a": -6.5, "a-a": -6.5},
    "handle": {
        "@a": 2,
        "@a9": 2,
        "@a_a": 2,
        "a9": -5,
        "a.9": -5,
        "a.a": -5,
        "a_a": -5,
        "a": -6,
    },
    "card": {
        "9999": -3,
        "9999-9999-9999-9999": 2,
        **{"9" * n: 2 for n in range(15, 20)},
    },
    "phone": {
        **{"+9": -2, "+99": -2, "(999)": -2, "999": -3, "9999": -4, "999-9999": -1},
        **{"999-999-9999": 2, "999.999.9999": 2, **{"9" * n: -4 for n in range(7, 13)}},
    },
    "id": {"999-99-9999": 2, "999999999": -5, "A9": -5},
}

_MARKED, _LOWER, _COMMON = range(3)
_STYLES = {"shape a": _LOWER, "shape a-a": _LOWER, "shape common": _COMMON}
_CONTEXT_CHARS = 32
_PHRASE_TOKENS = 4
_FEATURES_PER_TOKEN, _FEATURES_OF_SPELLING = 5, 3

# Whole texts are batched into one graph until it reaches this size. Each distinct spelling is
# featurized only once per graph.
_MAX_GRAPH_CHARS = 2**19


@dataclass(frozen=True)
class _TokenGraph:
    """The token graph for a batch of texts. The tokens of text ``i`` start at ``firsts[i]``."""

    graph: Graph
    bounds: np.ndarray
    firsts: list[int]

    def allowed(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return a label mask that constrains only tokens overlapping a span, to the span's kind."""
        mask = np.ones((len(self.bounds), len(LABELS)), bool)
        for first, stop, text_spans in zip(self.firsts, self.firsts[1:], spans):
            starts, ends = self.bounds[first:stop].T
            for kind, start, end in reversed(text_spans):
                overlap = slice(
                    ends.searchsorted(start, "right"), starts.searchsorted(end)
                )
                mask[first:stop][overlap] = [label == kind for label in LABELS]
        return mask


def find_personal_data(docs: DataFrame, crf: Field, redact: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, plus the redacted ``text`` if ``redact``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. It is ``certain`` if
    it comes from a validated pattern match; such spans are always kept and serve as evidence for
    the CRF. Spans are ordered by ``PII_KINDS`` and then by start.

    Each row is labelled independently and without truncation, so duplicate rows and null ids are
    preserved. A null or empty text has no spans. Other columns are ignored, and empty input yields
    an empty result.
    """

    def detect_pii(texts: list[str]) -> Iterator[tuple]:
        for text, spans in zip(texts, label_texts(texts, crf)):
            yield (spans, redact_spans(text, spans)) if redact else (spans,)

    schema = "spans array<struct<kind: string, start: int, end: int, certain: boolean>>"
    return map_documents(
        select_decodable_texts(docs), detect_pii, schema + ", text string" * redact
    )


def train_crf(
    docs: DataFrame,
    annotations_col: str | None = None,
    sample_size: int = 300,
    max_text_bytes: int = 20_000,
    seed: int = 0,
) -> Field:
    """Fit the prior CRF to at most ``sample_size`` texts of at most ``max_text_bytes`` bytes each.

    ``annotations_col`` names a column with all spans of each text, as structs of kind, start and
    end. Without it, validated pattern matches label their tokens, tokens that the prior confidently
    classifies as non-PII are negatives, and the rest are latent. Empty input returns the prior
    from ``build_prior_crf``.
    """
    annotations = F.col(annotations_col) if annotations_col else F.lit(None)
    annotated_docs = select_decodable_texts(docs, annotations.alias("spans"))
    short_docs = annotated_docs.filter(F.octet_length("text") <= max_text_bytes)
    sample = bounded_sample(short_docs, docs.count(), sample_size, seed).collect()

    prior = build_prior_crf()
    tokens = _build_token_graph([row.text for row in sample])
    if annotations_col:
        allowed = tokens.allowed(
            [[span[:3] for span in row.spans or ()] for row in sample]
        )
        is_non_pii = allowed.all(axis=1)
    else:
        allowed = tokens.allowed([find_pattern_spans(row.text) for row in sample])
        is_non_pii = prior.marginals(tokens.graph, allowed)[:, 0] > 0.9
    allowed[is_non_pii, 1:] = False
    return prior.fitted(tokens.graph, allowed)


def build_prior_crf() -> Field:
    """Build the untrained CRF from priors on token shapes, cue words and mention consistency."""
    log_odds = Counter({("token", kind): _UNLIKELY_LOG_ODDS for kind in PII_KINDS})
    for kind, shapes in _SHAPE_LOG_ODDS.items():
        log_odds.update(
            {
                (f"shape {shape}", kind): weight - _UNLIKELY_LOG_ODDS
                for shape, weight in shapes.items()
            }
        )
    for kind, cues in CUES.items():
        for cue in cues.split():
            log_odds.update(
                {(f"after {cue}", kind): 7, (f"second after {cue}", kind): 2.5}
            )
            log_odds[f"word {cue}", "name"] = -12
    for kind, cues in _LOWERCASE_CUES.items():
        log_odds.update({(f"lower after {cue}", kind): 9 for cue in cues})
    log_odds.update(
        {(f"lower second after {cue}", "name"): 7 for cue in _FULL_NAME_CUES}
    )
    feature_index = {
        name: row
        for row, name in enumerate(sorted({name for name, _ in log_odds}), start=1)
    }
    weights = np.zeros((len(feature_index) + 1, len(LABELS)))
    for (name, kind), weight in log_odds.items():
        weights[feature_index[name], LABELS.index(kind)] = weight

    couplings = np.zeros((4, len(LABELS), len(LABELS)))
    couplings[SAME] = 8.0 * (np.eye(len(LABELS)) - 1)
    for edge_type, src_label, dst_label, weight in (
        (NEXT, "name", "name", 3.5),
        (NEXT, "phone", "phone", 3.5),
        (NEXT, "card", "card", 3.3),
        (NAMED_IN, "email", "name", 7.0),
        (NAMED_IN, "email", "handle", 8.0),
    ):
        couplings[edge_type, LABELS.index(src_label), LABELS.index(dst_label)] = weight
    return Field(feature_index, weights, couplings)


def label_texts(texts: Sequence[str], crf: Field) -> Iterator[list[tuple]]:
    """Yield the PII spans of each text, merging adjacent tokens that have the same label."""
    known_words = {word.strip(".:") for name in crf.rows for word in name.split()}
    start, batch_chars = 0, 0
    for stop, text in enumerate(texts, start=1):
        batch_chars += len(text)
        if batch_chars >= _MAX_GRAPH_CHARS or stop == len(texts):
            yield from _label_batch(texts[start:stop], crf, known_words)
            start, batch_chars = stop, 0


def _label_batch(
    texts: Sequence[str], crf: Field, known_words: Collection[str]
) -> Iterator[list[tuple]]:
    tokens = _build_token_graph(texts, known_words)
    pattern_spans = [find_pattern_spans(text) for text in texts]
    allowed = tokens.allowed(pattern_spans)
    labels = crf.marginals(tokens.graph, allowed).argmax(axis=1) * allowed.all(axis=1)
    for first, stop, text, certain_spans in zip(
        tokens.firsts, tokens.firsts[1:], texts, pattern_spans
    ):
        predicted: list[tuple] = []
        for token_idx in first + np.flatnonzero(labels[first:stop]):
            kind, (start, end) = (
                LABELS[labels[token_idx]],
                tokens.bounds[token_idx].tolist(),
            )
            if (
                predicted
                and predicted[-1][::2] == (kind, start - 1)
                and text[start - 1] == " "
            ):
                start = predicted.pop()[1]
            predicted.append((kind, start, end, False))
        spans = [(*span, True) for span in certain_spans] + predicted
        yield sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _build_token_graph(
    texts: Sequence[str], known_words: Collection[str] | None = None
) -> _TokenGraph:
    """Build the token graph. If given, words outside ``known_words`` share an "unknown" feature."""
    bounds, gaps, tokens = split_tokens("\n".join(texts))
    char_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    token_offsets = bounds[:, 0].searchsorted(char_offsets).tolist()
    text_ids = np.repeat(np.arange(len(texts)), np.diff(token_offsets))
    bounds -= char_offsets[text_ids, None]
    (spelling_ids, spellings), (gap_ids, gaps) = _dictionary_encode(
        tokens
    ), _dictionary_encode(gaps)
    (shape_ids, shapes), (word_ids, words) = map(
        _dictionary_encode, _describe_tokens(spellings)
    )
    shape_ids = shape_ids[spelling_ids]
    word_ids = word_ids[spelling_ids]
    styles = _map_to_int8(lambda name: _STYLES.get(name, _MARKED), shapes)[shape_ids]

    is_adjacent = _is_in([" "], gaps)[gap_ids] & (np.diff(text_ids, prepend=-1) == 0)
    same_style = is_adjacent & (styles == np.roll(styles, 1))
    mention_keys = text_ids * len(words) + word_ids
    _, first_mentions, group_ids = np.unique(
        mention_keys, return_index=True, return_inverse=True
    )
    hubs = first_mentions[group_ids]
    nodes = np.arange(len(tokens))
    edges = [
        np.stack([np.where(same_style, NEXT, NEXT_UNLIKE), nodes - 1, nodes], axis=1)[
            is_adjacent
        ],
        np.stack([np.full_like(nodes, SAME), hubs, nodes], axis=1)[hubs != nodes],
    ]
    email_nodes = nodes[_matches_regex(".@", spellings)[spelling_ids] & (hubs == nodes)]
    src_nodes, name_ids = _find_names_in_emails(email_nodes, tokens, words)
    name_keys = text_ids[src_nodes] * len(words) + name_ids
    name_nodes = first_mentions.take(
        mention_keys[first_mentions].searchsorted(name_keys), mode="clip"
    )
    email_edges = np.stack(
        [np.full_like(name_nodes, NAMED_IN), src_nodes, name_nodes], axis=1
    )
    edges.append(email_edges[(name_ids >= 0) & (mention_keys[name_nodes] == name_keys)])

    # Tokens in a short phrase, such as a full name, inherit the context of its first token.
    continues_phrase = same_style & ~np.roll(
        _is_in(_CUE_WORD_FEATURES, words)[word_ids], 1
    )
    phrase_starts = np.maximum.accumulate(
        np.where(continues_phrase & (styles == _MARKED), 0, nodes)
    )
    phrase_starts = nodes - (nodes - phrase_starts) % _PHRASE_TOKENS
    sep_ids = _map_to_int8(_separator_index, gaps)[gap_ids]
    bare_words = pc.list_element(pc.split_pattern(words, " ", max_splits=1), 1)
    prev_ctx, second_ctx = _encode_contexts(
        word_ids, bare_words, sep_ids, bounds[:, 0], text_ids
    )[:, phrase_starts]
    # A cue applies to a second lowercase word only if that word continues the first one's phrase.
    second_ctx[(styles != _MARKED) & ~continues_phrase] = -1

    is_known = (
        np.ones(len(bare_words), bool)
        if known_words is None
        else _is_in(known_words, bare_words)
    )
    feature_names, features = [], []
    for column, column_features in (
        (np.zeros_like(nodes), ["token"]),
        (shape_ids, shapes.to_pylist()),
        (
            (is_known.cumsum() * is_known)[word_ids],
            ["unknown", *words.filter(is_known).to_pylist()],
        ),
        _context_features("after", prev_ctx, styles, bare_words, is_known),
        _context_features("second after", second_ctx, styles, bare_words, is_known),
    ):
        features.append(column + len(feature_names))
        feature_names += column_features
    edges = np.concatenate(edges)
    values, strengths = _share_potentials(edges, hubs, styles == _MARKED)
    # Zero out missing contexts, which would otherwise accumulate as evidence across mentions.
    values[:, _FEATURES_OF_SPELLING:] = np.stack([prev_ctx, second_ctx], axis=1) >= 0
    graph = Graph(np.stack(features, axis=1), values, edges, strengths, feature_names)
    return _TokenGraph(graph, bounds, token_offsets)


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value, and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return np.asarray(encoded.indices, np.intp), encoded.dictionary


def _map_to_int8(func: Callable[[str], int], values: pa.Array) -> np.ndarray:
    return np.fromiter(map(func, values.to_pylist()), np.int8, len(values))


def _is_in(choices: Collection[str], values: pa.Array) -> np.ndarray:
    return np.asarray(pc.is_in(values, pa.array(choices, values.type)))


def _matches_regex(pattern: str, values: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(values, pattern))


def _find_names_in_emails(
    email_nodes: np.ndarray, tokens: pa.Array, words: pa.Array
) -> tuple[np.ndarray, ...]:
    """For each name in an email address, return the address node and its ``words`` index or -1."""
    src_nodes, names = [], []
    for node, address in zip(email_nodes, tokens.take(email_nodes).to_pylist()):
        local_part = address.partition("@")[0].lower()
        for part in dict.fromkeys([local_part, *re.findall("[a-z]{3,}", local_part)]):
            src_nodes.append(node)
            names.append(f"word {part}")
    name_ids = pc.index_in(pa.array(names, words.type), words).fill_null(-1)
    return np.array(src_nodes, np.intp), np.asarray(name_ids)


def _share_potentials(
    edges: np.ndarray, hubs: np.ndarray, is_marked: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split a token's potentials across its mentions, so that repetition alone adds no evidence.

    If any mentions are marked by a capital or a symbol, only they contribute spelling features.
    """
    n_marked = np.bincount(hubs, is_marked)[hubs]
    share = 1 / np.where(is_marked, n_marked, np.bincount(hubs)[hubs])
    values = np.ones((len(hubs), _FEATURES_PER_TOKEN))
    values[:, :_FEATURES_OF_SPELLING] = (share * (is_marked | (n_marked == 0)))[:, None]
    is_chain_edge = np.isin(edges[:, 0], (NEXT, NEXT_UNLIKE))
    return values, np.where(
        is_chain_edge, np.minimum(share[edges[:, 1]], share[edges[:, 2]]), 1
    )


def _describe_tokens(spellings: pa.Array) -> Iterator[pa.Array]:
    """Yield the shape and word arrays of ``_describe``, vectorized for plain lowercase words."""
    is_special = ~_matches_regex(r"^\p{Ll}+$", spellings) | _is_in(
        _COMMON_WORDS, spellings
    )
    special_features = [
        _describe(token) for token in spellings.filter(is_special).to_pylist()
    ]
    shapes = pa.repeat("shape a", len(spellings))
    words = pc.binary_replace_slice(spellings, 0, 0, "word ")
    for i, defaults in enumerate((shapes, words)):
        overrides = pa.array([pair[i] for pair in special_features], defaults.type)
        yield pc.replace_with_mask(defaults, is_special, overrides)


def _describe(token: str) -> tuple[str, str]:
    """Return a token's shape feature and the normalized word feature that groups its mentions."""
    if token in _COMMON_WORDS:
        return "shape common", f"common {token}"
    if token.isalpha() and token.islower():
        return "shape a", f"word {token}"
    shape = "".join(map(_char_shape, token))
    if "a" in shape or "A" in shape:
        shape = _collapse_runs(shape)
    elif 7 <= shape.count("9") <= 19:
        # Normalize long numbers to their last digits, so they match despite prefix or punctuation.
        token = "".join(filter(str.isdigit, token))[-7:]
    return f"shape {shape}", f"word {token.lower().lstrip('@')}"


@lru_cache(2**14)
def _char_shape(char: str) -> str:
    return (
        "9"
        if char.isdigit()
        else "A" if char.isupper() else "a" if char.isalpha() else char
    )


@lru_cache(2**10)
def _collapse_runs(shape: str) -> str:
    return re.sub(r"(.)\1++", r"\1", shape)


def _separator_index(gap: str) -> int:
    """Return the ``_SEPARATORS`` index of the gap between two tokens, or -1 for a context break."""
    punctuation = "".join(gap.split())
    return -1 if punctuation.strip(".:") else _SEPARATORS.index(punctuation[-1:])


def _encode_contexts(
    word_ids: np.ndarray,
    bare_words: pa.Array,
    sep_ids: np.ndarray,
    starts: np.ndarray,
    text_ids: np.ndarray,
) -> np.ndarray:
    """Encode each token's two preceding (word, separator) pairs as integers, or -1 if missing."""
    nodes = np.arange(len(word_ids))
    is_filler, is_copula = (
        _is_in(choices, bare_words)[word_ids] for choices in (_FILLER_WORDS, _COPULAS)
    )
    previous = np.maximum.accumulate(np.where(np.roll(is_filler, 1), -1, nodes - 1))
    context_starts = np.maximum.accumulate(np.where(sep_ids < 0, nodes, 0))
    codes = word_ids * len(_SEPARATORS) + np.roll(
        np.where(is_copula, _SEPARATORS.index(" is"), sep_ids), -1
    )
    context_nodes = np.stack([previous, np.where(previous < 0, -1, previous[previous])])
    in_window = (text_ids[context_nodes] == text_ids) & (
        starts - starts[context_nodes] <= _CONTEXT_CHARS
    )
    return np.where(
        in_window & (context_nodes >= context_starts), codes[context_nodes], -1
    )


def _context_features(
    prefix: str,
    contexts: np.ndarray,
    styles: np.ndarray,
    bare_words: pa.Array,
    is_known: np.ndarray,
) -> tuple[np.ndarray, list[str]]:
    """Return per-token feature ids for one row of ``_encode_contexts``, and the feature names."""
    has_feature = (contexts >= 0) & is_known[contexts // len(_SEPARATORS)]
    keys, key_ids = np.unique(
        (2 * contexts + (styles != _MARKED))[has_feature], return_inverse=True
    )
    features = np.full_like(contexts, len(keys))
    features[has_feature] = key_ids
    word_ids, sep_ids = np.divmod(keys // 2, len(_SEPARATORS))
    feature_names = [
        (
            f"lower {prefix} {word}{_SEPARATORS[sep_id]}"
            if is_lower
            else f"{prefix} {word}"
        )
        for is_lower, word, sep_id in zip(
            keys % 2, bare_words.take(word_ids).to_pylist(), sep_ids
        )
    ]
    return features, [*feature_names, "unknown"]
