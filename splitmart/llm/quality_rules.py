"""Threshold-based quality rules, compiled into column expressions that run in a single scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.functions.binding import let
from splitmart.llm.corpus import WORD_PATTERN, text_or_empty

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for as was with be by on are this from at have not
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch
    de la le les et en un une du que qui est pour dans par plus pas au sur
    el y los las del se por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """The allowed range, inclusive, for one metric from ``compute_text_metrics``."""

    measure: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("non_letter_share", most=0.4),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("repeat_word_share", most=0.5),
    QualityRule("dup_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.5),
)

# Maps each ratio to its numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "sentence_line_share": ("n_sentence_lines", "n_lines"),
}

_NGRAM_SIZE = 3


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the text metrics, the names of the ``failed_rules``, and ``kept`` (true if none failed).

    Each row is evaluated independently on its full text, so duplicate rows are preserved and empty
    input yields an empty result. A null text is treated as empty, with all metrics 0. Other columns
    pass through, nulls included, unless an added column of the same name replaces them.
    """

    def evaluate_rules(metrics: Column) -> Column:
        violations = [
            F.when(~metrics[rule.measure].between(rule.least, rule.most), rule.measure)
            for rule in rules
        ]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return F.struct(metrics.alias("measures"), failed_rules.alias("failed_rules"))

    # Use a generator so that predicate pushdown does not copy the expression into later filters.
    evaluation = F.inline(
        F.array(let(compute_text_metrics(text_or_empty(), stop_words), evaluate_rules))
    )
    evaluated = docs.select(F.struct("*").alias("row"), evaluation)
    added_cols = [
        "measures.*",
        "failed_rules",
        (F.size("failed_rules") == 0).alias("kept"),
    ]
    added_names = evaluated.select(*added_cols).columns
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_names
    ]
    return evaluated.select(*input_cols, *added_cols)


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return a struct of a text's counts and their ``RATIOS``. Undefined ratios are 0.

    Words are delimited by ASCII whitespace, and lines without words are ignored. A word counts as
    repeated if it is part of a trigram that occurs at least twice in the text.
    """

    def word_counts(words: Column) -> dict[str, Column]:
        stop_word_forms = sorted(
            {form for word in stop_words for form in (word, word.capitalize())}
        )
        return {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _repeated_ngram_words(words),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^a-z\s\p{L}\p{M}]")),
        }

    def line_counts(lines: Column) -> dict[str, Column]:
        def count_matching(pos: int, pattern: str) -> Column:
            def matches(line: Column) -> Column:
                return F.substring(F.btrim(line, F.lit(" \t\v\f\r")), pos, 3).rlike(
                    pattern
                )

            return F.size(F.filter(lines, matches))

        return {
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matching(1, "^[-*•]"),
            "n_ellipsis_lines": count_matching(-3, r"(\.\.\.|…)\z"),
            "n_sentence_lines": count_matching(-3, r'[.!?"]\z'),
        }

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = word_counts(words) | line_counts(lines)
        counts_struct = F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        return let(
            counts_struct, lambda bound_counts: with_ratios(bound_counts, list(counts))
        )

    def with_ratios(counts: Column, names: list[str]) -> Column:
        ratios = [
            (counts[numerator] / F.greatest(counts[denominator], F.lit(1))).alias(name)
            for name, (numerator, denominator) in RATIOS.items()
        ]
        return F.struct(*(counts[name].alias(name) for name in names), *ratios)

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by a short hash, and only those with equal hashes are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), hash_and_start
    )
    candidates = _filter_duplicate_keys(hashed, lambda packed: F.shiftright(packed, 32))
    repeats = _filter_duplicate_keys(
        F.transform(candidates, text_and_start), lambda ngram: ngram["text"]
    )
    covered = F.transform(
        repeats["start"], lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > _NGRAM_SIZE, count).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort by their key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_items, i - 1))
            next_key = key(F.get(sorted_items, i + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
