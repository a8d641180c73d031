import random
from collections import Counter

import duckdb

from splitmart.llm.jobs import quality_rule_verdicts
from splitmart.llm.quality_rules import QualityRule, apply_rules
from splitmart.plans.statements import load_statement
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, add_conflicting_columns

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_hand_computed_values(spark):
    expected = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "x\n\n \nx\n\nx\r\nx": (4, 4, 0, 2, 4),
        "é😀\u00a0z\v<#>\f|": (3, 8, 4, 0, 0),
    }
    actual = (
        apply_rules(documents(spark, enumerate(expected)))
        .select("text", *COUNT_COLUMNS)
        .collect()
    )
    assert {row.text: row[1:] for row in actual} == expected


def test_repeat_word_count_matches_reference_implementation(spark):
    def count_repeat_words(words: list[str]) -> int:
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        return len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        )

    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcé", k=n % 40)) for n in range(400)]
    # Add enough distinct trigrams to cause collisions in the short hash.
    texts.append(" ".join(map(str, range(300_000))))
    actual = apply_rules(documents(spark, enumerate(texts))).select(
        "doc_id", "n_repeat_words"
    )
    assert dict(actual.collect()) == {
        n: count_repeat_words(text.split()) for n, text in enumerate(texts)
    }


def test_each_low_quality_text_fails_its_rule(spark):
    # Synthetic texts, deliberately corrupted for this test.
    words = prose(1).split()
    invalid_texts = {
        "n_words": " ".join(words[:49]),
        "symbols_per_word": " | ".join(words),
        "capital_share": prose(1).upper(),
        "stop_word_share": " ".join(word + "q" for word in words),
        "repeat_word_share": " ".join(words[:10] * 12),
        "dup_line_share": "\n".join([prose(1), *["menu"] * 5]),
        "bullet_line_share": "\n".join(f"-{word}" for word in words),
        "ellipsis_line_share": "\n".join(f"{word}... " for word in words),
        "non_letter_share": " ".join(f"{word}{n:05}" for n, word in enumerate(words)),
    }
    valid_texts = [prose(2), " ".join(words[:50])]
    rows = apply_rules(
        documents(spark, enumerate([*invalid_texts.values(), *valid_texts]))
    ).collect()
    failed_rules = {row.text: row.failed_rules for row in rows}
    assert [
        rule for rule, text in invalid_texts.items() if rule not in failed_rules[text]
    ] == []
    assert {row.text for row in rows if row.kept} == set(valid_texts)


def test_rule_thresholds_are_configurable(spark):
    docs = documents(spark, [(1, "one two"), (2, "one two three")])
    rows = apply_rules(docs, [QualityRule("n_words", most=2)]).collect()
    assert [row.doc_id for row in rows if row.kept] == [1]
    assert all(row.kept for row in apply_rules(docs, []).collect())


def test_handles_edge_case_rows_and_empty_tables(spark):
    result_df = apply_rules(add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)))
    assert len(result_df.columns) == len(set(result_df.columns))
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(
        result_df.select("doc_id", "n_words", "kept", "row").collect()
    ) == Counter(
        (doc_id, len(text.split()), len(text) > 10, "clash") for doc_id, text in texts
    )
    assert apply_rules(documents(spark, [])).isEmpty()


def test_counts_match_reference_sql_without_shuffle_or_python_udfs(spark, sample_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    verdicts = quality_rule_verdicts(spark, sample_dir)
    actual = verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed").collect()
    assert sorted(map(tuple, actual)) == sorted(
        conn.sql(load_statement("text_counts")).fetchall()
    )
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_rule_verdicts_agree_with_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_df = (
        quality_rule_verdicts(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in labelled_df.collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
