"""Small test corpora. All text is synthetic, generated from random letters."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.llm.corpus import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc row size draws taken _pattern _slice kept n_words measures fingerprint leader tie words
    hashes window start spans edges shard draw score label position segments step one
""".split()


def prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(4, 8)))

    return " ".join(generate_word() for _ in range(n_words)) + "."


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = [(row[0], row[1], None, (*row, None)[2], None) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    unsortable_columns = {"extra.map": F.create_map(F.lit("a"), F.lit(1))}
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS} | unsortable_columns
    )


# Nulls, empty and whitespace-only text, a very long document, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, prose(904, 40_000)),
    (905, prose(905)),
    (905, prose(905)),
    (906, prose(906)),
    (906, prose(907)),
    (None, prose(908)),
    (None, None),
]
