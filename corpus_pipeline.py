"""Five-stage pipeline that turns raw documents into packed token ids.

Each stage consumes the output of the previous one. All but the last return ``DOCUMENT_COLUMNS``
and drop any other column, regardless of its name. Nulls pass through, texts are never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from splitmart.llm.corpus import read_documents, read_table
from splitmart.llm.decontamination import drop_contaminated
from splitmart.llm.jobs import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    VOCABULARY_FILE,
    rotating_weights,
)
from splitmart.llm.mixing import mix_sources
from splitmart.llm.packing import pack_documents
from splitmart.llm.quality_rules import apply_rules
from splitmart.llm.simhash import drop_near_duplicates
from splitmart.llm.token_ids import load_vocabulary
from splitmart.scaling.scratch import get_scratch_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass all quality rules. Null and empty texts fail; duplicates are kept."""
    return _select_document_columns(
        apply_rules(_select_document_columns(docs)).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates, with null ids last."""
    return drop_near_duplicates(
        _select_document_columns(docs), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item. Null texts, empty texts and duplicates are kept."""
    return drop_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Rows without words are dropped."""
    return mix_sources(_select_document_columns(docs), rotating_weights).rows()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and pack the ids. Null text is treated as empty."""
    return pack_documents(docs, load_vocabulary(VOCABULARY_FILE))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir`` and return the packed sequences.

    Each stage's output is written as Parquet under ``output_dir`` and read back by the next stage.
    The directory must be new; it defaults to a scratch directory in shared storage.
    """
    output_dir = output_dir or get_scratch_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))
