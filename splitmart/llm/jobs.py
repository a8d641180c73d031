"""Corpus jobs. Each applies one operator to a whole table under ``data_dir``."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.llm.corpus import read_documents, read_table
from splitmart.llm.decontamination import flag_contaminated
from splitmart.llm.mixing import mix_sources
from splitmart.llm.packing import pack_documents, write_sequences
from splitmart.llm.personal_data import find_personal_data, train_crf
from splitmart.llm.quality_model import score_quality, train_quality_model
from splitmart.llm.quality_rules import apply_rules
from splitmart.llm.quota_flow import Source
from splitmart.llm.repeats import deduplicate_substrings
from splitmart.llm.secret_scan import find_secrets
from splitmart.llm.simhash import find_near_duplicates
from splitmart.llm.token_ids import load_vocabulary
from splitmart.scaling.scratch import get_scratch_dir
from splitmart.scaling.skew import lookup

SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a mix the same size as the corpus."""
    mix = mix_sources(read_documents(spark, data_dir), rotating_weights)
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    documents = mix.documents.select("doc_id", "size", "taken", join_key)
    return lookup(
        documents, mix.sources.select(join_key, "source_size", "target"), ["key"]
    ).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near-duplicates."""
    docs = read_documents(spark, data_dir)
    return find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, benchmark)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the validated pattern matches by kind."""
    docs = read_documents(spark, data_dir)
    findings = find_personal_data(docs, train_crf(docs))
    return _span_report(findings, ("email", "ip", "card", "phone"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with the guess cost of its weakest credential."""
    findings = find_secrets(read_documents(spark, data_dir))
    min_guess_bits = F.array_min("spans.guess_bits").alias("weakest_guess_bits")
    return _span_report(findings, ("assign", "access", "hex"), min_guess_bits)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules. ``base_failed`` flags documents that are too short or repetitive."""
    base_failed = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return apply_rules(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"kept AND NOT {base_failed} AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once."""
    return deduplicate_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, with a fifth of the labels held out from training."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    return score_quality(
        docs, train_quality_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all documents as packed token ids to ``path`` (default: a new scratch directory)."""
    docs = read_documents(spark, data_dir)
    sequences = pack_documents(docs, load_vocabulary(VOCABULARY_FILE))
    return write_sequences(sequences, path or get_scratch_dir(spark, "sequences"))


def _span_report(
    findings: DataFrame, kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Report counts and a digest of the ``certain`` spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return findings.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        *extra_cols,
    )
