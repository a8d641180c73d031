"""Near-duplicate detection with SimHash, using single-wildcard variants of fingerprint segments.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs by at most one bit. Distinct segment values are therefore joined on variants with
one bit masked, and only fingerprints whose segments are equal or one bit apart are compared.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.errors import SettingsError
from splitmart.frames import union_batches
from splitmart.llm.corpus import document_key, to_keyed_bytes, map_documents
from splitmart.operators.linkage import connected_components
from splitmart.scaling.sizing import stored
from splitmart.scaling.skew import lookup

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Number of shingle hashes to unpack into bits at a time.
_VOTE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``bucket_limit`` caps how many fingerprints a task compares at once; it does not affect the result.

    Null texts and texts without words have fingerprint 0 and are linked as usual. Long texts are not
    truncated. Duplicate rows each produce an output row, and ``component_id`` is null only if every
    id in the group is null. Other columns are ignored, and empty input produces an empty result.
    """
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, bucket_limit
    )
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_limit: int = 2048,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group: the lowest id, with all columns."""
    leaders = _with_group_representatives(
        docs, shingle_words, max_distance, bucket_limit
    ).select("leader")
    # Match the key types exactly so the join reuses the groupBy shuffle and text is shuffled once.
    join_key = document_key().cast(leaders.schema["leader"].dataType)
    keyed_rows = docs.select(join_key.alias("leader"), F.struct("*").alias("row"))
    tie_breaker = F.xxhash64(F.col("row").withField("text", F.lit("")).cast("string"))
    deduped = keyed_rows.groupBy("leader").agg(
        F.min_by("row", tie_breaker).alias("row")
    )
    return deduped.join(leaders.distinct(), "leader").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of a text. A bit is set if it is set in over half the shingle hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    ngrams = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    shingles = map(b" ".join, ngrams)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Link distinct fingerprints with ``high``-``low`` edges.

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if max_distance < 0 or bucket_limit < 2 ** (max_distance + 1):
        raise SettingsError("the bucket limit must be at least 2 ** (max_distance + 1)")
    members = _assign_buckets(fingerprints, n_segments=max_distance // 2 + 1)
    buckets = (
        union_batches(*_split_oversized_buckets(members, max_distance, bucket_limit))
        .groupBy("bucket")
        .agg(
            F.collect_list(F.when(~F.col("side"), F.col("fingerprint"))).alias("left"),
            F.collect_list(F.when(F.col("side"), F.col("fingerprint"))).alias("right"),
        )
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = [
                _spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                for left, right in zip(batch["left"], batch["right"])
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["high", "low"])

    return buckets.mapInArrow(verify_candidates, "high long, low long").distinct()


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and group representative key (``leader``)."""

    def compute_fingerprints(texts: list[bytes]) -> list[tuple[int]]:
        return [(fingerprint(text, shingle_words),) for text in texts]

    def min_key_nulls_last(key_col: str) -> Column:
        return F.min(
            F.struct(F.col(key_col)["doc_id"].isNull(), F.col(key_col).alias("key"))
        )["key"]

    fingerprinted = stored(
        map_documents(to_keyed_bytes(docs), compute_fingerprints, "fingerprint long")
    )
    distinct = stored(
        fingerprinted.groupBy("fingerprint").agg(
            min_key_nulls_last("doc").alias("first")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct, max_distance, bucket_limit)
    )
    linked = stored(
        components.toDF("fingerprint", "component").join(distinct, "fingerprint")
    )
    leaders = linked.groupBy("component").agg(
        min_key_nulls_last("first").alias("leader")
    )
    linked_leaders = lookup(linked, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    leader_by_fingerprint = distinct.join(linked_leaders, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return lookup(fingerprinted, leader_by_fingerprint, ["fingerprint"], "inner")


def _assign_buckets(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Return ``bucket``, ``side`` and ``fingerprint`` rows for candidate generation.

    Every near-duplicate pair appears on opposite sides of at least one bucket.
    """
    bounds = [
        FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 1)
    ]
    segment_cols = [
        F.struct(
            F.lit(start).alias("low_bit"),
            F.lit(end - 1).alias("high_bit"),
            F.expr(
                f"fingerprint & (-1L >>> {FINGERPRINT_BITS - end + start} << {start})"
            ).alias("value"),
        )
        for start, end in zip(bounds, bounds[1:])
    ]
    segments = fingerprints.select("fingerprint", F.inline(F.array(*segment_cols)))

    # At most two values match a variant, so this join cannot fan out.
    variants = (
        segments.drop("fingerprint")
        .distinct()
        .selectExpr(
            "low_bit", "value", "explode(sequence(low_bit, high_bit)) AS wildcard"
        )
        .withColumn("variant", F.expr("value & ~shiftleft(1L, wildcard)"))
    )
    join_keys = ["wildcard", "variant"]
    bit_unset = variants.filter("value = variant").select("low_bit", *join_keys)
    bit_set = variants.filter("value != variant").select(*join_keys)
    neighbours = bit_unset.join(bit_set.hint("merge"), join_keys).selectExpr(
        "low_bit",
        "xxhash64(wildcard, variant) AS bucket",
        "stack(2, false, variant, true, variant | shiftleft(1L, wildcard)) AS (side, value)",
    )
    one_bit_matches = lookup(
        segments, stored(neighbours), ["low_bit", "value"], "inner"
    )
    exact_matches = segments.selectExpr(
        "xxhash64(-1 - low_bit, value) AS bucket",
        "explode(array(false, true)) AS side",
        "fingerprint",
    )
    return exact_matches.unionByName(one_bit_matches.select(*exact_matches.columns))


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, limit: int
) -> Iterator[DataFrame]:
    """Yield the members of buckets with a candidate pair, splitting buckets until they fit ``limit``.

    A split assigns the bits that vary within a bucket round-robin to ``max_distance + 1`` bit masks
    (``hands``). A near-duplicate pair agrees on all bits of at least one mask, so it also shares that
    mask's sub-bucket, where fewer bits vary.
    """
    n_masks = max_distance + 1
    varying_bits_expr = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    masks_expr = f"""transform(sequence(0, {max_distance}), hand -> aggregate(
        filter({varying_bits_expr}, (bit, n) -> n % {n_masks} = hand),
        0L, (mask, bit) -> mask | (1L << bit)))"""
    while True:
        buckets = stored(
            members.groupBy("bucket")
            .agg(
                F.expr("min(side) < max(side) AS two_sided"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
                F.count("*").alias("size"),
            )
            .filter("two_sided AND varying != 0")
            .selectExpr("bucket", f"if(size > {limit}, {masks_expr}, NULL) AS hands")
        )
        candidates = lookup(members, buckets, ["bucket"], "inner")
        yield candidates.filter("hands IS NULL")
        if buckets.filter("hands IS NOT NULL").isEmpty():
            return
        sub_bucket_expr = "xxhash64(bucket, hand, fingerprint & hand) AS bucket"
        exploded = candidates.withColumn("hand", F.explode("hands"))
        members = stored(exploded.selectExpr(sub_bucket_expr, "side", "fingerprint"))


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link each fingerprint in a bucket to the smallest one in its connected component."""
    is_near = np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    left_idx, right_idx = np.nonzero(is_near)
    endpoints = np.stack([left_idx, len(left) + right_idx])
    nodes = np.concatenate([left, right])
    labels = nodes.copy()
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(labels, endpoints.ravel(), labels[endpoints[::-1]].ravel())
    return np.stack([nodes, labels])[:, nodes != labels]
