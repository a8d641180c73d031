"""Detect benchmark contamination in documents using only column expressions.

Documents are scanned with sliding windows about as long as the benchmark items. Each window's
SimHash is looked up in a multi-index of Hamming blocks built from the item windows (Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each hit aligns an item with a
candidate passage, which is verified by weighted shingle similarity. The corpus is not shuffled
unless long items match many documents.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import with_columns_evaluated_once, union_batches
from splitmart.functions.binding import let
from splitmart.llm.corpus import document_key, text_or_empty
from splitmart.scaling.ordering import add_running_aggregate
from splitmart.scaling.sizing import stored
from splitmart.scaling.skew import lookup
from splitmart.session import tuned

# Window sizes in words. Each item uses the largest size for which any copy contains a full window.
# Larger windows would make the generated code too large for the JVM to compile.
WINDOW_SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)

# Hits per copy grow with item length, and each hit is compared with the whole item. Above this
# length, it is cheaper to merge nearby alignments first and then join back to the texts.
LONG_ITEM_WORDS = 512

NUM_BLOCKS = 4
BLOCK_BITS = 16

_INDEX_ROW_BYTES = 64

# Without whole-stage codegen, each window row would carry a copy of the full document text.
_SCAN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.hugeMethodLimit": "65535",
    "spark.sql.constraintPropagation.enabled": "false",
}


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to an item, and the broadcast size limit per pass."""

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    broadcast_bytes: int = 128 * 2**20


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``first_word`` and ``similarity`` of the best passage per ``doc`` and ``item_id``.

    Words are lowercased runs of letters and digits. Every pair of windows within ``radius`` bits
    is found, as is every verbatim copy of an item. Similarity is the weighted Jaccard index of the
    shingles; shingles shared by several items, such as instructions, are down-weighted. The passage
    is the most similar span around a hit and may be longer or shorter than the item.

    A benchmark whose index exceeds ``broadcast_bytes`` is split into parts, with one pass per part.
    """
    items = _prepare_items(benchmark, config)
    parts = items.groupBy("part").agg(
        F.sort_array(F.collect_set("window")), F.max(F.size("words"))
    )
    texts = docs.select(document_key().alias("doc"), "text")
    match_dfs = []
    with tuned(docs.sparkSession, _SCAN_CONF):
        for part, window_sizes, max_item_words in parts.collect() or [
            (0, WINDOW_SIZES[-1:], 0)
        ]:
            part_items = items.filter(F.col("part") == part)
            match_dfs.append(
                stored(
                    find_verified_passages(
                        texts, part_items, window_sizes, max_item_words, config
                    )
                )
            )
    return union_batches(*match_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the matched item count and the max similarity per row.

    Texts are searched in full, regardless of length. Documents and items with null text or no
    words never match. Duplicate documents each get a row, including those with null ids, and
    duplicate items count once. Other columns are ignored. An empty benchmark flags nothing, and
    empty ``docs`` produce an empty result.
    """
    match_stats = (
        find_benchmark_passages(docs, benchmark, config)
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return lookup(
        docs.select(document_key().alias("doc")), match_stats, ["doc"]
    ).select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_keys = (
        find_benchmark_passages(docs, benchmark, config).select("doc").distinct()
    )
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return lookup(keyed_docs, contaminated_keys, ["doc"], "left_anti").select("row.*")


def window_fingerprints(windows: DataFrame, max_window_size: int) -> DataFrame:
    """Replace ``hashes``, an array of up to ``max_window_size`` longs, with its bitwise majority.

    All 64 bit positions are counted in parallel by a tree of carry-save adders. Each layer of the
    tree is a separate projection, so the generated code computes each sum only once.
    """
    passthrough_cols = [name for name in windows.columns if name != "hashes"]

    def project_layer(
        df: DataFrame, digits: dict[int, list[str]]
    ) -> tuple[DataFrame, dict]:
        aliases = {
            place: [f"_{place}_{i}" for i in range(len(terms))]
            for place, terms in digits.items()
        }
        terms = [
            f"{term} AS {name}"
            for place in digits
            for term, name in zip(digits[place], aliases[place])
        ]
        return df.selectExpr(*passthrough_cols, "_half", *terms), aliases

    inputs = {0: [f"coalesce(get(hashes, {i}), 0L)" for i in range(max_window_size)]}
    half_size = F.coalesce(F.shiftright(F.size("hashes"), 1), F.lit(0)).cast("long")
    df, digits = project_layer(windows.withColumn("_half", half_size), inputs)
    while any(len(terms) > 1 for terms in digits.values()):
        next_layer = defaultdict(list)
        for place, terms in sorted(digits.items()):
            for start in range(0, len(terms), 3):
                a, b, c = [*terms[start : start + 3], None, None][:3]
                next_layer[place].append(" ^ ".join(filter(None, (a, b, c))))
                if b and 2 ** (place + 1) <= max_window_size:
                    carry = f"({a} & {b}) | ({c} & ({a} ^ {b}))" if c else f"{a} & {b}"
                    next_layer[place + 1].append(carry)
        df, digits = project_layer(df, next_layer)

    # Compare each count with half the array length, starting from the least significant bit.
    df = df.withColumn("fingerprint", F.lit(0).cast("long"))
    for place, (digit,) in sorted(digits.items()):
        half_bit_unset = f"~shiftright(shiftleft(_half, {63 - place}), 63)"
        exceeds_half = f"({digit} & {half_bit_unset}) | (fingerprint & ({digit} | {half_bit_unset}))"
        df = df.withColumn("fingerprint", F.expr(exceeds_half))
    return df.select(*passthrough_cols, "fingerprint")


def join_within_hamming_radius(
    probes: DataFrame, entries: DataFrame, radius: int
) -> DataFrame:
    """Join rows with the same ``window`` whose ``fingerprint`` differs in at most ``radius`` bits.

    In any such pair, at least one block differs in at most ``radius // NUM_BLOCKS`` bits, so
    ``entries`` is indexed under all of those block variants and broadcast. Each pair is emitted
    once, for its first matching block.
    """

    def explode_block_keys() -> Column:
        keys = [
            f"shiftleft(bigint(window) * {NUM_BLOCKS} + {block}, {BLOCK_BITS})"
            f" | (shiftright(fingerprint, {block * BLOCK_BITS}) & {2**BLOCK_BITS - 1})"
            for block in range(NUM_BLOCKS)
        ]
        return F.explode(F.array(*map(F.expr, keys)))

    index = (
        entries.withColumn("_key", explode_block_keys())
        .withColumn("_flip", F.explode(F.lit(_bit_flip_masks(radius))))
        .withColumn("_key", F.col("_key").bitwiseXOR(F.col("_flip")))
        .withColumnRenamed("fingerprint", "_entry")
    )
    first_match_cases = " ".join(
        f"WHEN bit_count((fingerprint ^ _entry) & {(2**BLOCK_BITS - 1) << block * BLOCK_BITS}L)"
        f" <= {radius // NUM_BLOCKS} THEN {block}L"
        for block in range(NUM_BLOCKS - 1)
    )
    return (
        probes.withColumn("_key", explode_block_keys())
        .join(F.broadcast(index), "_key")
        .filter(f"bit_count(fingerprint ^ _entry) <= {radius}")
        .filter(
            f"(_key >> {BLOCK_BITS}) % {NUM_BLOCKS} = CASE {first_match_cases} ELSE {NUM_BLOCKS - 1}L END"
        )
        .drop("_key", "_flip", "_entry", "window")
    )


def find_verified_passages(
    texts: DataFrame,
    items: DataFrame,
    window_sizes: Sequence[int],
    max_item_words: int,
    config: MatchConfig,
) -> DataFrame:
    """Match ``texts`` (``doc``, ``text``) against one part of the prepared items in one pass."""
    strides = [
        F.struct(F.lit(window).alias("window"), F.lit(_stride(window)).alias("stride"))
        for window in window_sizes
    ]
    hashed = _with_word_hashes(texts.select("doc", _words().alias("words")))
    probes = hashed.select("*", F.inline(F.array(*strides)))
    entries = _with_word_hashes(items).select(
        "item", "hashes", "window", F.lit(1).alias("stride")
    )
    hits = join_within_hamming_radius(
        _fingerprint_strided_windows(probes, "start", max(window_sizes)),
        _fingerprint_strided_windows(entries, "item_start", max(window_sizes)),
        config.radius,
    ).withColumn(
        "first_word", F.greatest(F.col("start") - F.col("item_start"), F.lit(0))
    )
    if max_item_words > LONG_ITEM_WORDS:
        hits = _merge_alignments(hits, texts)
    else:
        hits = hits.withColumn("spread", F.lit(0))
    item_details = items.select(
        "item", "item_id", F.size("words").alias("n_words"), "weighted"
    )
    aligned = hits.join(F.broadcast(item_details), "item")
    # min_similarity bounds the extra shingles in a copy. They may be on either side, so pad both.
    max_copy_words = F.ceil(F.try_divide("n_words", F.lit(config.min_similarity)))
    padding = F.least(max_copy_words - F.col("n_words"), F.size("words")).cast("int")
    offset = F.greatest(F.col("first_word") - padding, F.lit(0))
    length = F.col("first_word") - offset + F.col("spread") + F.col("n_words") + padding
    # Output only the region from the codegen stage, or the full text would be copied for each hit.
    region = F.slice("words", offset + 1, length)
    regions = with_columns_evaluated_once(aligned, {"offset": offset, "region": region})
    shingles = _positional_shingles(
        F.col("region"), config.shingle_words, F.col("n_words")
    )
    passage = let(
        shingles,
        lambda region_shingles: _best_passage(region_shingles, config.min_similarity),
    )
    first_word = (F.col("offset") + F.col("passage.start")).alias("first_word")
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("earliness")))
    return (
        with_columns_evaluated_once(regions, {"passage": passage})
        .select("doc", "item", "item_id", "passage.similarity", first_word)
        .filter(F.col("similarity") >= config.min_similarity)
        .groupBy("doc", "item", "item_id")
        .agg(
            (-best["earliness"]).alias("first_word"),
            best["similarity"].alias("similarity"),
        )
        .drop("item")
    )


def _merge_alignments(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Merge nearby alignments into one ``first_word`` and ``spread``, and attach ``words``."""
    min_start = F.min("first_word")
    max_start = F.max("first_word")
    alignments = hits.groupBy(
        "doc", "item", F.expr(f"first_word DIV {LONG_ITEM_WORDS}")
    ).agg(min_start.alias("first_word"), (max_start - min_start).alias("spread"))
    alignment_list = F.collect_list(F.struct("item", "first_word", "spread")).alias(
        "alignments"
    )
    candidates = lookup(
        texts, stored(alignments.groupBy("doc").agg(alignment_list)), ["doc"], "inner"
    )
    # array_sort keeps this step out of codegen, which would buffer all rows of a document at once.
    return candidates.withColumn("words", _words()).select(
        "doc", "words", F.inline(F.array_sort("alignments"))
    )


def _prepare_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Deduplicate benchmark items and add their ``window``, ``weighted`` shingles and ``part``."""
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 0)
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("words"))
    )
    shingle = F.explode(_distinct_shingles(F.col("words"), config.shingle_words)).alias(
        "shingle"
    )
    shingles = items.select("item", shingle)
    weights = shingles.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count("*")))).alias("weight")
    )
    weighted = (
        shingles.join(weights, "shingle")
        .groupBy("item", "weight")
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "shingles"))).alias(
                "weighted"
            )
        )
    )
    n_words = F.size("words")
    window_cases = [
        F.when(n_words >= size + _stride(size) - 1, size)
        for size in reversed(WINDOW_SIZES)
    ]
    index_bytes = (
        n_words.cast("long")
        * NUM_BLOCKS
        * len(_bit_flip_masks(config.radius))
        * _INDEX_ROW_BYTES
    )
    shingle_bytes = (
        F.octet_length(F.concat_ws(" ", "words")).cast("long") * config.shingle_words
    )
    with_sizes = items.join(weighted, "item").withColumns(
        {
            "window": F.coalesce(*window_cases),
            "bytes": index_bytes + shingle_bytes,
            "all": F.lit(0),
        }
    )
    with_offsets = add_running_aggregate(
        with_sizes, ["all"], ["item"], F.sum, "bytes", "bytes_before"
    )
    part = F.expr(f"coalesce(bytes_before, 0) DIV {config.broadcast_bytes}").alias(
        "part"
    )
    return stored(
        with_offsets.select("item", "item_id", "words", "window", "weighted", part)
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0
    )


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def _stride(window_size: int) -> int:
    return max(window_size // 4, 1)


def _bit_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks for flipping up to ``radius // NUM_BLOCKS`` bits of a block."""
    return [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_bits)
    ]


def _fingerprint_strided_windows(
    df: DataFrame, start_col: str, max_window_size: int
) -> DataFrame:
    """Return one fingerprint row for every ``stride``-th window of each row's ``hashes``."""
    starts = (
        "if(size(hashes) >= window, sequence(0, size(hashes) - window, stride), NULL)"
    )
    windows = df.withColumn(start_col, F.explode(F.expr(starts))).withColumn(
        "hashes", F.slice("hashes", F.col(start_col) + 1, F.col("window"))
    )
    return window_fingerprints(windows.drop("stride"), max_window_size)


def _distinct_shingles(words: Column, shingle_words: int) -> Column:
    """Return the distinct shingles. Input shorter than ``shingle_words`` forms a single shingle."""
    return F.array_distinct(_positional_shingles(words, shingle_words, F.size(words)))


def _positional_shingles(
    words: Column, shingle_words: int, item_words: Column
) -> Column:
    """Return the shingle starting at each word, with its length capped at the item's word count."""

    # Inside a lambda, ``slice`` would copy the whole array for each shingle.
    def shingle_at(start: Column) -> Column:
        parts = (
            F.when(item_words > i, F.get(words, start + i))
            for i in range(shingle_words)
        )
        return F.concat_ws(" ", *parts)

    last_start = F.greatest(
        F.size(words) - F.least(F.lit(shingle_words), item_words), F.lit(0)
    )
    return F.transform(F.sequence(F.lit(0), last_start), shingle_at)


def _best_passage(shingles: Column, min_similarity: float) -> Column:
    """Return ``start`` and ``similarity`` of a region's best span, or null if none can qualify."""

    def score_span(span: Column) -> Column:
        start = -span["earliness"]
        similarity = let(
            F.slice(shingles, start + 1, span["end"] - start), _weighted_jaccard
        )
        return F.struct(start.alias("start"), similarity.alias("similarity"))

    # The whole region's overlap with the item is an upper bound for any span within it.
    can_match = _intersection_weight(shingles) / _item_weight() >= min_similarity
    return F.when(
        can_match,
        let(let(_annotate_shingles(shingles), _best_matching_span), score_span),
    )


def _annotate_shingles(shingles: Column) -> Column:
    """Return each shingle's position ``at``, ``previous`` occurrence or -1, and weight in the item.

    Sorting makes equal shingles adjacent, with the item's entry first. A map is avoided because
    its lookups are linear scans.
    """

    def make_entry(shingle: Column, position: Column, weight: Column) -> Column:
        return F.struct(
            shingle.alias("shingle"), position.alias("at"), weight.alias("weight")
        )

    def make_item_entries(group: Column) -> Column:
        return F.transform(
            group["shingles"],
            lambda shingle: make_entry(shingle, F.lit(-1), group["weight"]),
        )

    def annotate(current: Column, previous: Column) -> Column:
        is_same = previous["shingle"] == current["shingle"]
        lookup_weight = _weighted_count(
            lambda item_shingles: F.array_contains(
                item_shingles, current["shingle"]
            ).cast("int")
        )
        weight = F.when(is_same & (previous["at"] < 0), previous["weight"]).when(
            is_same, lookup_weight
        )
        return F.struct(
            current["at"].alias("at"),
            F.when(is_same, previous["at"]).otherwise(-1).alias("previous"),
            weight.otherwise(0.0).alias("weight"),
        )

    def annotate_all(sorted_entries: Column) -> Column:
        return F.transform(
            sorted_entries,
            lambda entry, i: annotate(entry, F.get(sorted_entries, i - 1)),
        )

    region_entries = F.transform(
        shingles, lambda shingle, i: make_entry(shingle, i, F.lit(0.0))
    )
    entries = F.concat(
        F.flatten(F.transform("weighted", make_item_entries)), region_entries
    )
    return F.sort_array(
        F.filter(
            let(F.sort_array(entries), annotate_all), lambda entry: entry["at"] >= 0
        )
    )


def _best_matching_span(marks: Column) -> Column:
    """Find the span most similar to the item, as its negated start (``earliness``) and ``end``.

    ``marks`` is the output of ``_annotate_shingles``. Including a matching shingle never lowers the
    similarity, so one scan from the start of each run of matching shingles is enough.
    """

    def make_state(*values: Column) -> Column:
        names = ("shared", "union", "similarity", "end")
        return F.struct(*(value.alias(name) for value, name in zip(values, names)))

    def best_span_from(first: Column) -> Column:
        def merge(acc: Column, entry: Column) -> Column:
            intersection = acc["shared"] + entry["weight"]
            union = acc["union"] + (entry["weight"] == 0).cast("int")
            new_best = make_state(
                intersection, union, intersection / union, entry["at"] + 1
            )
            return (
                F.when(entry["previous"] >= first["at"], acc)
                .when(intersection / union > acc["similarity"], new_best)
                .otherwise(
                    make_state(intersection, union, acc["similarity"], acc["end"])
                )
            )

        def finish(acc: Column) -> Column:
            similarity, end = (acc[name].alias(name) for name in ("similarity", "end"))
            return F.struct(similarity, (-first["at"]).alias("earliness"), end)

        initial = make_state(F.lit(0.0), _item_weight(), F.lit(0.0), first["at"])
        return F.aggregate(
            F.slice(marks, first["at"] + 1, F.size(marks)), initial, merge, finish
        )

    def is_run_start(entry: Column, i: Column) -> Column:
        return (entry["weight"] > 0) & ((i == 0) | (F.get(marks, i - 1)["weight"] == 0))

    return F.array_max(F.transform(F.filter(marks, is_run_start), best_span_from))


def _weighted_jaccard(shingles: Column) -> Column:
    """Compute weighted Jaccard similarity to the item. Shingles not in the item have weight 1."""
    n_unmatched = F.size(F.array_except(shingles, F.flatten("weighted.shingles")))
    return _intersection_weight(shingles) / (_item_weight() + n_unmatched)


def _intersection_weight(shingles: Column) -> Column:
    return _weighted_count(
        lambda item_shingles: F.size(F.array_intersect(item_shingles, shingles))
    )


def _item_weight() -> Column:
    return _weighted_count(F.size)


def _weighted_count(count_fn: Callable[[Column], Column]) -> Column:
    """Sum ``weight * count_fn(shingles)`` over the item's groups of equally weighted shingles."""

    def add_group(acc: Column, group: Column) -> Column:
        return acc + group["weight"] * count_fn(group["shingles"])

    return F.aggregate("weighted", F.lit(0.0), add_group)
