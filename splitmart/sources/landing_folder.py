"""Read a folder of CSV files into the table of lines used by the landing jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitmart.errors import MissingDataError
from splitmart.frames import union_batches
from splitmart.functions.csv_text import (
    ends_multiline_record,
    continues_quoted_field,
    opens_quoted_field,
)
from splitmart.scaling.ordering import add_running_aggregate, add_running_aggregates
from splitmart.scaling.sizing import materialize_with_stats, set_aside, stored
from splitmart.scaling.skew import lookup
from splitmart.schemas import SOURCE_TABLES, SourceTable
from splitmart.sources.folders import Folder, resolve_path
from splitmart.sources.landing import FILE_KEY_COLUMNS

# A line id encodes the feed, the input split, and the line's offset within that split.
IDS_PER_FEED = 2**60
IDS_PER_SPLIT = 2**33

# Lines are grouped into blocks of this size. Quote state is tracked line by line only in blocks
# where a quoted field opens.
LINES_PER_BLOCK = 256


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    tables: Sequence[SourceTable] = SOURCE_TABLES,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the feeds' CSV files as numbered lines, with one record per ``line``.

    A feed is a file or folder, either given in ``paths`` or named after the feed or its table.
    Files may be compressed. They are ordered by path, and ``line_id`` increases in that order.
    A record with line breaks in a quoted field takes the id and number of its first line.
    """
    feeds = [
        _read_feed(spark, path, table)
        for table in tables
        for path in _resolve_feed_paths(
            spark, folder, table, (paths or {}).get(table.feed)
        )
    ]
    if not feeds:
        expected_feeds = ", ".join(table.feed for table in tables)
        raise MissingDataError(f"{folder} holds no data of {expected_feeds}")
    # Materialize first, because positions are only consistent within a single scan.
    raw_lines = set_aside(union_batches(*feeds))
    lines = _add_line_numbers(raw_lines)
    if not raw_lines.filter("opens").isEmpty():
        lines = _merge_multiline_records(lines)
    line = F.col("line")
    trimmed = F.when(
        line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")
    ).otherwise(line)
    return lines.withColumn("line", F.make_valid_utf8(trimmed)).drop("opens", "place")


def _resolve_feed_paths(
    spark: SparkSession, folder: str, table: SourceTable, configured_path: str | None
) -> list[str]:
    if configured_path is None:
        names = Folder(spark, folder).names()
        matching_names = (
            name
            for name in names
            if name.partition(".csv")[0] in (table.feed, table.name)
        )
        return [f"{folder}/{name}" for name in matching_names]
    if not Folder(spark, path := resolve_path(folder, configured_path)).exists():
        raise MissingDataError(f"the input path of {table.feed} does not exist: {path}")
    return [path]


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign line ids and numbers from per-split line counts, as large files are read in parallel.

    Unlike ``line_id``, the ``place`` index is contiguous within a feed.
    """
    split_keys = [*FILE_KEY_COLUMNS, "split_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.min("position").alias("first_position"), F.count("*").alias("lines")
    )
    # These windows hold one row per input task, not per line.
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("split_start")
    )
    feed_window = Window.partitionBy("feed").orderBy("file_name", "split_start")
    splits = splits.withColumns(
        {
            "lines_before": cumulative_lines - F.col("lines"),
            "split_no": F.row_number().over(feed_window),
            "first_place": F.sum("lines").over(feed_window) - F.col("lines"),
        }
    )

    offset = F.col("position") - F.col("first_position")
    first_id = F.col("feed_no") * IDS_PER_FEED + F.col("split_no") * IDS_PER_SPLIT
    return lookup(lines, materialize_with_stats(splits), split_keys, "inner").select(
        (first_id + offset).alias("line_id"),
        *FILE_KEY_COLUMNS,
        (F.col("lines_before") + offset + 1).alias("line_no"),
        "line",
        "opens",
        (F.col("feed_no") * IDS_PER_FEED + F.col("first_place") + offset).alias(
            "place"
        ),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each properly closed multiline record, leaving other lines as is."""
    line_index = F.explode(F.sequence("first", "last")).alias("place")
    record_parts = stored(_find_multiline_records(lines).select("first", line_index))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"]
    first_line_aggs = (F.min(name).alias(name) for name in ("line_id", "line_no"))
    merged = (
        lines.join(record_parts, "place")
        .groupBy("first", *FILE_KEY_COLUMNS)
        .agg(*first_line_aggs, F.array_join(sorted_lines, "\n").alias("line"))
        .drop("first")
    )
    return union_batches(
        lines.join(record_parts, "place", "left_anti"), set_aside(merged)
    )


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the indexes of the ``first`` and ``last`` line of each closed multiline record.

    Whether a line ends inside quotes depends on whether it started inside them. Each line
    preserves, toggles or resets this state, so the state at any line follows from the last reset
    and the parity of the toggles since. A line that cannot continue an open field resets the
    state, so a stray quote does not corrupt other records.
    """
    transitions = stored(_find_quote_transitions(lines)).withColumn(
        "swap", F.expr("int(opens AND closes)")
    )
    running_aggs = {"swaps": (F.sum, "swap"), "first": (F.max, "last")}
    with_toggles = add_running_aggregates(
        transitions.withColumn("last", F.col("place")),
        ["file"],
        ["place"],
        running_aggs,
    )
    odd_toggles_sql = "(coalesce(swaps, 0) % 2 = 1)"
    state_reset = F.expr(
        f"if(swap = 0, struct(place, opens != {odd_toggles_sql} AS state), NULL)"
    )
    with_state = add_running_aggregate(
        with_toggles.withColumn("sets", state_reset),
        ["file"],
        ["place"],
        F.max,
        "sets",
        "set_to",
    )
    return with_state.filter(
        f"closes AND (set_to.state <=> true) != {odd_toggles_sql}"
    ).select("first", "last")


def _find_quote_transitions(lines: DataFrame) -> DataFrame:
    """Return the lines where a quoted field may start or end, flagged ``opens`` and ``closes``.

    Lines that only continue an open field do not change the quote state and are skipped. If no
    line in a block opens a field, the first remaining line leaves none open, so the rest of the
    block is skipped too.
    """
    with_blocks = lines.withColumn("block", F.expr(f"place DIV {LINES_PER_BLOCK}"))
    opening_blocks = stored(
        with_blocks.filter("opens").selectExpr("block", "true AS opening").distinct()
    )
    candidates = with_blocks.filter(~continues_quoted_field(F.col("line"))).select(
        (F.col("place") - F.col("line_no")).alias("file"),
        *("block", "place", "opens"),
        ends_multiline_record(F.col("line")).alias("closes"),
    )
    first_line_flags = (
        F.min_by(name, "place").alias(name) for name in ("opens", "closes")
    )
    return (
        candidates.join(opening_blocks, "block", "left")
        .groupBy("file", "block", F.expr("if(opening, place, -1) AS alone"))
        .agg(F.min("place").alias("place"), *first_line_flags)
        .drop("block", "alone")
    )


def _read_feed(spark: SparkSession, path: str, table: SourceTable) -> DataFrame:
    raw_lines = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv*", recursiveFileLookup=True
    )
    return raw_lines.select(
        F.lit(table.feed).alias("feed"),
        F.lit(SOURCE_TABLES.index(table)).alias("feed_no"),
        F.col("_metadata.file_path").alias("file_name", metadata={}),
        F.col("_metadata.file_block_start").alias("split_start", metadata={}),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
        opens_quoted_field(F.col("value")).alias("opens"),
    )
