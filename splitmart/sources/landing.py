"""Parse landed CSV files, using each file's own header.

The input is a table of lines with the columns ``line_id``, ``feed``, ``file_name``, ``line_no``
and ``line``. Headers are joined to the lines, so no file has to fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import with_columns_evaluated_once, union_batches
from splitmart.functions.casts import cast_text
from splitmart.functions.csv_text import split_fields, unescape
from splitmart.functions.text import collection_literal
from splitmart.scaling.scratch import cut_lineage
from splitmart.scaling.sizing import is_broadcastable, materialize_with_stats, set_aside
from splitmart.scaling.skew import lookup
from splitmart.schemas import SOURCE_TABLES, SourceTable
from splitmart.settings import Landing

FILE_KEY_COLUMNS = ["feed", "file_name"]


class LandedFeeds:
    """Raw lines of a set of feeds. Each feed is parsed on first access and then cached."""

    def __init__(
        self, lines: DataFrame, landing: Landing, tables: Sequence[SourceTable]
    ):
        self._lines = lines
        self._landing = landing
        self._tables = tables
        self._headers = materialize_with_stats(
            _parse_file_headers(filter_feed_lines(lines, tables), landing, tables)
        )
        self._typed: dict[str, DataFrame] = {}

    def records(self, table: SourceTable) -> DataFrame:
        """Return a feed's typed records. See ``parse_typed_records``."""
        return _select_records(self._parsed(table), table)

    def malformed(self, table: SourceTable) -> DataFrame:
        """Return a feed's lines that have invalid quoting or the wrong number of fields."""
        return (
            self._parsed(table)
            .filter("status = 'malformed'")
            .select(*FILE_KEY_COLUMNS, "line_no", "line")
        )

    def refused(self, table: SourceTable) -> DataFrame:
        """Return a feed's rejected files. See ``refused_files``."""
        return refused_files(self._parsed(table), self._landing, [table])

    def files(self) -> DataFrame:
        """Return the per-file report for all feeds. See ``build_file_report``."""
        parsed = (
            self._parsed(table).select(*FILE_KEY_COLUMNS, "lacking", "status")
            for table in self._tables
        )
        return build_file_report(union_batches(*parsed), self._landing, self._tables)

    def _parsed(self, table: SourceTable) -> DataFrame:
        if table.feed not in self._typed:
            parsed = parse_lines(self._lines, self._landing, [table], self._headers)
            materialize = cut_lineage if is_broadcastable(self._lines) else set_aside
            self._typed[table.feed] = materialize(
                _cast_lines(parsed, table, self._landing)
            )
        return self._typed[table.feed]


def filter_feed_lines(lines: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Filter lines to the feeds that populate ``tables``."""
    return lines.filter(F.col("feed").isin([table.feed for table in tables]))


def parse_lines(
    lines: DataFrame,
    landing: Landing,
    tables: Sequence[SourceTable] = SOURCE_TABLES,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Split the feeds' lines into fields, adding the file's ``header`` and a ``status`` to each.

    The status is ``header``, ``refused_file``, ``malformed`` or ``record``.
    """
    lines = filter_feed_lines(lines, tables)
    headers = headers or materialize_with_stats(
        _parse_file_headers(lines, landing, tables)
    )
    if is_broadcastable(lines):
        # A small table is read by a single task, so repartition to parse it on all cores.
        lines = lines.repartition(
            lines.sparkSession.sparkContext.defaultParallelism, "line_id"
        )
    split_lines = with_columns_evaluated_once(
        lookup(lines, headers, FILE_KEY_COLUMNS),
        {"fields": split_fields(F.col("line"))},
    )
    status_sql = """CASE
        WHEN line_no = 1 THEN 'header'
        WHEN header IS NULL OR size(lacking) > 0 THEN 'refused_file'
        WHEN size(fields) = size(header) THEN 'record'
        ELSE 'malformed' END"""
    return split_lines.withColumn("status", F.expr(status_sql))


def build_file_report(
    parsed: DataFrame, landing: Landing, tables: Sequence[SourceTable] = SOURCE_TABLES
) -> DataFrame:
    """Report each file's missing required columns, data line count and record count."""
    counts = parsed.groupBy(*FILE_KEY_COLUMNS, "lacking").agg(
        F.expr("count_if(status != 'header') AS data_lines"),
        F.expr("count_if(status = 'record') AS records"),
    )
    return counts.select(
        *FILE_KEY_COLUMNS, _missing_columns(landing, tables), "data_lines", "records"
    )


def refused_files(
    parsed: DataFrame, landing: Landing, tables: Sequence[SourceTable]
) -> DataFrame:
    """Return the files rejected for missing a required column."""
    files = (
        parsed.filter("status IN ('header', 'refused_file')")
        .select(*FILE_KEY_COLUMNS, "lacking")
        .distinct()
    )
    return files.select(*FILE_KEY_COLUMNS, _missing_columns(landing, tables)).dropna(
        subset="missing_columns"
    )


def parse_typed_records(
    lines: DataFrame, table: SourceTable, landing: Landing
) -> DataFrame:
    """Parse one feed's records and cast them to its table's schema.

    Missing values, unparseable values and columns not in the file become null; ``absent`` lists
    those columns. Columns not in the schema are kept as strings in the ``extra_columns`` map, so
    a file with a new column cannot change the schema of a stored table.
    """
    return _select_records(
        _cast_lines(parse_lines(lines, landing, [table]), table, landing), table
    )


def add_typed_fields(
    parsed: DataFrame, column_types: Mapping[str, str], landing: Landing
) -> DataFrame:
    """Add the named fields of parsed lines as typed columns."""
    # Extract and cast separately, or the generated method would be too long for the JVM to compile.
    raw_fields = with_columns_evaluated_once(
        parsed, {name: get_field(F.lit(name)) for name in column_types}
    )
    return with_columns_evaluated_once(
        raw_fields,
        {
            name: cast_field(F.col(name), kind, landing)
            for name, kind in column_types.items()
        },
    )


def get_field(name: Column) -> Column:
    """Return a parsed line's first field with the given header name, or null if there is none."""
    return F.get("fields", _get_header_index(name))


def is_missing(field: Column, landing: Landing) -> Column:
    """Check whether a field is one of the configured missing-value markers."""
    return F.array_contains(
        collection_literal(landing.missing_marks, "array<string>"), field
    )


def cast_field(field: Column, kind: str, landing: Landing) -> Column:
    """Cast a field to the data type ``kind``, returning null if it is missing or unparseable."""
    value = (
        unescape(field)
        if kind == "string"
        else cast_text(field, kind, landing.timestamp_formats)
    )
    return F.when(~is_missing(field, landing), value)


def _get_header_index(name: Column) -> Column:
    return (F.array_position("header", name) - 1).cast("int")


def _cast_lines(parsed: DataFrame, table: SourceTable, landing: Landing) -> DataFrame:
    """Cast parsed lines to typed columns, keeping the raw text only for malformed lines."""

    def cast_field_at(index: Column, kind: str) -> Column:
        return cast_field(F.get("fields", index), kind, landing)

    extra_names = F.col("unknown")
    indexed_columns = enumerate(table.feed_columns.items())
    extra_values = F.transform(
        "unknown_places", lambda index: cast_field_at(index, "string")
    )
    return parsed.select(
        *("line_id", *FILE_KEY_COLUMNS, "line_no", "status", "absent", "lacking"),
        *(
            cast_field_at(F.get("places", i), kind).alias(name)
            for i, (name, kind) in indexed_columns
        ),
        F.when(
            F.size(extra_names) > 0, F.map_from_arrays(extra_names, extra_values)
        ).alias("extra_columns"),
        F.expr("if(status = 'malformed', line, NULL) AS line"),
    )


def _select_records(typed_lines: DataFrame, table: SourceTable) -> DataFrame:
    records = typed_lines.filter("status = 'record'")
    return records.select("line_id", *table.feed_columns, "extra_columns", "absent")


def _parse_file_headers(
    lines: DataFrame, landing: Landing, tables: Sequence[SourceTable]
) -> DataFrame:
    """Parse each file's header and compare it with the table's schema.

    ``lacking`` lists missing required columns, ``absent`` lists all missing schema columns, and
    ``unknown`` lists columns not in the schema. ``places`` holds the header index of each schema
    column, which avoids searching the header for every line.
    """
    header_lines = (
        lines.filter("line_no = 1")
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.min_by("line", "line_id").alias("line"))
    )
    aliases_by_feed = {table.feed: landing.names_of(table.feed) for table in tables}
    aliases = collection_literal(aliases_by_feed, "map<string, map<string, string>>")[
        F.col("feed")
    ]
    header = F.transform(
        split_fields(F.col("line")),
        lambda name: F.coalesce(aliases[unescape(name)], unescape(name)),
    )
    schema_columns = _lookup_by_feed(
        {table.feed: list(table.feed_columns) for table in tables}
    )
    return header_lines.select(*FILE_KEY_COLUMNS, header.alias("header")).withColumns(
        {
            "lacking": F.array_except(_get_required_columns(landing, tables), "header"),
            "unknown": F.array_except("header", schema_columns),
            "unknown_places": F.transform(
                F.array_except("header", schema_columns), _get_header_index
            ),
            "absent": F.array_except(schema_columns, "header"),
            "places": F.transform(schema_columns, _get_header_index),
        }
    )


def _missing_columns(landing: Landing, tables: Sequence[SourceTable]) -> Column:
    """List a file's missing required columns, or all of them if its header is unreadable."""
    missing_names = F.array_join(
        F.coalesce("lacking", _get_required_columns(landing, tables)), ","
    )
    return F.nullif(missing_names, F.lit("")).alias("missing_columns")


def _get_required_columns(landing: Landing, tables: Sequence[SourceTable]) -> Column:
    required = landing.required_columns
    return _lookup_by_feed(
        {t.feed: sorted(required.get(t.feed, t.essential)) for t in tables}
    )


def _lookup_by_feed(columns_by_feed: dict[str, list[str]]) -> Column:
    """Look up the list of column names for each row's feed."""
    return collection_literal(columns_by_feed, "map<string, array<string>>")[
        F.col("feed")
    ]
