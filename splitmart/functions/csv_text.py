"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs stray quotes and applies one header to all files, so it can
neither identify malformed lines nor read files with different columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_AND_COMMA = f'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'
_OPEN_FIELD = f'"{_QUOTED_TEXT}'


def split_fields(line: Column) -> Column:
    """Split a line into fields without their outer quotes. Return null if quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_TEXT_AND_COMMA), 1)
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_LINE), fields
    )


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def opens_quoted_field(line: Column) -> Column:
    """Check whether a record's first line is well-formed and ends inside a quoted field."""
    return _has_odd_quotes(line) & line.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z")


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line starting inside a quoted field is well-formed and ends inside one."""
    pattern = rf'\A{_QUOTED_TEXT}(?:",(?:{_FIELD},)*+{_OPEN_FIELD})?\z'
    return ~line.contains('"') | line.rlike(pattern)


def ends_multiline_record(line: Column) -> Column:
    """Check whether a line starting inside a quoted field is well-formed and ends its record."""
    return _has_odd_quotes(line) & line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def _has_odd_quotes(line: Column) -> Column:
    """Check for an odd quote count, which a line needs to open or close a multiline record.

    Used as a prefilter, since counting is much cheaper than regex matching.
    """
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
