"""Safe casts for CSV text: unparseable values become null instead of failing the job.

Each cast validates the format first, because Spark's built-in casts also accept values such as
``1e3``, ``yes`` or ``2023-6``, which indicate corrupt data in these feeds.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitmart.functions.text import strip
from splitmart.functions.times import EPOCH, timestamp_literal, interval_literal
from splitmart.schemas import ID_TYPE, MONEY_TYPE, TIMESTAMP_TYPE

_PADDING = r"\p{IsWhite_Space}*+"
_INTEGER = r"[+-]?[0-9]++"
_FRACTION = r"(?:\.[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def _extract_padded_match(text: Column, pattern: str) -> Column:
    """Extract group 1 of a full match, ignoring padding. Return an empty string on no match."""
    return F.regexp_extract(text, rf"\A{_PADDING}{pattern}{_PADDING}\z", 1)


def to_id(text: Column) -> Column:
    """Parse an integer such as ``17``, ``+17`` or ``17.0`` with full 64-bit precision."""
    matched = _extract_padded_match(text, rf"({_INTEGER})(?:\.0++)?").try_cast(ID_TYPE)
    # Fast path: nearly all ids round-trip through a cast, and comparing is much cheaper than regex.
    parsed = text.try_cast(ID_TYPE)
    is_canonical = (
        text.between("1", ":") & ~text.contains(".") & (parsed.cast("string") == text)
    )
    return F.when(is_canonical, parsed).otherwise(matched)


def to_money(text: Column) -> Column:
    """Parse a decimal number, rounding half away from zero to cents."""
    return _extract_padded_match(text, f"({_INTEGER}{_FRACTION})").try_cast(MONEY_TYPE)


def to_quantity(text: Column) -> Column:
    """Parse a decimal number as an int, truncating toward zero."""
    return _extract_padded_match(text, f"({_INTEGER}){_FRACTION}").try_cast("int")


def to_ts(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date with an optional time of day, falling back to each of ``formats``."""
    iso = _extract_padded_match(text, f"({_DATE}(?:{_TIME_OF_DAY})?)").try_cast(
        TIMESTAMP_TYPE
    )
    return F.coalesce(iso, *(_parse_timestamp(text, pattern) for pattern in formats))


def _parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse as UTC, because the session time zone would shift timestamps in a DST gap."""
    utc_ts = F.try_to_timestamp(
        F.concat(strip(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return timestamp_literal(EPOCH) + interval_literal(
        timedelta(microseconds=1)
    ) * F.unix_micros(utc_ts)


def to_boolean(text: Column) -> Column:
    """Parse ``true``, ``false`` (case-insensitive), ``1`` or ``0`` as a boolean."""
    return _extract_padded_match(text, "((?i:true|false|1|0))").try_cast("boolean")


def cast_text(
    text: Column, dtype: str, timestamp_formats: Sequence[str] = ()
) -> Column:
    """Cast text to the declared column type ``dtype``."""
    if dtype == TIMESTAMP_TYPE:
        return to_ts(text, timestamp_formats)
    return {
        ID_TYPE: to_id,
        MONEY_TYPE: to_money,
        "int": to_quantity,
        "boolean": to_boolean,
    }[dtype](text)
