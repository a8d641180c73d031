"""String trimming, label normalisation and hash bucketing."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitmart.schemas import EVENT_TYPES

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

HASH_BUCKETS = 2**32


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collection_literal(value: list | tuple | dict, dtype: str) -> Column:
    """Build an array or map literal of type ``dtype`` that the optimiser constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), dtype)


def apply_aliases(label: Column, aliases: Mapping[str, str]) -> Column:
    """Map a label through ``aliases`` non-recursively, leaving unmapped labels unchanged."""
    return F.coalesce(
        collection_literal(dict(aliases), "map<string, string>")[label], label
    )


def normalize_event_name(event_type: Column, aliases: Mapping[str, str]) -> Column:
    """Trim and lowercase a raw event type, replace spaces with underscores, then apply aliases.

    A null type becomes an empty string, so that the event still counts as activity.
    """
    normalized = F.replace(
        F.lower(strip(F.coalesce(event_type, F.lit("")))), F.lit(" "), F.lit("_")
    )
    # Fast path: nearly all types are already canonical, and comparing is much cheaper than rewriting.
    is_canonical = event_type.isin(
        [name for name in EVENT_TYPES if name not in aliases]
    )
    return F.when(is_canonical, event_type).otherwise(
        apply_aliases(normalized, aliases)
    )


def hash_bucket(salt: Column, unit_id: Column) -> Column:
    """Hash a salted id to a bucket below ``HASH_BUCKETS``, reproducible in any system with MD5."""
    digest = F.md5(F.concat(salt, F.lit(":"), unit_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
