"""Pipeline steps that maintain the date-partitioned event tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.operators.cleaning import to_clean_table
from splitmart.operators.merging import deduplicate_deliveries, filter_new_events
from splitmart.plans.shop import ShopContext
from splitmart.scaling.days import lookup_by_day
from splitmart.scaling.skew import lookup
from splitmart.schemas import SESSIONS
from splitmart.sources.compaction import compact
from splitmart.sources.files import read_with_schema_of, write_parquet


def store_clean_events(shop: ShopContext) -> None:
    """Clean the source events and overwrite their date partitions in the clean event table."""
    events = shop.events_to_store(shop.settings.events)
    clean_rows = to_clean_table(events, shop.arms, lookup_by_day)
    shop.lake.clean_events.replace_days(clean_rows, gathered=True)


def store_sessions(shop: ShopContext) -> None:
    """Overwrite the staged sessions from the source table."""
    write_parquet(shop.sessions, shop.lake.staged(SESSIONS.feed))


def backfill(shop: ShopContext) -> None:
    """Reprocess the backfill date range with its aliases, overwriting only those partitions."""
    event_settings = shop.settings.events
    backfill_settings = shop.settings.backfill
    events = shop.events_to_store(
        replace(
            event_settings,
            aliases={**event_settings.aliases, **backfill_settings.aliases},
        )
    )
    backfill_events = events.filter(
        F.col("dt").between(backfill_settings.first_day, backfill_settings.last_day)
    )
    clean_rows = to_clean_table(backfill_events, shop.arms, lookup_by_day)
    shop.lake.clean_events.replace_days(clean_rows, gathered=True)


def compact_events(shop: ShopContext) -> None:
    """Compact the changed partitions of the clean event table, sorting by user and event time."""
    compact(
        shop.lake.clean_events, ["user_id", "event_ts"], shop.settings.target_file_bytes
    )


def merge_events(shop: ShopContext, arrivals: DataFrame | None = None) -> None:
    """Append events received since the last load to the deduplicated event table.

    A stored event always arrived before any incoming duplicate, so the merge is append-only. After
    an interruption, a rerun appends only the missing events.
    """
    table = shop.lake.unique_events
    watermark = shop.lake.load_mark("unique_events")
    arrivals = arrivals or shop.events_since(watermark)
    if table.exists():
        new_events = filter_new_events(
            arrivals, read_with_schema_of(arrivals, table.path)
        )
    else:
        new_events = deduplicate_deliveries(arrivals)
    table.append(lookup(new_events, shop.arms, ["user_id"], skewed_like=arrivals))
    watermark.advance(arrivals.agg(F.max("received_ts")).first()[0])
