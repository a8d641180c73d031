"""Event-level cleaning, enrichment and export jobs."""

from pyspark.sql import DataFrame, SparkSession

from splitmart.operators import cleaning
from splitmart.plans.events.steps import store_clean_events
from splitmart.plans.shop import ShopContext
from splitmart.scaling.ordering import preview
from splitmart.schemas import CLEAN_EVENT_COLUMNS
from splitmart.settings import DEFAULTS, Settings
from splitmart.sources.files import read_csv, write_csv


def clean_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write valid events partitioned by day, with normalized names, variants and net revenue."""
    shop = ShopContext(spark, data_dir, settings)
    store_clean_events(shop)
    return shop.lake.clean_events.read().select(*CLEAN_EVENT_COLUMNS, "received_ts")


def export_events_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the CSV export of the raw events and read it back losslessly."""
    shop = ShopContext(spark, data_dir, settings)
    write_csv(shop.raw_events, shop.lake.event_export)
    return read_csv(spark, shop.lake.event_export, shop.raw_events.schema)


def event_type_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events by raw event type and normalized name to find missing aliases."""
    return cleaning.event_type_counts(
        ShopContext(spark, data_dir, settings).raw_events, settings.events
    )


def preview_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first five raw events, ordered by event ID and arrival time."""
    return preview(
        ShopContext(spark, data_dir, settings).raw_events, ["event_id", "received_ts"]
    )


def flag_funnel_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag each clean event with its funnel step, if any."""
    events = ShopContext(spark, data_dir, settings).events.select(
        "event_id", "user_id", "event_name"
    )
    return cleaning.flag_events(events, settings.events)


def price_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price each purchase from the catalogue and report the difference from the amount paid."""
    shop = ShopContext(spark, data_dir, settings)
    order_lines = shop.events.filter(
        cleaning.has_event_name(settings.events.purchase)
    ).select("event_id", "product_id", "quantity", "discount_amount", "price_paid")
    return cleaning.price_order_lines(order_lines, shop.products)


def attach_session_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each raw event to the earliest start and latest end recorded for its session."""
    shop = ShopContext(spark, data_dir, settings)
    events = shop.raw_events.select("session_id", "event_id", "event_ts")
    return cleaning.attach_session_bounds(events, shop.raw_sessions)


def clamp_events_to_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cap each event timestamp at the end of its session."""
    shop = ShopContext(spark, data_dir, settings)
    events = shop.raw_events.select("event_id", "session_id", "event_ts")
    return cleaning.clamp_event_times(events, shop.raw_sessions)


def pack_event_properties(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Serialize each funnel event's product, quantity and variant as JSON for downstream systems."""
    shop = ShopContext(spark, data_dir, settings)
    return cleaning.pack_funnel_events(shop.events, shop.arms, settings.events)
