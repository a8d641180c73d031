"""Hourly tables for monitoring a running experiment and the data quality of its feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitmart.frames import any_of, union_batches
from splitmart.functions.money import exact_sum
from splitmart.functions.times import duration_seconds, hour_start, interval_literal
from splitmart.operators.cleaning import (
    attach_variant,
    has_event_name,
    normalize_events,
)
from splitmart.operators.constraints import flag_unknown_keys
from splitmart.operators.validation import (
    has_unexpected_purchase_fields,
    is_incomplete_purchase,
)
from splitmart.plans.shop import ShopContext
from splitmart.scaling.concurrency import run_concurrently
from splitmart.schemas import EVENTS
from splitmart.sources.keyed_table import KeyedTable
from splitmart.streaming.runtime import BatchLog, StreamingTable


def upsert_totals(
    table: KeyedTable, batch_totals: DataFrame, batch_id: int, **agg_overrides: Column
) -> None:
    """Merge a batch's totals into the stored ones, summing columns not in ``agg_overrides``."""
    aggs = {
        name: F.sum(name) for name in batch_totals.columns if name not in table.keys
    } | agg_overrides
    rows = batch_totals.withColumn("touched", F.lit(True))
    if batch_id > 0:
        rows = union_batches(rows, table.read())
    merged = rows.groupBy(*table.keys).agg(
        *(agg.alias(name) for name, agg in aggs.items()),
        F.max("touched").alias("touched"),
    )
    table.upsert(merged.filter("touched").drop("touched"), batch_id)


class HourlyFunnelTable(StreamingTable):
    """Funnel counts and revenue per hour and variant. Late events go to a side table instead.

    Lateness is derived from ``event_ts`` and ``received_ts``, so it does not depend on batching.
    """

    name = "hourly_funnel"

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.late_events = BatchLog(self.spark, f"{self.folder}/late_events")
        self.output = KeyedTable(
            self.spark, f"{self.folder}/table", ["hour_start", "variant"]
        )

    def prepare(self, incoming: DataFrame) -> DataFrame:
        deadline = F.col("event_ts") + interval_literal(self.settings.timeouts.delivery)
        is_late = F.col("received_ts") > deadline
        return normalize_events(incoming, self.settings.events).withColumn(
            "is_late", is_late
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        late_events = attach_variant(batch.filter("is_late").drop("is_late"), self.arms)
        revenue = F.sum("revenue").cast("decimal(38,2)")
        run_concurrently(
            self.spark,
            lambda: self.late_events.append(late_events, batch_id),
            lambda: upsert_totals(
                self.output, self._hours(batch), batch_id, revenue=revenue
            ),
        )

    def read(self) -> DataFrame:
        return self.output.read().withColumn("revenue", F.col("revenue").cast("double"))

    def _hours(self, batch: DataFrame) -> DataFrame:
        is_on_time = ~F.col("is_late")
        steps = zip(
            ("view", "cart", "checkout", "purchase"), self.settings.events.funnel
        )
        step_counts = [
            F.count_if(is_on_time & has_event_name(name)).alias(f"{step}_count")
            for step, name in steps
        ]
        events = batch.select(
            "user_id", "event_ts", "event_name", "net_revenue", "is_late"
        )
        return (
            attach_variant(events, self.arms)
            .groupBy(hour_start(F.col("event_ts")).alias("hour_start"), "variant")
            .agg(
                F.count_if(is_on_time).alias("on_time_events"),
                F.count_if("is_late").alias("late_events"),
                *step_counts,
                exact_sum(F.when(is_on_time, F.col("net_revenue"))).alias("revenue"),
            )
        )


class QualityMonitorTable(StreamingTable):
    """Data quality violation counts and maximum ingestion delay of raw events, by arrival hour."""

    name = "quality_monitor"

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.parents = {"user_id": shop.users, "product_id": shop.products}
        self.output = KeyedTable(self.spark, f"{self.folder}/table", ["hour_start"])

    def prepare(self, incoming: DataFrame) -> DataFrame:
        return incoming.select(
            *self.parents,
            hour_start(F.col("received_ts")).alias("hour_start"),
            any_of(map(F.isnull, EVENTS.essential)).alias("unusable"),
            is_incomplete_purchase(self.settings.events).alias("incomplete"),
            has_unexpected_purchase_fields(self.settings.events).alias("stray"),
            duration_seconds(F.col("event_ts"), F.col("received_ts")).alias("delay"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hourly_metrics = (
            flag_unknown_keys(batch, self.parents)
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("unusable").alias("unusable_rows"),
                F.expr("count_if(unknown_user_id OR user_id IS NULL) AS bad_user_refs"),
                F.count_if("unknown_product_id").alias("bad_product_refs"),
                F.count_if("incomplete").alias("incomplete_purchases"),
                F.count_if("stray").alias("stray_purchase_fields"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )
        upsert_totals(
            self.output,
            hourly_metrics,
            batch_id,
            max_delay_seconds=F.max("max_delay_seconds"),
        )

    def read(self) -> DataFrame:
        return self.output.read()
