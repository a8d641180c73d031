"""Steps that load the source tables into the warehouse and enforce its constraints."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.operators.constraints import classify_rows
from splitmart.plans.shop import ShopContext
from splitmart.scaling.concurrency import run_concurrently
from splitmart.schemas import (
    ASSIGNMENTS,
    EVENTS,
    PRODUCTS,
    SESSIONS,
    USERS,
    SourceTable,
)
from splitmart.sources.files import write_parquet
from splitmart.sources.warehouse import Warehouse

# Foreign keys are checked against loaded rows, so parent tables must load before their children.
LOAD_ORDER = ((USERS, PRODUCTS), (ASSIGNMENTS, SESSIONS), (EVENTS,))


def load_source_tables(shop: ShopContext) -> DataFrame:
    """Overwrite the five warehouse tables, quarantine rejected rows, and count rows per class."""
    load_reports = []
    for tables in LOAD_ORDER:
        load_reports += run_concurrently(
            shop.spark, *(partial(_load_table, shop, shop.warehouse, t) for t in tables)
        )
    return union_batches(*load_reports)


def _load_table(
    shop: ShopContext, warehouse: Warehouse, table: SourceTable
) -> DataFrame:
    parent_dfs = {key: warehouse.read(name, key) for key, name in table.parents.items()}
    classified_df = classify_rows(shop.source(table), table, parent_dfs)
    is_loaded = F.col("row_class") == "loaded"

    def load_valid_rows() -> int:
        warehouse.replace(table.name, classified_df.filter(is_loaded).drop("row_class"))
        return warehouse.count(table.name)

    write_rejected_rows = partial(
        write_parquet, classified_df.filter(~is_loaded), shop.lake.rejected(table.name)
    )
    loaded_count, rejected_df = run_concurrently(
        shop.spark, load_valid_rows, write_rejected_rows
    )
    return rejected_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"count(*) + {loaded_count}L AS source_rows",
        *(
            f"count_if(row_class = '{c}') AS {c}_rows"
            for c in ("invalid", "orphan", "duplicate")
        ),
        f"{loaded_count}L AS loaded_rows",
    )
