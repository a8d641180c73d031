"""Steps that merge staged records into the current users and assignments."""

from pyspark.sql import DataFrame

from splitmart.frames import min_per_key
from splitmart.operators.assignments import first_assignments
from splitmart.operators.merging import (
    ASSIGNMENT_COLUMNS,
    USER_ATTRIBUTES,
    compute_assignment_changes,
    compute_user_changes,
)
from splitmart.plans.shop import ShopContext
from splitmart.scaling.scratch import cut_lineage
from splitmart.schemas import ASSIGNMENTS, USERS
from splitmart.sources.files import read_parquet


def load_users(shop: ShopContext) -> None:
    """Overwrite the current users with the source table, deduplicated by ``user_id``."""
    shop.lake.users.replace(min_per_key(shop.users, "user_id", USER_ATTRIBUTES))


def load_assignments(shop: ShopContext) -> None:
    """Overwrite the current assignments with each user's first entry in the source log."""
    assignments = first_assignments(shop.assignment_log)
    shop.lake.assignments.replace(assignments.select(*ASSIGNMENT_COLUMNS))


def merge_users(shop: ShopContext) -> DataFrame:
    """Upsert the staged users into the current users table and return the changed rows."""
    staged = read_parquet(shop.spark, shop.lake.staged(USERS.feed))
    changes = cut_lineage(compute_user_changes(shop.lake.users.read(), staged))
    shop.lake.users.upsert(changes.drop("merge_action"))
    return changes


def merge_assignments(shop: ShopContext) -> DataFrame:
    """Insert staged assignments for new users and return all staged ones with their merge flags."""
    staged = read_parquet(shop.spark, shop.lake.staged(ASSIGNMENTS.feed))
    changes = cut_lineage(
        compute_assignment_changes(shop.lake.assignments.read(), staged)
    )
    shop.lake.assignments.upsert(changes.filter("inserted").select(*ASSIGNMENT_COLUMNS))
    return changes
