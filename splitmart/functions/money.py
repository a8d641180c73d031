"""Monetary expressions. Amounts stay decimal until reporting, so row order cannot affect sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitmart.schemas import AMOUNT_TYPE


def line_amount(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Compute price times quantity minus discount. May be negative; null if any input is null."""
    return (unit_price * quantity - discount).cast(AMOUNT_TYPE)


def net_revenue(is_purchase: Column, amount: Column) -> Column:
    """Return the amount for purchases and zero for all other events."""
    return F.when(is_purchase, amount).otherwise(0).cast(AMOUNT_TYPE)


def exact_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate with ``exact_sum`` and cast to double for reporting."""
    return exact_sum(amount).cast("double")
