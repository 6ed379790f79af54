"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_amount(value: Column) -> Column:
    """Amount as a double: text is parsed, and NULL, NaN or unparsable values become 0.

    Negative amounts are kept as they are.
    """
    as_double = value.try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(None).cast("double")), F.lit(0.0))


def line_total(price: Column, freight: Column) -> Column:
    """Total of one order line: price plus freight, after coercion."""
    return coerce_amount(price) + coerce_amount(freight)


def exact_sum(amount: Column) -> Column:
    """Sum of an amount as a decimal, the same in whatever order rows arrive.

    Sums of doubles differ in their last digits from run to run, which would
    change the order of equal sums and make copies of a result look different.
    """
    return F.sum(amount.cast("decimal(24,6)"))
