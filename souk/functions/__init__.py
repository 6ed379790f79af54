"""Column expressions shared by the operators."""

from souk.functions.amounts import coerce_amount, line_total
from souk.functions.dates import (
    elapsed_days,
    is_date_column,
    month_bucket,
    parse_timestamp,
)
from souk.functions.missing import is_missing, is_numeric_type, missing_aware_value, type_name

__all__ = [
    "coerce_amount",
    "elapsed_days",
    "is_date_column",
    "is_missing",
    "is_numeric_type",
    "line_total",
    "missing_aware_value",
    "month_bucket",
    "parse_timestamp",
    "type_name",
]
