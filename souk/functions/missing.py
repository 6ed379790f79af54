"""Missing-value expressions that follow the export's notion of a gap.

A value is missing when it is NULL, or NaN in a floating-point column. Text
such as '' or 'N/A' stored in a string column is a value, not a gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.DecimalType)


def type_name(data_type: T.DataType) -> str:
    """Spark's SQL name of a type, e.g. 'bigint', 'double', 'string', 'timestamp_ntz'."""
    return data_type.simpleString()


def is_numeric_type(data_type: T.DataType) -> bool:
    return isinstance(data_type, _NUMERIC)


def is_missing(column: str, data_type: T.DataType) -> Column:
    """TRUE when the value is NULL, or NaN in a floating-point column."""
    col = F.col(column)
    if isinstance(data_type, _FLOATING):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_aware_value(column: str, data_type: T.DataType) -> Column:
    """The column with NaN turned into NULL, so that aggregates skip gaps."""
    col = F.col(column)
    if isinstance(data_type, _FLOATING):
        return F.nanvl(col, F.lit(None).cast(data_type))
    return col
