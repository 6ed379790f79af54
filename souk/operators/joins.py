"""Join helpers with the export's matching rules.

Exports are joined with left outer equi-joins. By default a NULL key matches
a NULL key (NULL-safe equality); ``strict_keys=True``
makes a NULL key match nothing, which avoids pairing every NULL key on one
side with every NULL key on the other when the tables are large.

No side carries a broadcast hint: Spark broadcasts by the size in bytes, and
adaptive query execution can split skewed keys of the other joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def key_match(left: DataFrame, right: DataFrame, left_key: str, right_key: str, strict_keys: bool) -> Column:
    """Equality of two keys; NULL matches NULL unless ``strict_keys``."""
    if strict_keys:
        return left[left_key] == right[right_key]
    return left[left_key].eqNullSafe(right[right_key])


def left_join_suffixed(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
    right_on: str | None = None,
    strict_keys: bool = False,
) -> DataFrame:
    """Left outer join that keeps every column of both sides.

    Column names present on both sides (other than a shared key) get the two
    suffixes. With a shared key name the right key is dropped; with
    different key names both keys are kept. Output columns: left columns,
    then right columns, each side in its own order.
    """
    right_key = right_on or on
    shared_key = right_key == on
    right_names = [c for c in right.columns if not (shared_key and c == on)]
    clashes = (set(left.columns) - {on}) & set(right_names)

    def renamed(name: str, suffix: str) -> str:
        return name + suffix if name in clashes else name

    lhs = left.select([F.col(c).alias(renamed(c, suffixes[0])) for c in left.columns])
    right_key_alias = "__join_key" if shared_key else right_key
    rhs = right.select(
        ([F.col(right_key).alias(right_key_alias)] if shared_key else [])
        + [F.col(c).alias(renamed(c, suffixes[1])) for c in right_names]
    )
    joined = lhs.join(rhs, key_match(lhs, rhs, on, right_key_alias, strict_keys), "left")
    return joined.select([lhs[c] for c in lhs.columns] + [rhs[renamed(c, suffixes[1])] for c in right_names])


def select_present(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Those of ``wanted`` columns that exist in ``df``, in the order asked."""
    present = set(df.columns)
    return df.select([c for c in wanted if c in present])
