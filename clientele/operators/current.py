"""Pick one row per key by an ordering, robust to hot keys.

The winner of each key is found with ``max`` over a struct whose leading
fields are the ordering columns.  ``max`` is combined map-side before the
shuffle, so a key holding a large share of all rows (a house account, a
re-sent batch) shrinks to one row per input partition before it moves;
a window over the key would instead ship every row of it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Nulls in ordering columns rank lowest.  Rows tied on every ordering
    column are resolved by the remaining values, so the result does not
    depend on partitioning or row order.  ``columns`` limits the carried
    columns (default: all) so the shuffle moves only what is needed.
    """
    key, order = list(key), list(order)
    carried = [c for c in (columns or df.columns) if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + carried])
    winners = df.groupBy(*key).agg(F.max(packed).alias(_WINNER))
    out = winners.select(*key, *[F.col(f"{_WINNER}.{c}").alias(c) for c in order + carried])
    return out.select(*(columns or df.columns))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple."""
    key, order = list(key), list(order)
    carried = [c for c in (columns or df.columns) if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + carried])
    winners = df.groupBy(*key).agg(F.min(packed).alias(_WINNER))
    out = winners.select(*key, *[F.col(f"{_WINNER}.{c}").alias(c) for c in order + carried])
    return out.select(*(columns or df.columns))
