"""Joins whose physical strategy is chosen from a checked size.

A side is broadcast only after its row count is proven below a bound;
otherwise the join is left to the planner (sort-merge with adaptive
skew handling).  One-row aggregates are always safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.session import cut_lineage

# Rows of a narrow dimension (a manifest, a reference table) that fit
# comfortably in every executor's memory.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows of per-group parameters (quartiles, bin edges) that are broadcast.
MAX_PARAMETER_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a dimension into a fact table, broadcasting it when proven small.

    Beyond ``max_rows`` the dimension is shuffled like any other table, so
    a manifest that grows with the data never overruns executor memory.
    """
    if is_small(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the single row of a global aggregate to every row of ``df``.

    The row becomes a scalar subquery: Spark evaluates it once and inlines
    the value, so no join is planned.
    """
    packed = scalars.select(F.struct(*scalars.columns).alias("_scalars")).scalar()
    return df.withColumn("_scalars", packed).select(*df.columns, "_scalars.*")


def attach_rows(df: DataFrame, small: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with each row of a small table of bounded size.

    For parameter tables whose size is fixed by the request (a handful of
    target probabilities, a 200-point grid): the rows travel as one scalar
    array, evaluated once, and are exploded next to each row.
    """
    packed = small.agg(F.collect_list(F.struct(*small.columns)).alias("_rows")).scalar()
    return df.withColumn("_row", F.explode(packed)).select(*df.columns, "_row.*")


def join_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (grouping semantics).

    Group-level results keyed by columns that may be null (a missing
    second grouping key) join back to their rows with this.
    """
    keys = list(keys)
    if not keys:
        return attach_rows(left, right)
    renamed = right.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_key_{k}" for k in keys])


def join_parameters(rows: DataFrame, params: DataFrame, keys) -> DataFrame:
    """Attach each group's parameters to its rows, which stay where they are.

    The parameters are worked out first.  Up to ``MAX_PARAMETER_ROWS`` of them are
    broadcast, so a group with most of the rows is never sent to one task; more
    of them are joined by a shuffle.
    """
    params = cut_lineage(params)
    return join_keys(rows, F.broadcast(params) if is_small(params, MAX_PARAMETER_ROWS) else params, keys)
