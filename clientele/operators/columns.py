"""Column selection, renaming and row predicates.

Column families are named lists over one wide table, so no family is
split off and joined back (Catalyst does not remove such self-joins).
Predicates are null-safe: excluding a value keeps rows where the column
is missing, which a plain ``!=`` would silently drop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.operators.joins import attach_scalars


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None,
                   strip: bool = True) -> DataFrame:
    """Strip padding from every column name, then apply ``mapping``."""
    out = df.toDF(*[c.strip() for c in df.columns]) if strip else df
    mapping = {k.strip() if strip else k: v for k, v in (mapping or {}).items()}
    return out.withColumnsRenamed({k: v for k, v in mapping.items() if k in out.columns})


def column_range(df: DataFrame, first: str | None = None, last: str | None = None,
                 key: str | None = None) -> list[str]:
    """Columns from ``first`` to ``last`` inclusive in schema order (open ends allowed)."""
    cols = [c for c in df.columns if c != key]
    start = cols.index(first) if first else 0
    stop = cols.index(last) + 1 if last else len(cols)
    return cols[start:stop]


def select_by_type(df: DataFrame, include: Sequence[type] | None = None,
                   exclude: Sequence[type] | None = None, key: str | None = None) -> list[str]:
    """Columns whose Spark type is (not) one of the given ``DataType`` classes."""
    out = []
    for field in df.schema.fields:
        if field.name == key:
            continue
        kind = type(field.dataType)
        if include is not None and kind not in include:
            continue
        if exclude is not None and kind in exclude:
            continue
        out.append(field.name)
    return out


TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def text_columns(df: DataFrame, key: str | None = None) -> list[str]:
    return select_by_type(df, include=TEXT_TYPES, key=key)


def numeric_columns(df: DataFrame, key: str | None = None) -> list[str]:
    return select_by_type(df, exclude=TEXT_TYPES, key=key)


def nullify_where(df: DataFrame, condition: Column, cols: Sequence[str]) -> DataFrame:
    """Blank ``cols`` where ``condition`` holds, keeping the row.

    All columns are rewritten in one projection, so the condition sees the
    original values even when it reads one of the blanked columns.
    """
    keep = F.coalesce(~condition, F.lit(True))
    return df.withColumns({c: F.when(keep, F.col(c)) for c in cols})


def exclude_values(df: DataFrame, rules: Mapping[str, Sequence]) -> DataFrame:
    """Drop rows whose column equals one of the listed values; nulls are kept."""
    out = df
    for column, values in rules.items():
        values = list(values)
        out = out.where(F.col(column).isNull() | ~F.col(column).isin(values))
    return out


def segment(df: DataFrame, condition: Column, name: str, labels=("in", "out")) -> DataFrame:
    """Label rows matching ``condition`` and the complement (nulls fall outside)."""
    inside = F.coalesce(condition, F.lit(False))
    return df.withColumn(name, F.when(inside, F.lit(labels[0])).otherwise(F.lit(labels[1])))


def mean_split(df: DataFrame, column: str, name: str,
               labels=("above", "below")) -> DataFrame:
    """Label rows at or above the column's global mean, or below it.

    The mean is a one-row aggregate attached by broadcast, so the split
    costs one extra scan and no shuffle of the rows.
    """
    mean = df.agg(F.avg(F.col(column)).alias("_mean"))
    out = attach_scalars(df, mean)
    at_or_above = F.coalesce(F.col(column) >= F.col("_mean"), F.lit(False))
    return (out.withColumn(name, F.when(at_or_above, F.lit(labels[0])).otherwise(F.lit(labels[1])))
            .drop("_mean"))
