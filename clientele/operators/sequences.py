"""Neighbours in an ordered sequence per key, robust to hot keys.

``lead``/``lag`` over ``Window.partitionBy(key)`` sends every row of a key
to one task; a key holding a large share of the rows then stalls the job.
Here the sequence is cut into time buckets: neighbours are found within
(key, bucket) windows, and the neighbour across a bucket boundary comes
from a second, much smaller window over one summary row per (key,
bucket).  Both windows stay bounded even for the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.joins import join_keys


def hour_bucket(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def next_value(df: DataFrame, key: Sequence[str], order: str, name: str,
               bucket: Column | None = None) -> DataFrame:
    """Add ``name``: the next larger ``order`` value within the key (null for the last).

    ``order`` values must be distinct within a key.
    """
    key = list(key)
    bucket = bucket if bucket is not None else hour_bucket(order)
    tagged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(order)
    tagged = tagged.withColumn("_next_inner", F.lead(order).over(inner))
    firsts = tagged.groupBy(*key, "_bucket").agg(F.min(order).alias("_first"))
    across = Window.partitionBy(*key).orderBy("_bucket")
    firsts = firsts.select(*key, "_bucket", F.lead("_first").over(across).alias("_next_bucket"))
    out = join_keys(tagged, firsts, [*key, "_bucket"])
    return out.withColumn(name, F.coalesce("_next_inner", "_next_bucket")).drop(
        "_bucket", "_next_inner", "_next_bucket")


def previous_values(df: DataFrame, key: Sequence[str], order: str, cols: Sequence[str],
                    prefix: str = "prev_", bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<col>`` from the row with the next smaller ``order`` within the key.

    ``order`` values must be distinct within a key; the first row of a key
    gets nulls.
    """
    key, cols = list(key), list(cols)
    bucket = bucket if bucket is not None else hour_bucket(order)
    tagged = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(order)
    tagged = tagged.withColumns({f"_in_{c}": F.lag(c).over(inner) for c in [order, *cols]})
    lasts = tagged.groupBy(*key, "_bucket").agg(
        F.max(F.struct(F.col(order), *[F.col(c) for c in cols])).alias("_last"))
    across = Window.partitionBy(*key).orderBy("_bucket")
    lasts = lasts.select(*key, "_bucket", F.lag("_last").over(across).alias("_prev_bucket"))
    out = join_keys(tagged, lasts, [*key, "_bucket"])
    has_inner = F.col(f"_in_{order}").isNotNull()
    out = out.withColumns({
        f"{prefix}{c}": F.when(has_inner, F.col(f"_in_{c}")).otherwise(F.col(f"_prev_bucket.{c}"))
        for c in [order, *cols]})
    return out.drop("_bucket", "_prev_bucket", *[f"_in_{c}" for c in [order, *cols]])
