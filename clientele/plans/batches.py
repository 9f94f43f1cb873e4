"""Which delivered batches a loader still has to take, and whether they are complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a loader records of each batch it has taken.  Status is ``ok`` if the batch
# held as many rows as its sender declared, else ``mismatch``.
LOADED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                              T.StructField("rows", T.LongType()),
                              T.StructField("status", T.StringType())])


def count_status(received: Column, declared: Column) -> Column:
    return F.when(received == declared, F.lit("ok")).otherwise(F.lit("mismatch"))


def pending_batches(records: DataFrame, batches: DataFrame, loaded: DataFrame) -> DataFrame:
    """Manifest entries of batches with more landed rows than were loaded, with ``rows`` and ``status``.

    A batch listed before its file has landed waits for a later run.  One whose
    file lands in parts is taken again, as a whole, whenever it has grown.
    """
    landed = records.groupBy("batch_id").agg(F.count("*").alias("rows"))
    before = loaded.groupBy("batch_id").agg(F.max("rows").alias("_before"))
    manifest = batches.select("batch_id", "delivered_at", "date_format", "declared_rows")
    return (manifest.join(landed, "batch_id").join(before, "batch_id", "left")
            .where(F.col("rows") > F.coalesce("_before", F.lit(0)))
            .select("batch_id", "delivered_at", "date_format", "rows",
                    count_status(F.col("rows"), F.col("declared_rows")).alias("status")))
