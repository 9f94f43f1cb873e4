"""Feed of changes to current customers, for systems that follow without reloading the table.

Batches are merged one at a time, by delivery time, then batch id.  The feed has a row
for each id whose cleaned values a batch changed.  Every run publishes the batches that
are not in the feed yet and reads only their records: the log keeps the raw current row
of each id next to the feed.  Both are committed together, so a stopped run is redone
whole and no batch is published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.operators.current import latest_per_key
from clientele.operators.joins import join_dimension
from clientele.plans.customers import (
    CLEAN_INCOME_SQL,
    CURRENT_ORDER,
    PARSE_DATE_SQL,
    SNAPSHOT_COLUMNS,
    STRIP_SQL,
    clean_records,
)
from clientele.session import cut_lineage, table_path
from clientele.sources.commit_log import COMPACTED, EpochLog, compaction_due
from clientele.sources.tables import BATCH_SCHEMA, RECORD_SCHEMA, read_batches, read_records

# What counts as a change; batch and extraction time only say where values came from.
VALUE_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("id", "batch_id", "extracted_at")]
_CLEANED_TYPES = {"income": T.DoubleType(), "enrollment_date": T.DateType()}
FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("change", T.StringType()),
    *[T.StructField(c, _CLEANED_TYPES.get(c) or RECORD_SCHEMA[c].dataType) for c in VALUE_COLUMNS]])
STATE_SCHEMA = T.StructType([*RECORD_SCHEMA, BATCH_SCHEMA["delivered_at"], BATCH_SCHEMA["date_format"]])
PUBLISHED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


def changes_by_batch(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Feed rows of merging ``arrived`` (one raw row per id and batch) into ``before`` (one per id)."""
    rows = before.withColumn("arrived", F.lit(False)).unionByName(arrived.withColumn("arrived", F.lit(True)))
    order = ["arrived", "merged_at", "merged_batch"]
    merges = Window.partitionBy("id").orderBy(*order)
    current = F.max(F.struct(*CURRENT_ORDER, "date_format")).over(merges.rowsBetween(Window.unboundedPreceding, 0))
    after = (rows.withColumns({"merged_at": F.col("delivered_at"), "merged_batch": F.col("batch_id")})
             .select("id", *order, current.alias("current")).select("id", *order, "current.*"))
    values = F.struct(*VALUE_COLUMNS)
    compared = clean_records(after, ["id", *order, *VALUE_COLUMNS]).withColumn("previous", F.lag(values).over(merges))
    change = F.when(F.col("previous").isNull(), "insert").otherwise("update")
    return (compared.where(F.col("arrived") & ~values.eqNullSafe(F.col("previous")))
            .select(F.col("merged_batch").alias("batch_id"), "id", change.alias("change"), *VALUE_COLUMNS))


def publish_changes(spark: SparkSession, records: DataFrame, batches: DataFrame, root: str) -> DataFrame:
    """Add the batches that the feed at ``root`` lacks and return the whole feed.

    A batch without records waits for a later run.  One that is published stays as it
    is, so a batch must have landed completely.
    """
    log = EpochLog(spark, root)
    pending = cut_lineage(batches.select("batch_id", "delivered_at", "date_format")
                          .join(records.select("batch_id").distinct(), "batch_id", "left_semi")
                          .join(log.read("batches", PUBLISHED_SCHEMA), "batch_id", "left_anti"))
    if not pending.isEmpty():
        epoch, columns = log.next_epoch(), STATE_SCHEMA.fieldNames()
        arrived = cut_lineage(latest_per_key(join_dimension(records, pending, "batch_id", "inner"), ["id", "batch_id"],
                                             [c for c in CURRENT_ORDER if c != "batch_id"], columns))
        states = log.read_since_compaction("states", STATE_SCHEMA)
        touched = states.join(arrived.select("id").distinct(), "id", "left_semi")
        parts = {"feed": changes_by_batch(latest_per_key(touched, ["id"], CURRENT_ORDER, columns), arrived),
                 "states": latest_per_key(arrived, ["id"], CURRENT_ORDER, columns),
                 "batches": pending.select("batch_id")}
        if compaction_due(epoch):
            parts[f"states{COMPACTED}"] = latest_per_key(states.unionByName(arrived), ["id"], CURRENT_ORDER, columns)
        log.write(epoch, parts)
    return log.read("feed", FEED_SCHEMA)


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivered batch changed about current customers; see :func:`publish_changes`."""
    return publish_changes(spark, read_records(spark, data_dir), read_batches(spark, data_dir),
                           table_path(spark, "customer_change_feed", data_dir))


_CLEANED_SQL = {
    "education": STRIP_SQL.format(c="education"), "marital_status": STRIP_SQL.format(c="marital_status"),
    "income": CLEAN_INCOME_SQL.format(c="income"), "country": f"upper({STRIP_SQL.format(c='country')})",
    "enrollment_date": PARSE_DATE_SQL.format(c="dt_customer", f="date_format")}
_BEST_FIRST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in CURRENT_ORDER)
CUSTOMER_CHANGE_FEED_SQL = f"""
WITH arrived AS (
  SELECT r.*, b.delivered_at, b.date_format FROM customer_records r JOIN record_batches b USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY id, batch_id ORDER BY {_BEST_FIRST_SQL}) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_BEST_FIRST_SQL}) AS standing FROM arrived),
merges AS (
  SELECT id, batch_id AS merged_batch, delivered_at AS merged_at,
         min(standing) OVER (PARTITION BY id ORDER BY delivered_at, batch_id) AS standing
  FROM ranked),
states AS (
  SELECT merged_batch, merged_at, id, {", ".join(f"{_CLEANED_SQL.get(c, c)} AS {c}" for c in VALUE_COLUMNS)}
  FROM merges JOIN ranked USING (id, standing)),
compared AS (
  SELECT *, row({", ".join(VALUE_COLUMNS)}) AS now, lag(now) OVER merge AS before, row_number() OVER merge AS place
  FROM states WINDOW merge AS (PARTITION BY id ORDER BY merged_at, merged_batch))
SELECT merged_batch AS batch_id, id, CASE place WHEN 1 THEN 'insert' ELSE 'update' END AS change,
       {", ".join(VALUE_COLUMNS)}
FROM compared WHERE place = 1 OR now IS DISTINCT FROM before
"""
