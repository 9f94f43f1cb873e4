"""Loading landed batches: validation, de-duplication and load-quality reports.

``ingest_batches`` is the incremental loader: each run takes the batches
not loaded yet, parses and validates their rows, quarantines rejects with a
reason, drops repeats and re-sent copies, and commits the curated rows,
the quarantine and the list of loaded batches as one epoch (see
:mod:`clientele.sources.commit_log`).  A rerun skips loaded batches; a run
that stops before committing is redone from scratch by the next one.

The report queries read the landed tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.functions.text import is_bad_income
from clientele.operators.current import first_per_key
from clientele.operators.joins import join_dimension, join_keys
from clientele.plans.batches import LOADED_SCHEMA, count_status, pending_batches
from clientele.plans.customers import (
    CLEAN_INCOME_SQL,
    PARSE_DATE_SQL,
    SNAPSHOT_COLUMNS,
    clean_columns,
    records_with_batches,
)
from clientele.session import cut_lineage, table_path
from clientele.sources.commit_log import COMPACTED, EpochLog, compaction_due
from clientele.sources.tables import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    RECORD_VALUE_COLUMNS,
    read_batches,
    read_records,
)

LATE_LAG_DAYS = 7.0

# Curated rows keep their landed text and delivery time next to the cleaned
# values, so later loads can compare landed records exactly.
_RAW_TEXT = {"income": "raw_income", "education": "raw_education",
             "marital_status": "raw_marital_status", "country": "raw_country"}
_SNAPSHOT_TYPES = {"income": T.DoubleType(), "enrollment_date": T.DateType()}
CURATED_SCHEMA = T.StructType([
    *[T.StructField(c, _SNAPSHOT_TYPES.get(c) or RECORD_SCHEMA[c].dataType) for c in SNAPSHOT_COLUMNS],
    *[T.StructField(raw, T.StringType()) for raw in _RAW_TEXT.values()],
    T.StructField("dt_customer", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("reason", T.StringType()),
                                  T.StructField("load_no", T.LongType())])
SUPERSEDED_SCHEMA = T.StructType([*[f for f in RECORD_SCHEMA.fields
                                    if f.name in RECORD_VALUE_COLUMNS],
                                  T.StructField("batch_id", T.LongType())])


def rejection_reasons(df: DataFrame) -> F.Column:
    """Array of reasons a landed row (joined to its batch) is rejected."""
    parsed_date = clean_columns(df.select("dt_customer", "date_format"))["enrollment_date"]
    return F.filter(F.array(
        F.when(is_bad_income("income"), F.lit("bad_income")),
        F.when(parsed_date.isNull(), F.lit("bad_date"))), lambda r: r.isNotNull())


def _raw_key_columns(curated: DataFrame) -> DataFrame:
    """The landed values of curated rows, under their landed names."""
    return curated.select(*[F.col(_RAW_TEXT.get(c, c)).alias(c) for c in RECORD_VALUE_COLUMNS],
                          "batch_id", "delivered_at")


def _live(log: EpochLog) -> DataFrame:
    """Committed curated rows that no later load superseded."""
    rows = log.read_since_compaction("records", CURATED_SCHEMA)
    return _without(rows, log.read_since_compaction("superseded", SUPERSEDED_SCHEMA))


def _without(rows: DataFrame, superseded: DataFrame) -> DataFrame:
    keyed = rows.select("*", *[F.col(_RAW_TEXT.get(c, c)).alias(f"_k_{c}")
                               for c in RECORD_VALUE_COLUMNS])
    gone = superseded.select(
        *[F.col(c).alias(f"_k_{c}") for c in RECORD_VALUE_COLUMNS], "batch_id")
    keys = [f"_k_{c}" for c in RECORD_VALUE_COLUMNS] + ["batch_id"]
    return join_keys(keyed, gone, keys, "left_anti").select(*CURATED_SCHEMA.fieldNames())


def read_curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated records of all committed loads, superseded copies removed."""
    return _live(EpochLog(spark, root)).select(*SNAPSHOT_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows with their reason.

    A batch that was loaded again once it had grown counts with its last load.
    """
    rejected = EpochLog(spark, root).read("quarantine", QUARANTINE_SCHEMA)
    last = rejected.groupBy("batch_id").agg(F.max("load_no").alias("load_no"))
    return rejected.join(last, ["batch_id", "load_no"], "left_semi").select(*RECORD_COLUMNS, "reason")


def ingest_batches(spark: SparkSession, records: DataFrame, batches: DataFrame,
                   root: str) -> DataFrame:
    """Load every batch not loaded yet into the curated table at ``root``.

    Returns the curated table after the load.  Rows equal in every column
    but ``batch_id`` are one record, kept from the earliest-delivered batch
    (then the smaller batch id), also across loads: a copy delivered
    earlier than the one already loaded supersedes it.  Rows whose income
    text is not a number, or whose date does not parse in the batch's
    format, go to the quarantine with their reason instead.  Each batch is
    recorded with whether its row count is the one its sender declared.
    """
    log = EpochLog(spark, root)
    pending = cut_lineage(pending_batches(records, batches, log.read("batches", LOADED_SCHEMA)))
    if pending.limit(1).count() == 0:
        return read_curated(spark, root)
    epoch = log.next_epoch()

    landed = join_dimension(records, pending.drop("rows", "status"), "batch_id", "inner")
    checked = landed.withColumn("_reasons", rejection_reasons(landed))
    quarantine = (checked.where(F.size("_reasons") > 0)
                  .select(*RECORD_COLUMNS, F.explode("_reasons").alias("reason"), F.lit(epoch).cast("long").alias("load_no")))
    accepted = checked.where(F.size("_reasons") == 0)
    first = first_per_key(accepted, RECORD_VALUE_COLUMNS, ["delivered_at", "batch_id"],
                          columns=[*RECORD_VALUE_COLUMNS, "delivered_at", "batch_id", "date_format"])

    live = _live(log)
    existing = _raw_key_columns(live)
    prior = existing.select(*RECORD_VALUE_COLUMNS, F.col("batch_id").alias("_old_batch"),
                            F.col("delivered_at").alias("_old_delivered"))
    compared = join_keys(first, prior, RECORD_VALUE_COLUMNS, "left")
    earlier = F.struct("delivered_at", "batch_id") < F.struct("_old_delivered", "_old_batch")
    wins = F.col("_old_batch").isNull() | earlier
    new_rows = compared.where(wins)
    superseded = compared.where(F.col("_old_batch").isNotNull() & earlier).select(
        *RECORD_VALUE_COLUMNS, F.col("_old_batch").alias("batch_id"))

    cleaned = clean_columns(new_rows)
    curated = new_rows.select(
        *[cleaned[c].alias(c) if c in cleaned else F.col(c) for c in SNAPSHOT_COLUMNS],
        *[F.col(c).alias(raw) for c, raw in _RAW_TEXT.items()], "dt_customer", "delivered_at")
    curated = curated.select(*CURATED_SCHEMA.fieldNames())
    parts = {"records": curated, "quarantine": quarantine, "superseded": superseded,
             "batches": pending.select(*LOADED_SCHEMA.fieldNames())}
    if compaction_due(epoch):
        parts[f"records{COMPACTED}"] = _without(live, superseded).unionByName(curated)
        parts[f"superseded{COMPACTED}"] = spark.createDataFrame([], SUPERSEDED_SCHEMA)
    log.write(epoch, parts)
    return read_curated(spark, root)


def ingest_customer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed batches into the curated record table, then return it."""
    root = table_path(spark, "curated_records", data_dir)
    curated = ingest_batches(spark, read_records(spark, data_dir), read_batches(spark, data_dir), root)
    return curated.select(*SNAPSHOT_COLUMNS)


def _parsed_records_sql() -> str:
    return f"""
landed AS (
  SELECT r.*, b.delivered_at, b.date_format,
         {CLEAN_INCOME_SQL.format(c='r.income')} AS income_value,
         {PARSE_DATE_SQL.format(c='r.dt_customer', f='b.date_format')} AS enrollment_date
  FROM customer_records r LEFT JOIN record_batches b ON r.batch_id = b.batch_id)"""


INGEST_CUSTOMER_BATCHES_SQL = f"""
WITH {_parsed_records_sql()},
ok AS (SELECT * FROM landed WHERE enrollment_date IS NOT NULL
       AND NOT (income IS NOT NULL AND income_value IS NULL)),
firsts AS (
  SELECT * FROM ok QUALIFY row_number() OVER (
    PARTITION BY {", ".join(RECORD_VALUE_COLUMNS)} ORDER BY delivered_at, batch_id) = 1)
SELECT id, year_birth, regexp_replace(education, '^\\s+|\\s+$', '', 'g') AS education,
       regexp_replace(marital_status, '^\\s+|\\s+$', '', 'g') AS marital_status,
       income_value AS income, enrollment_date, recency,
       mnt_wines, mnt_fruits, mnt_meat, mnt_fish, mnt_sweets, mnt_gold,
       num_deals, num_web, num_catalog, num_store, num_web_visits,
       accepted_cmp3, accepted_cmp4, accepted_cmp5, accepted_cmp1, accepted_cmp2, response, complain,
       upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country, batch_id, extracted_at
FROM firsts
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per batch and reason over all landed rows (repeats included)."""
    landed = records_with_batches(read_records(spark, data_dir), read_batches(spark, data_dir))
    reasons = landed.select("batch_id", F.explode(rejection_reasons(landed)).alias("reason"))
    return reasons.groupBy("batch_id", "reason").agg(F.count("*").alias("rows"))


QUARANTINE_SUMMARY_SQL = f"""
WITH {_parsed_records_sql()}
SELECT batch_id, reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT batch_id, 'bad_income' AS reason FROM landed WHERE income IS NOT NULL AND income_value IS NULL
  UNION ALL SELECT batch_id, 'bad_date' FROM landed WHERE enrollment_date IS NULL)
GROUP BY batch_id, reason
"""


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received and distinct rows of each batch against the sender's declared count.

    Distinct rows are counted in two steps (distinct rows first, then per
    batch), so a very large batch is spread over many tasks.
    """
    records = read_records(spark, data_dir)
    batches = read_batches(spark, data_dir)
    received = records.groupBy("batch_id").agg(F.count("*").alias("received_rows"))
    distinct = (records.select(*RECORD_COLUMNS).distinct().groupBy("batch_id")
                .agg(F.count("*").alias("distinct_rows")))
    out = (batches.select("batch_id", "source_system", "delivered_at", "declared_rows")
           .join(received, "batch_id", "left").join(distinct, "batch_id", "left"))
    out = out.withColumns({"received_rows": F.coalesce("received_rows", F.lit(0)).cast("long"),
                           "distinct_rows": F.coalesce("distinct_rows", F.lit(0)).cast("long")})
    diff = F.col("received_rows") - F.col("declared_rows")
    return out.select("batch_id", "source_system", "delivered_at", "declared_rows",
                      "received_rows", "distinct_rows", diff.alias("difference"),
                      count_status(F.col("received_rows"), F.col("declared_rows")).alias("status"))


BATCH_RECONCILIATION_SQL = f"""
WITH received AS (SELECT batch_id, count(*) AS n FROM customer_records GROUP BY batch_id),
dist AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM customer_records) GROUP BY batch_id)
SELECT b.batch_id, b.source_system, b.delivered_at, b.declared_rows,
       CAST(coalesce(r.n, 0) AS BIGINT) AS received_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(r.n, 0) - b.declared_rows AS BIGINT) AS difference,
       CASE WHEN coalesce(r.n, 0) = b.declared_rows THEN 'ok' ELSE 'mismatch' END AS status
FROM record_batches b LEFT JOIN received r ON b.batch_id = r.batch_id
LEFT JOIN dist d ON b.batch_id = d.batch_id
"""


def late_row_report(spark: SparkSession, data_dir: str, lag_days: float = LATE_LAG_DAYS) -> DataFrame:
    """Per batch: rows, rows delivered more than ``lag_days`` after extraction, max lag."""
    landed = records_with_batches(read_records(spark, data_dir).select("batch_id", "extracted_at"),
                                  read_batches(spark, data_dir))
    lag = F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.col("delivered_at")) / 86_400e6
    out = landed.where(F.col("delivered_at").isNotNull()).withColumn("_lag", lag) \
        .groupBy("batch_id", "source_system").agg(
            F.count("*").alias("rows"), F.count_if(F.col("_lag") > lag_days).cast("long").alias("late_rows"),
            F.max("_lag").alias("max_lag_days"))
    return out


LATE_ROW_REPORT_SQL = """
SELECT r.batch_id, b.source_system, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(b.delivered_at) - epoch_us(r.extracted_at) > 7 * 86400e6)
            AS BIGINT) AS late_rows,
       max((epoch_us(b.delivered_at) - epoch_us(r.extracted_at)) / 86400e6) AS max_lag_days
FROM customer_records r JOIN record_batches b ON r.batch_id = b.batch_id
GROUP BY r.batch_id, b.source_system
"""


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions that arrived with different values at the same extraction time."""
    records = read_records(spark, data_dir)
    batches = read_batches(spark, data_dir).select("batch_id", "delivered_at")
    distinct = records.select(*RECORD_COLUMNS).distinct()
    joined = join_dimension(distinct, batches, "batch_id", "left")
    values = F.struct(*[F.col(c) for c in RECORD_VALUE_COLUMNS if c not in ("id", "extracted_at")])
    out = joined.groupBy("id", "extracted_at").agg(
        F.count_distinct(values).alias("variants"),
        F.count_distinct("batch_id").alias("batches"),
        F.max(F.struct("delivered_at", "batch_id")).alias("_win"))
    return out.where(F.col("variants") >= 2).select(
        "id", "extracted_at", "variants", "batches", F.col("_win.batch_id").alias("winning_batch_id"))


CONFLICTING_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_records),
j AS (SELECT d.*, b.delivered_at FROM d LEFT JOIN record_batches b ON d.batch_id = b.batch_id),
g AS (SELECT id, extracted_at,
             count(DISTINCT ({", ".join(c for c in RECORD_VALUE_COLUMNS if c not in ("id", "extracted_at"))}))
               AS variants,
             count(DISTINCT batch_id) AS batches,
             arg_max(batch_id, (delivered_at, batch_id)) AS winning_batch_id
      FROM j GROUP BY id, extracted_at)
SELECT id, extracted_at, CAST(variants AS BIGINT) AS variants, CAST(batches AS BIGINT) AS batches,
       winning_batch_id
FROM g WHERE variants >= 2
"""


def find_resent_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Batches that repeat every distinct row of an earlier-delivered batch.

    Candidate pairs come from one row per batch (its smallest by hash): if
    batch A is contained in B, B must contain that row, so only batches
    holding it are checked.  Each candidate is then verified exactly by
    counting A's rows found in B.  No pair of batches without a shared
    row is ever formed.
    """
    manifest = batches.select("batch_id", "delivered_at")
    rows = records.select(*RECORD_COLUMNS).distinct().withColumn(
        "_h", F.xxhash64(*[F.col(c) for c in RECORD_VALUE_COLUMNS]))
    sizes = rows.groupBy("batch_id").agg(F.count("*").alias("_size"))
    probe = rows.groupBy("batch_id").agg(
        F.min(F.struct("_h", *[F.col(c) for c in RECORD_VALUE_COLUMNS])).alias("_m"))
    probe = probe.select(F.col("batch_id").alias("_a"),
                         *[F.col(f"_m.{c}").alias(c) for c in RECORD_VALUE_COLUMNS])
    holders = rows.select(*RECORD_VALUE_COLUMNS, F.col("batch_id").alias("_b"))
    cand = join_keys(probe, holders, RECORD_VALUE_COLUMNS).where(F.col("_a") != F.col("_b"))
    cand = cand.select("_a", "_b")
    timed = (cand.join(manifest.select(F.col("batch_id").alias("_a"),
                                       F.col("delivered_at").alias("_ta")), "_a")
             .join(manifest.select(F.col("batch_id").alias("_b"),
                                   F.col("delivered_at").alias("_tb")), "_b")
             .where(F.col("_ta") < F.col("_tb")))
    a_rows = rows.select(*RECORD_VALUE_COLUMNS, F.col("batch_id").alias("_a"))
    checks = a_rows.join(timed, "_a")
    b_rows = rows.select(*RECORD_VALUE_COLUMNS, F.col("batch_id").alias("_b")).withColumn(
        "_hit", F.lit(1))
    hits = join_keys(checks, b_rows, [*RECORD_VALUE_COLUMNS, "_b"], "left")
    verified = hits.groupBy("_a", "_b", "_ta").agg(F.count("*").alias("_n"), F.count("_hit").alias("_found"))
    verified = verified.where(F.col("_n") == F.col("_found"))
    best = verified.groupBy("_b").agg(F.min(F.struct("_ta", "_a", "_n")).alias("_o"))
    out = best.join(sizes.withColumnRenamed("batch_id", "_b"), "_b")
    return out.select(F.col("_b").alias("batch_id"), F.col("_o._a").alias("original_batch_id"),
                      F.col("_o._n").cast("long").alias("copied_rows"),
                      (F.col("_size") - F.col("_o._n")).cast("long").alias("own_rows"))


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches re-sending all rows of an earlier batch, with the original's id."""
    return find_resent_batches(read_records(spark, data_dir), read_batches(spark, data_dir))


RESENT_BATCHES_SQL = f"""
WITH d AS (SELECT DISTINCT {", ".join(RECORD_VALUE_COLUMNS)}, batch_id FROM customer_records),
sizes AS (SELECT batch_id, count(*) AS n FROM d GROUP BY batch_id),
shared AS (
  SELECT a.batch_id AS a, b.batch_id AS b, count(*) AS n
  FROM d a JOIN d b ON {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in RECORD_VALUE_COLUMNS)}
  WHERE a.batch_id <> b.batch_id GROUP BY 1, 2),
pairs AS (
  SELECT s.a, s.b, sa.n AS copied, sb.n - sa.n AS own, ba.delivered_at AS ta
  FROM shared s JOIN sizes sa ON sa.batch_id = s.a JOIN sizes sb ON sb.batch_id = s.b
  JOIN record_batches ba ON ba.batch_id = s.a JOIN record_batches bb ON bb.batch_id = s.b
  WHERE s.n = sa.n AND ba.delivered_at < bb.delivered_at)
SELECT b AS batch_id, a AS original_batch_id, CAST(copied AS BIGINT) AS copied_rows,
       CAST(own AS BIGINT) AS own_rows
FROM pairs QUALIFY row_number() OVER (PARTITION BY b ORDER BY ta, a) = 1
"""
