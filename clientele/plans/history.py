"""Customer state over time: the merged current table, withdrawals and version history.

``merge_snapshot`` keeps a current-customers table keyed by id up to date
from landed batches.  Each run merges the batches not merged yet: it picks
each id's winning row among the new rows (latest extraction, then later
delivery, then larger batch id), keeps only winners that beat the stored
row, and commits them with the merged batch ids as one epoch.  The table
is the latest row per id over all committed epochs, so merging batches in
any order, or a batch twice, gives the same table, and a stopped run is
redone by the next one.

``withdraw`` takes a faulty batch out again.  It commits the rows that are next in
line and the withdrawal itself, which readers and later merges respect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.functions.rows import row_total
from clientele.functions.text import clean_code
from clientele.operators.current import latest_per_key
from clientele.operators.joins import attach_scalars, join_dimension
from clientele.operators.sequences import next_value, previous_values
from clientele.plans.batches import LOADED_SCHEMA, pending_batches
from clientele.plans.customers import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDER,
    SNAPSHOT_COLUMNS,
    STRIP_SQL,
    TIE_COLUMNS,
    VERSION_ORDER,
    clean_records,
    records_with_batches,
)
from clientele.session import cut_lineage, run_path, table_path
from clientele.sources.commit_log import COMPACTED, EpochLog, compaction_due
from clientele.sources.tables import (
    CAMPAIGN_FLAGS_BY_NUMBER,
    PRODUCT_COLUMNS,
    RECORD_SCHEMA,
    read_batches,
    read_records,
)

_SNAPSHOT_TYPES = {"income": T.DoubleType(), "enrollment_date": T.DateType()}
STORED_SCHEMA = T.StructType([
    *[T.StructField(c, _SNAPSHOT_TYPES.get(c) or RECORD_SCHEMA[c].dataType) for c in SNAPSHOT_COLUMNS],
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("merge_no", T.LongType()),
])
# A batch merged again after it has grown replaces rows of its own version.
STORED_ORDER = [*VERSION_ORDER, "merge_no"]
WITHDRAWN_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])
WITHDRAWAL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("change", T.StringType()),
    T.StructField("withdrawn_at", T.TimestampNTZType()), T.StructField("restored_batch_id", T.LongType()),
    T.StructField("restored_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])


def _stored(log: EpochLog) -> DataFrame:
    """Committed rows of the table that were not withdrawn; the latest of an id is its current one."""
    withdrawn = log.read("withdrawn", WITHDRAWN_SCHEMA)
    return join_dimension(log.read_since_compaction("changes", STORED_SCHEMA), withdrawn, "batch_id", "left_anti")


def _current(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["id"], STORED_ORDER, columns=STORED_SCHEMA.fieldNames())


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current row per id over all committed merges and withdrawals."""
    return _current(_stored(EpochLog(spark, root))).select(*SNAPSHOT_COLUMNS)


def _winners(records: DataFrame, manifest: DataFrame, merge_no: int) -> DataFrame:
    """Each id's winning row among the records of the listed batches, cleaned."""
    landed = join_dimension(records, manifest.select("batch_id", "delivered_at", "date_format"), "batch_id", "inner")
    cleaned = clean_records(latest_per_key(landed, ["id"], CURRENT_ORDER), [*SNAPSHOT_COLUMNS, "delivered_at"])
    return cleaned.withColumn("merge_no", F.lit(merge_no).cast("long"))


def merge_snapshot(spark: SparkSession, records: DataFrame, batches: DataFrame, root: str,
                   max_batches: int | None = None) -> DataFrame:
    """Merge unmerged batches (earliest delivered first) into the table at ``root``.

    ``max_batches`` limits how many batches one run merges; the rest wait
    for the next run.  Withdrawn batches stay out.  Each batch is recorded with
    whether its row count is the one its sender declared.  Returns the table
    after the merge.
    """
    log = EpochLog(spark, root)
    pending = pending_batches(records, batches, log.read("batches", LOADED_SCHEMA)).join(
        log.read("withdrawn", WITHDRAWN_SCHEMA), "batch_id", "left_anti")
    if max_batches is not None:
        pending = pending.orderBy("delivered_at", "batch_id").limit(max_batches)
    pending = cut_lineage(pending)
    if pending.isEmpty():
        return read_snapshot(spark, root)
    epoch = log.next_epoch()

    winners = _winners(records, pending, epoch)
    stored = _stored(log)
    touched = _current(stored.join(winners.select("id"), "id", "left_semi"))
    compared = winners.join(touched.select("id", F.struct(*VERSION_ORDER).alias("_old")), "id", "left")
    wins = F.col("_old").isNull() | (F.struct(*VERSION_ORDER) >= F.col("_old"))
    changes = compared.where(wins).select(*STORED_SCHEMA.fieldNames())
    parts = {"changes": changes, "batches": pending.select(*LOADED_SCHEMA.fieldNames())}
    if compaction_due(epoch):
        parts[f"changes{COMPACTED}"] = _current(stored.unionByName(changes))
    log.write(epoch, parts)
    return read_snapshot(spark, root)


def withdraw(spark: SparkSession, records: DataFrame, batches: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Take a merged batch out of the table at ``root`` and restore the rows next in line.

    Afterwards the table is what merging all other merged batches gives.  Returns one
    row per id whose current row came from the batch: id, change (``restored``, or
    ``removed`` if no other batch holds the id), withdrawn_at, restored_batch_id and
    restored_at.  The landed records of the affected ids are read again; the table keeps
    none but winners.  Withdrawing a batch again returns the same rows and changes nothing.
    """
    log = EpochLog(spark, root)
    withdrawn = log.read("withdrawn", WITHDRAWN_SCHEMA)
    if withdrawn.where(F.col("batch_id") == batch_id).isEmpty():
        epoch = log.next_epoch()
        lost = cut_lineage(_current(_stored(log)).where(F.col("batch_id") == batch_id)
                           .select("id", F.col("extracted_at").alias("withdrawn_at")))
        others = (batches.where(F.col("batch_id") != batch_id)
                  .join(log.read("batches", LOADED_SCHEMA), "batch_id", "left_semi")
                  .join(withdrawn, "batch_id", "left_anti"))
        restored = cut_lineage(_winners(records.join(lost, "id", "left_semi"), others, epoch))
        report = lost.join(restored.select("id", F.col("batch_id").alias("restored_batch_id"),
                                           F.col("extracted_at").alias("restored_at")), "id", "left")
        change = F.when(F.col("restored_batch_id").isNull(), "removed").otherwise("restored")
        log.write(epoch, {
            "changes": restored.select(*STORED_SCHEMA.fieldNames()),
            "withdrawn": spark.createDataFrame([(batch_id,)], WITHDRAWN_SCHEMA),
            "withdrawals": report.select("id", change.alias("change"), "withdrawn_at", "restored_batch_id",
                                         "restored_at", F.lit(batch_id).cast("long").alias("batch_id"))})
    report = log.read("withdrawals", WITHDRAWAL_SCHEMA)
    return report.where(F.col("batch_id") == batch_id).drop("batch_id")


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed batches into the current-customers table and return it."""
    root = table_path(spark, "customer_snapshot", data_dir)
    return merge_snapshot(spark, read_records(spark, data_dir), read_batches(spark, data_dir), root)


CUSTOMER_SNAPSHOT_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT * FROM current_customers
"""


def withdraw_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Undo a faulty delivery in a current-customers table of its own; see :func:`withdraw`.

    By default the batch delivered last (ties: the larger id) of those with records.
    The table is apart from the one of :func:`customer_snapshot`, which keeps all batches.
    """
    records, batches = read_records(spark, data_dir), read_batches(spark, data_dir)
    root = table_path(spark, "customer_snapshot_corrected", data_dir)
    merge_snapshot(spark, records, batches, root)
    if batch_id is None:
        landed = batches.join(records, "batch_id", "left_semi")
        last = landed.orderBy(F.desc("delivered_at"), F.desc("batch_id")).select("batch_id").first()
        batch_id = last["batch_id"] if last else -1
    return withdraw(spark, records, batches, root, batch_id)


WITHDRAW_BATCH_SQL = f"""
WITH last AS (
  SELECT batch_id FROM record_batches SEMI JOIN customer_records USING (batch_id)
  ORDER BY delivered_at DESC, batch_id DESC LIMIT 1),
landed AS (SELECT r.*, b.delivered_at FROM customer_records r LEFT JOIN record_batches b USING (batch_id)),
now AS (SELECT * FROM landed QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in CURRENT_ORDER)}) = 1),
without AS (SELECT * FROM landed WHERE batch_id <> (SELECT batch_id FROM last) QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in CURRENT_ORDER)}) = 1)
SELECT n.id, CASE WHEN w.id IS NULL THEN 'removed' ELSE 'restored' END AS change,
       n.extracted_at AS withdrawn_at, w.batch_id AS restored_batch_id, w.extracted_at AS restored_at
FROM now n LEFT JOIN without w ON n.id = w.id WHERE n.batch_id = (SELECT batch_id FROM last)
"""


def month_end_states(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Customers, spend and campaign uptake of each country at the end of every month.

    Months run from the first extraction to the last, also those without any.  A
    customer counts from its first month on, in the country and with the values of its latest
    record then.  So each record that is the last of a month adds to its country, and
    takes away what the customer's record before it had added; running sums give
    the states.  Customers without a country are left out for as long as they have none.
    """
    month = F.trunc(F.col("extracted_at").cast("date"), "month")
    joined = records_with_batches(records, batches).where("extracted_at is not null").withColumn("month", month)
    last = latest_per_key(joined, ["id", "month"], CURRENT_ORDER,
                          columns=["id", "month", *CURRENT_ORDER])
    state = last.select("id", "month", clean_code("country").alias("country"),
                        row_total(PRODUCT_COLUMNS).alias("spend"),
                        row_total(CAMPAIGN_FLAGS_BY_NUMBER).alias("accepts"))
    by_id = Window.partitionBy("id").orderBy("month")       # a row per month at most
    state = state.withColumns({"until": F.lead("month").over(by_id),
                               "first": F.row_number().over(by_id) == 1}).where("country is not null")
    one = F.lit(1).cast("long")
    event = lambda when, sign, new: F.struct(
        when.alias("month"), (sign * one).alias("customers"), new.cast("long").alias("new_customers"),
        (sign * F.col("spend")).cast("long").alias("total_spend"), (sign * F.col("accepts")).cast("long").alias("accepts"))
    events = state.select("country", F.explode(F.array(
        event(F.col("month"), 1, F.col("first")), event(F.col("until"), -1, F.lit(False)))).alias("event"))
    sums = ["customers", "new_customers", "total_spend", "accepts"]
    changes = cut_lineage(events.select("country", "event.*").where("month is not null")
                          .groupBy("country", "month").agg(*[F.sum(c).alias(c) for c in sums]))
    end = records.agg(F.trunc(F.max("extracted_at").cast("date"), "month").alias("end"))
    months = attach_scalars(changes.groupBy("country").agg(F.min("month").alias("start")), end).select(
        "country", F.explode(F.sequence("start", "end", F.expr("interval 1 month"))).alias("month"))
    upto = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = months.join(changes, ["country", "month"], "left").withColumns(
        {c: F.sum(c).over(upto) for c in sums if c != "new_customers"})
    return running.where("customers > 0").select(
        "month", "country", "customers", F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        "total_spend", (F.col("accepts") / F.col("customers")).alias("accepts_per_customer"))


def country_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's customers, spend and campaign uptake as they stood at every month's end."""
    return month_end_states(read_records(spark, data_dir), read_batches(spark, data_dir))


COUNTRY_HISTORY_BY_MONTH_SQL = f"""
WITH bounds AS (SELECT date_trunc('month', min(extracted_at)) AS a, date_trunc('month', max(extracted_at)) AS b
                FROM customer_records),
months AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
landed AS (SELECT r.*, b.delivered_at, min(extracted_at) OVER (PARTITION BY id) AS first_at
           FROM customer_records r LEFT JOIN record_batches b USING (batch_id)),
states AS (SELECT * FROM months m JOIN landed l ON l.extracted_at < m.month + INTERVAL 1 MONTH
           QUALIFY row_number() OVER (PARTITION BY m.month, id
             ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in CURRENT_ORDER)}) = 1)
SELECT month, upper({STRIP_SQL.format(c='country')}) AS country, count(*) AS customers,
       count(*) FILTER (WHERE first_at >= month) AS new_customers,
       CAST(sum({" + ".join(PRODUCT_COLUMNS)}) AS BIGINT) AS total_spend,
       sum({" + ".join(CAMPAIGN_FLAGS_BY_NUMBER)}) / count(*) AS accepts_per_customer
FROM states WHERE country IS NOT NULL GROUP BY 1, 2
"""


def versions(records: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per (id, extracted_at): the tie-rule winner of that version, cleaned."""
    joined = records_with_batches(records, batches)
    cols = ["id", "extracted_at", "delivered_at", "batch_id", "income", "marital_status",
            "country", *PRODUCT_COLUMNS]
    winners = latest_per_key(joined, ["id", "extracted_at"],
                             ["delivered_at", "batch_id", *TIE_COLUMNS],
                             columns=[*cols, *[c for c in TIE_COLUMNS if c not in cols]])
    return clean_records(winners, cols)


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history: one row per customer version with its validity interval.

    A version is valid from its extraction time until the customer's next
    version; the latest one is current.  The history is written to a new folder
    under the shared storage root, with earlier versions closed, and read back.
    """
    v = versions(read_records(spark, data_dir), read_batches(spark, data_dir))
    v = next_value(v, ["id"], "extracted_at", "valid_to")
    history = v.select("id", F.col("extracted_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "batch_id", "income",
                    "marital_status", "country",
                    row_total(PRODUCT_COLUMNS).cast("long").alias("total_spend"))
    path = run_path(spark, "customer_versions", data_dir)
    history.write.parquet(path)
    return spark.read.parquet(path)


CUSTOMER_VERSIONS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL.split("current_raw AS")[0].rstrip().rstrip(",")},
v AS (SELECT * FROM records_with_batches QUALIFY row_number() OVER (
        PARTITION BY id, extracted_at
        ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ["delivered_at", "batch_id", *TIE_COLUMNS])}) = 1)
SELECT id, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at)
         AS valid_to,
       lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) IS NULL AS is_current,
       batch_id,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(income, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g'),
                                   '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(regexp_replace(regexp_replace(income, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE)
       END AS income,
       regexp_replace(marital_status, '^\\s+|\\s+$', '', 'g') AS marital_status,
       upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS country,
       CAST({" + ".join(PRODUCT_COLUMNS)} AS BIGINT) AS total_spend
FROM v
"""


def customer_income_changes(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Each change of parsed income between consecutive versions holding an income."""
    v = versions(records, batches).where(F.col("income").isNotNull()).select(
        "id", "extracted_at", "income")
    prev = previous_values(v, ["id"], "extracted_at", ["income"])
    changed = prev.where(F.col("prev_income").isNotNull() & (F.col("prev_income") != F.col("income")))
    return changed.select("id", F.col("extracted_at").alias("changed_at"),
                          F.col("prev_income").alias("old_income"),
                          F.col("income").alias("new_income"))


def income_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a customer's income between consecutive versions (missing incomes skipped)."""
    return customer_income_changes(read_records(spark, data_dir), read_batches(spark, data_dir))


INCOME_CHANGES_SQL = f"""
WITH v AS ({CUSTOMER_VERSIONS_SQL}),
k AS (SELECT id, valid_from, income,
             lag(income) OVER (PARTITION BY id ORDER BY valid_from) AS old_income
      FROM v WHERE income IS NOT NULL)
SELECT id, valid_from AS changed_at, old_income, income AS new_income
FROM k WHERE old_income IS NOT NULL AND old_income <> income
"""
