"""Customer reports: enrollment, income, purchases, products and markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientele.functions.rows import row_total
from clientele.operators import aggregates as A
from clientele.operators.columns import exclude_values, mean_split, segment
from clientele.operators.joins import join_dimension
from clientele.operators.profile import describe_long
from clientele.operators.windows import rolling_mean
from clientele.plans.customers import CURRENT_CUSTOMERS_SQL, INCOME_SENTINEL, current_customers
from clientele.sources.tables import (
    CAMPAIGN_FLAGS_BY_NUMBER,
    CHANNEL_COLUMNS,
    CHANNEL_NAMES,
    PRODUCT_COLUMNS,
    PRODUCT_NAMES,
    PURCHASE_COLUMNS,
    read_batches,
    read_markets,
    read_records,
)

_SUM_MNT = " + ".join(PRODUCT_COLUMNS)
_SUM_PURCHASES = " + ".join(PURCHASE_COLUMNS)
_SUM_ACCEPTS = " + ".join(CAMPAIGN_FLAGS_BY_NUMBER)


# Enrollment ------------------------------------------------------------------

def enrollments_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers enrolled in each year present (undated ones not counted)."""
    cur = current_customers(spark, data_dir, ["id", "enrollment_date"])
    return A.period_counts(cur, "enrollment_date", "year")


ENROLLMENTS_BY_YEAR_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT CAST(year(enrollment_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS customers
FROM current_customers WHERE enrollment_date IS NOT NULL GROUP BY 1
"""


def enrollments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers enrolled on each observed date; gaps are not filled."""
    cur = current_customers(spark, data_dir, ["id", "enrollment_date"])
    return A.period_counts(cur, "enrollment_date", "day")


ENROLLMENTS_BY_DAY_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT enrollment_date, CAST(count(*) AS BIGINT) AS customers
FROM current_customers WHERE enrollment_date IS NOT NULL GROUP BY 1
"""


def rolling_enrollments(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Trailing mean of daily enrollments over ten observed dates, with the year.

    The window counts observed dates, not calendar days, and runs across
    year ends; the first nine dates have no mean.
    """
    daily = enrollments_by_day(spark, data_dir)
    out = rolling_mean(daily, "enrollment_date", "customers", rows, name="rolling_mean")
    return out.select("enrollment_date", F.year("enrollment_date").alias("year"), "customers",
                      "rolling_mean")


ROLLING_ENROLLMENTS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
daily AS (SELECT enrollment_date, CAST(count(*) AS BIGINT) AS customers
          FROM current_customers WHERE enrollment_date IS NOT NULL GROUP BY 1)
SELECT enrollment_date, CAST(year(enrollment_date) AS INTEGER) AS year, customers,
       CASE WHEN count(*) OVER w = 10 THEN avg(customers) OVER w END AS rolling_mean
FROM daily
WINDOW w AS (ORDER BY enrollment_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


# Income ----------------------------------------------------------------------

def _without_sentinel(df: DataFrame) -> DataFrame:
    return exclude_values(df, {"income": [INCOME_SENTINEL]})


def income_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median income per country, the placeholder income left out."""
    cur = _without_sentinel(current_customers(spark, data_dir, ["id", "country", "income"]))
    return A.group_summary(cur, ["country"], "income", ["mean", "median"], suffix="_income")


INCOME_BY_COUNTRY_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT country, avg(income) AS mean_income, quantile_cont(income, 0.5) AS median_income
FROM current_customers
WHERE country IS NOT NULL AND (income IS NULL OR income <> 666666)
GROUP BY country
"""


def income_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known incomes, mean and median income per education level."""
    cur = _without_sentinel(current_customers(spark, data_dir, ["id", "education", "income"]))
    out = A.group_summary(cur, ["education"], "income", ["count", "mean", "median"],
                          suffix="_income")
    return out.withColumnRenamed("count_income", "incomes")


INCOME_BY_EDUCATION_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT education, CAST(count(income) AS BIGINT) AS incomes, avg(income) AS mean_income,
       quantile_cont(income, 0.5) AS median_income
FROM current_customers
WHERE education IS NOT NULL AND (income IS NULL OR income <> 666666)
GROUP BY education
"""


# Purchases -------------------------------------------------------------------

def _with_purchase_total(spark, data_dir, extra=()):
    cur = current_customers(spark, data_dir, ["id", "country", *extra, *PURCHASE_COLUMNS])
    return cur.withColumn("total_purchases", row_total(PURCHASE_COLUMNS))


def purchases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of per-customer purchase totals (web visits included) per country."""
    cur = _with_purchase_total(spark, data_dir)
    return (cur.where(F.col("country").isNotNull()).groupBy("country")
            .agg(F.sum("total_purchases").cast("long").alias("total_purchases")))


PURCHASES_BY_COUNTRY_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT country, CAST(sum({_SUM_PURCHASES}) AS BIGINT) AS total_purchases
FROM current_customers WHERE country IS NOT NULL GROUP BY country
"""


def purchase_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sum, mean, median and sample std of purchase totals per country.

    Each customer's total is counted once.
    """
    cur = _with_purchase_total(spark, data_dir)
    out = A.group_summary(cur, ["country"], "total_purchases",
                          ["count", "sum", "mean", "median", "std"], suffix="_purchases")
    return out.select("country", F.col("count_purchases").alias("customers"),
                      F.col("sum_purchases").cast("long").alias("sum_purchases"),
                      "mean_purchases", "median_purchases", "std_purchases")


PURCHASE_STATS_BY_COUNTRY_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
t AS (SELECT country, {_SUM_PURCHASES} AS total FROM current_customers WHERE country IS NOT NULL)
SELECT country, CAST(count(*) AS BIGINT) AS customers, CAST(sum(total) AS BIGINT) AS sum_purchases,
       avg(total) AS mean_purchases, quantile_cont(total, 0.5) AS median_purchases,
       stddev_samp(total) AS std_purchases
FROM t GROUP BY country
"""


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase channel's share of all purchases (web visits are not a channel)."""
    cur = current_customers(spark, data_dir, ["id", *CHANNEL_COLUMNS])
    return A.column_shares(cur, CHANNEL_COLUMNS, CHANNEL_NAMES, "channel", "purchases")


CHANNEL_SHARE_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
s AS (SELECT sum(num_deals) AS deals, sum(num_web) AS web, sum(num_catalog) AS catalog,
             sum(num_store) AS store FROM current_customers),
long AS (SELECT 'deals' AS channel, deals AS purchases FROM s
         UNION ALL SELECT 'web', web FROM s UNION ALL SELECT 'catalog', catalog FROM s
         UNION ALL SELECT 'store', store FROM s)
SELECT channel, CAST(purchases AS BIGINT) AS purchases,
       CASE WHEN sum(purchases) OVER () = 0 THEN NULL
            ELSE 100.0 * purchases / sum(purchases) OVER () END AS share_pct
FROM long
"""


# Products --------------------------------------------------------------------

def product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product group's share of all spend (a ratio of sums)."""
    cur = current_customers(spark, data_dir, ["id", *PRODUCT_COLUMNS])
    return A.column_shares(cur, PRODUCT_COLUMNS, PRODUCT_NAMES, "product", "spend")


PRODUCT_SHARE_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
s AS (SELECT {", ".join(f"sum({c}) AS {n}" for c, n in zip(PRODUCT_COLUMNS, PRODUCT_NAMES))}
      FROM current_customers),
long AS ({" UNION ALL ".join(f"SELECT '{n}' AS product, {n} AS spend FROM s" for n in PRODUCT_NAMES)})
SELECT product, CAST(spend AS BIGINT) AS spend,
       CASE WHEN sum(spend) OVER () = 0 THEN NULL ELSE 100.0 * spend / sum(spend) OVER () END
         AS share_pct
FROM long
"""


def mean_wallet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over customers of each product's share of their own spend.

    Customers who spent nothing have no shares and are skipped.
    """
    cur = current_customers(spark, data_dir, ["id", *PRODUCT_COLUMNS])
    return A.mean_row_shares(cur, PRODUCT_COLUMNS, PRODUCT_NAMES)


MEAN_WALLET_SHARE_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
s AS (SELECT {", ".join(f"avg(CASE WHEN ({_SUM_MNT}) > 0 THEN 100.0 * {c} / ({_SUM_MNT}) END) AS {n}"
                        for c, n in zip(PRODUCT_COLUMNS, PRODUCT_NAMES))}
      FROM current_customers)
{" UNION ALL ".join(f"SELECT '{n}' AS product, {n} AS mean_share_pct FROM s" for n in PRODUCT_NAMES)}
"""


# Per-customer views ----------------------------------------------------------

def _totals(df: DataFrame) -> dict:
    return {
        "total_spend": row_total(PRODUCT_COLUMNS).cast("long"),
        "total_purchases": row_total(PURCHASE_COLUMNS).cast("long"),
        "total_accepts": row_total(CAMPAIGN_FLAGS_BY_NUMBER).cast("long"),
    }


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total spend, purchases (visits included) and acceptances."""
    cur = current_customers(spark, data_dir, ["id", *PRODUCT_COLUMNS, *PURCHASE_COLUMNS,
                                              *CAMPAIGN_FLAGS_BY_NUMBER])
    return cur.withColumns(_totals(cur)).select("id", "total_spend", "total_purchases",
                                                "total_accepts")


_TOTALS_SQL = (f"CAST({_SUM_MNT} AS BIGINT) AS total_spend, "
               f"CAST({_SUM_PURCHASES} AS BIGINT) AS total_purchases, "
               f"CAST({_SUM_ACCEPTS} AS BIGINT) AS total_accepts")

CUSTOMER_TOTALS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT id, {_TOTALS_SQL} FROM current_customers
"""


def customer_wallet_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product group's percentage of the customer's own spend (null if none)."""
    cur = current_customers(spark, data_dir, ["id", *PRODUCT_COLUMNS])
    shares = A.row_shares(cur, PRODUCT_COLUMNS, PRODUCT_NAMES)
    return shares.select("id", *[f"share_{n}" for n in PRODUCT_NAMES])


CUSTOMER_WALLET_SHARES_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT id, {", ".join(f"CASE WHEN ({_SUM_MNT}) = 0 THEN NULL ELSE 100.0 * {c} / ({_SUM_MNT}) END AS share_{n}"
                      for c, n in zip(PRODUCT_COLUMNS, PRODUCT_NAMES))}
FROM current_customers
"""


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per customer: market attributes, income and totals.

    The market table is joined by the cleaned country code; it is
    broadcast only after its size is checked.
    """
    cur = current_customers(spark, data_dir, ["id", "country", "income", *PRODUCT_COLUMNS,
                                              *PURCHASE_COLUMNS, *CAMPAIGN_FLAGS_BY_NUMBER])
    markets = read_markets(spark, data_dir).withColumnRenamed("country_code", "country")
    joined = join_dimension(cur, markets, "country", "left")
    return joined.withColumns(_totals(joined)).select(
        "id", "country", "country_name", "region_name", "currency_code", "income",
        "total_spend", "total_purchases", "total_accepts")


CUSTOMER_360_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT c.id, c.country, m.country_name, m.region_name, m.currency_code, c.income, {_TOTALS_SQL}
FROM current_customers c LEFT JOIN markets m ON m.country_code = c.country
"""


def gold_mean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers at or above ('above') or below ('below') the mean gold spend."""
    cur = current_customers(spark, data_dir, ["id", "mnt_gold", "num_store"])
    return mean_split(cur, "mnt_gold", "gold_segment").select("id", "mnt_gold", "num_store",
                                                              "gold_segment")


GOLD_MEAN_SPLIT_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT id, mnt_gold, num_store,
       CASE WHEN mnt_gold >= avg(mnt_gold) OVER () THEN 'above' ELSE 'below' END AS gold_segment
FROM current_customers
"""

COMPARISON_STATS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def married_phd_fish_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fish spend of married PhD customers beside everyone else, per statistic."""
    cur = current_customers(spark, data_dir, ["id", "education", "marital_status", "mnt_fish"])
    cond = (F.col("education") == "PhD") & (F.col("marital_status") == "Married")
    seg = segment(cur, cond, "side", ("married_phd", "others"))
    desc = describe_long(seg.select("side", F.col("mnt_fish").alias("value")), ["side"])
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    long = desc.select("side", *[F.col(s).cast("double").alias(n)
                                 for s, n in zip(stats, COMPARISON_STATS)]).unpivot(
        ["side"], COMPARISON_STATS, "statistic", "value")
    names = F.array(*[F.lit(s) for s in COMPARISON_STATS])
    frame = (spark.range(1).select(F.explode(names).alias("statistic")))
    wide = long.groupBy("statistic").pivot("side", ["married_phd", "others"]).agg(F.first("value"))
    out = frame.join(wide, "statistic", "left")
    zero_count = F.when(F.col("statistic") == "count", F.lit(0.0))
    return out.select("statistic",
                      F.coalesce("married_phd", zero_count).alias("married_phd"),
                      F.coalesce("others", zero_count).alias("others"))


MARRIED_PHD_FISH_COMPARISON_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
seg AS (SELECT CASE WHEN education = 'PhD' AND marital_status = 'Married'
                    THEN 'married_phd' ELSE 'others' END AS side, CAST(mnt_fish AS DOUBLE) AS v
        FROM current_customers),
d AS (SELECT side, CAST(count(v) AS DOUBLE) AS "count", avg(v) AS mean, stddev_samp(v) AS std,
             min(v) AS "min", quantile_cont(v, 0.25) AS "25%", quantile_cont(v, 0.5) AS "50%",
             quantile_cont(v, 0.75) AS "75%", max(v) AS "max" FROM seg GROUP BY side),
long AS (SELECT * FROM d UNPIVOT INCLUDE NULLS
         (value FOR statistic IN ("count", mean, std, "min", "25%", "50%", "75%", "max")))
SELECT statistic,
       coalesce(max(value) FILTER (WHERE side = 'married_phd'),
                CASE WHEN statistic = 'count' THEN 0.0 END) AS married_phd,
       coalesce(max(value) FILTER (WHERE side = 'others'),
                CASE WHEN statistic = 'count' THEN 0.0 END) AS others
FROM long GROUP BY statistic
"""


# Markets ---------------------------------------------------------------------

def regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market region: customers, mean income, purchases and acceptances per customer.

    Customers whose country is not a known market are left out; the
    placeholder income does not enter the mean.
    """
    cur = current_customers(spark, data_dir, ["id", "country", "income", *PURCHASE_COLUMNS,
                                              *CAMPAIGN_FLAGS_BY_NUMBER])
    markets = read_markets(spark, data_dir).select(F.col("country_code").alias("country"),
                                                   "region_name")
    joined = join_dimension(cur, markets, "country", "inner")
    real_income = F.when(F.col("income") != INCOME_SENTINEL, F.col("income"))
    out = joined.groupBy("region_name").agg(
        F.count("*").alias("customers"),
        F.avg(real_income).alias("mean_income"),
        F.sum(row_total(PURCHASE_COLUMNS)).cast("long").alias("total_purchases"),
        F.sum(row_total(CAMPAIGN_FLAGS_BY_NUMBER)).cast("long").alias("_accepts"))
    return out.select("region_name", "customers", "mean_income", "total_purchases",
                      F.try_divide(F.col("_accepts").cast("double"), F.col("customers"))
                      .alias("accepts_per_customer"))


REGIONAL_SUMMARY_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT m.region_name, CAST(count(*) AS BIGINT) AS customers,
       avg(CASE WHEN c.income <> 666666 THEN c.income END) AS mean_income,
       CAST(sum({_SUM_PURCHASES}) AS BIGINT) AS total_purchases,
       sum({_SUM_ACCEPTS}) / count(*) AS accepts_per_customer
FROM current_customers c JOIN markets m ON m.country_code = c.country
GROUP BY m.region_name
"""


def unknown_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per country code that is missing or not a known market."""
    cur = current_customers(spark, data_dir, ["id", "country"])
    codes = read_markets(spark, data_dir).select(F.col("country_code").alias("country"))
    unknown = join_dimension(cur, codes, "country", "left_anti")
    return unknown.groupBy("country").agg(F.count("*").alias("customers"))


UNKNOWN_COUNTRIES_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT country, CAST(count(*) AS BIGINT) AS customers
FROM current_customers c
WHERE country IS NULL OR NOT EXISTS (SELECT 1 FROM markets m WHERE m.country_code = c.country)
GROUP BY country
"""


# Sketches and hot keys -------------------------------------------------------

def income_quantiles_approx(spark: SparkSession, data_dir: str,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate income deciles and quartiles per country (mergeable sketch).

    Each value returned is an observed income whose rank is within
    ``n / accuracy`` of the exact quantile's rank.
    """
    cur = current_customers(spark, data_dir, ["id", "country", "income"])
    kept = cur.where(F.col("country").isNotNull() & F.col("income").isNotNull()
                     & (F.col("income") != INCOME_SENTINEL))
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = F.percentile_approx("income", probs, accuracy)
    out = kept.groupBy("country").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("country", "n", *[F.col("_q")[i].alias(n)
                                        for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])])


def distinct_customers_approx(spark: SparkSession, data_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimate of distinct customers per source system."""
    records = read_records(spark, data_dir).select("id", "batch_id")
    batches = read_batches(spark, data_dir).select("batch_id", "source_system")
    joined = join_dimension(records, batches, "batch_id", "inner")
    return joined.groupBy("source_system").agg(
        F.count("*").alias("exact_rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_customers"))


def most_updated_customers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ids with the most distinct versions, with their row counts.

    Distinct versions are counted by a two-level aggregation (id and
    extraction time first), so a hot id is spread over many tasks; the
    top-k keeps only ``top`` rows per partition before the final merge.
    """
    records = read_records(spark, data_dir).select("id", "extracted_at")
    per_version = records.groupBy("id", "extracted_at").agg(F.count("*").alias("_rows"))
    per_id = per_version.groupBy("id").agg(F.count("*").alias("versions"),
                                           F.sum("_rows").alias("rows"))
    best = per_id.orderBy(F.col("versions").desc(), F.col("id").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("versions").desc(), F.col("id").asc())).cast("int"))
    return ranked.select("rank", "id", "versions", "rows")


MOST_UPDATED_CUSTOMERS_SQL = """
WITH per_id AS (
  SELECT id, CAST(count(DISTINCT extracted_at) AS BIGINT) AS versions,
         CAST(count(*) AS BIGINT) AS rows
  FROM customer_records GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY versions DESC, id) AS INTEGER) AS rank, id, versions, rows
FROM per_id ORDER BY versions DESC, id LIMIT 20
"""


def customer_recency_cohorts(spark: SparkSession, data_dir: str, band_days: int = 30) -> DataFrame:
    """Customers by enrollment month and days since their last purchase, in bands of ``band_days``.

    ``lapsed_pct`` is the share of the month's customers in this band or a later one.
    Customers without an enrollment date are left out.
    """
    cur = current_customers(spark, data_dir, ["id", "enrollment_date", "recency"])
    band = F.floor(F.col("recency") / band_days).cast("long") * band_days
    counts = (cur.where("enrollment_date IS NOT NULL")
              .groupBy(F.trunc("enrollment_date", "month").alias("enrollment_month"), band.alias("band_start"))
              .agg(F.count("*").alias("customers")))
    month = Window.partitionBy("enrollment_month")
    later = month.orderBy(F.desc("band_start")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("customers").over(month)
    return counts.select("*", (100 * F.col("customers") / total).alias("share_pct"),
                         (100 * F.sum("customers").over(later) / total).alias("lapsed_pct"))


CUSTOMER_RECENCY_COHORTS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
banded AS (
  SELECT CAST(date_trunc('month', enrollment_date) AS DATE) AS enrollment_month,
         CAST(recency // 30 * 30 AS BIGINT) AS band_start
  FROM current_customers WHERE enrollment_date IS NOT NULL),
months AS (SELECT enrollment_month, count(*) AS total FROM banded GROUP BY enrollment_month),
bands AS (SELECT DISTINCT enrollment_month, band_start FROM banded)
SELECT b.enrollment_month, b.band_start, count(*) FILTER (c.band_start = b.band_start) AS customers,
       100.0 * count(*) FILTER (c.band_start = b.band_start) / m.total AS share_pct,
       100.0 * count(*) / m.total AS lapsed_pct
FROM bands b JOIN banded c ON c.enrollment_month = b.enrollment_month AND c.band_start >= b.band_start
JOIN months m ON m.enrollment_month = b.enrollment_month
GROUP BY b.enrollment_month, b.band_start, m.total
"""
