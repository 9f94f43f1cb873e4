"""Profile of the customer table: size, missing values, levels and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientele.operators import profile as P
from clientele.plans.customers import (
    AS_OF_YEAR,
    CURRENT_CUSTOMERS_SQL,
    SNAPSHOT_COLUMNS,
    blank_impossible_ages,
    current_customers,
    with_ages,
)
from clientele.session import run_path
from clientele.sources.tables import (
    CAMPAIGN_FLAGS,
    OTHER_FLAGS,
    PRODUCT_COLUMNS,
    PURCHASE_COLUMNS,
    RECORD_COLUMNS,
    TEXT_COLUMNS,
    read_records,
)

# Numeric columns summarised by describe_numeric, in source order.
DESCRIBED_COLUMNS = ["year_birth", "income", "recency", *PRODUCT_COLUMNS, *PURCHASE_COLUMNS,
                     *CAMPAIGN_FLAGS, *OTHER_FLAGS]

# Rules for listing suspicious values: (column, strict lower limit).
OUTLIER_RULES = {"age": ("age", 80), "income": ("income", 160000)}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats included), distinct customers and columns besides the id."""
    return P.table_shape(read_records(spark, data_dir), "id")


TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS customers,
       CAST(27 AS INTEGER) AS columns
FROM customer_records
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per landed column over current customers, after parsing.

    Income and the enrollment date count as missing also when their text
    does not parse; the date is reported under its landed name.
    """
    cur = current_customers(spark, data_dir).withColumnRenamed("enrollment_date", "dt_customer")
    return P.null_counts(cur, RECORD_COLUMNS)


NULL_COUNTS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
renamed AS (SELECT * RENAME (enrollment_date AS dt_customer) FROM current_customers),
counts AS (
  SELECT {", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in RECORD_COLUMNS)}
  FROM renamed)
UNPIVOT counts ON {", ".join(RECORD_COLUMNS)} INTO NAME "column" VALUE nulls
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per level of education, marital status and country."""
    cur = current_customers(spark, data_dir, ["id", *TEXT_COLUMNS])
    return P.value_counts(cur, TEXT_COLUMNS)


VALUE_COUNTS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
long AS (UNPIVOT (SELECT education, marital_status, country FROM current_customers)
         ON education, marital_status, country INTO NAME "column" VALUE value)
SELECT "column", value, CAST(count(*) AS BIGINT) AS count
FROM long WHERE value IS NOT NULL GROUP BY "column", value
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric column.

    Over current customers as parsed; impossible ages and the income
    placeholder are still in.
    """
    cur = current_customers(spark, data_dir, ["id", *DESCRIBED_COLUMNS])
    return P.describe(cur, DESCRIBED_COLUMNS)


DESCRIBE_NUMERIC_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
wide AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in DESCRIBED_COLUMNS)}
         FROM current_customers),
long AS (SELECT * FROM wide
         UNPIVOT INCLUDE NULLS (value FOR "column" IN ({", ".join(DESCRIBED_COLUMNS)})))
SELECT "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY "column"
"""


def threshold_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers above 80 years of age, and with income above 160000."""
    cur = with_ages(current_customers(spark, data_dir, ["id", "year_birth", "income"]))
    return P.threshold_outliers(cur, "id", OUTLIER_RULES)


THRESHOLD_OUTLIERS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT 'age' AS rule, id, CAST({AS_OF_YEAR} - year_birth AS DOUBLE) AS value
FROM current_customers WHERE {AS_OF_YEAR} - year_birth > 80
UNION ALL
SELECT 'income', id, income FROM current_customers WHERE income > 160000
"""


def customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five current customers with the smallest ids, numbered by id."""
    cur = current_customers(spark, data_dir, ["id", "education", "marital_status", "income",
                                              "enrollment_date", "country"])
    return P.preview(cur, "id", 5)


CUSTOMER_PREVIEW_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS row_no, id, education,
       marital_status, income, enrollment_date, country
FROM current_customers ORDER BY id LIMIT 5
"""

PROFILE_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("batch_id", "extracted_at")] + [
    "age", "age_at_enrollment"]


def cleaned_profile_frame(spark: SparkSession, data_dir: str,
                          as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Current customers with ages derived and impossible ages blanked (not written)."""
    cur = with_ages(current_customers(spark, data_dir), as_of_year)
    return blank_impossible_ages(cur).select(*PROFILE_COLUMNS)


def write_cleaned_profile(profile: DataFrame, path: str) -> str:
    """Write the cleaned profile as Parquet at ``path``; returns the path."""
    profile.write.mode("errorifexists").parquet(path)
    return path


def cleaned_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the cleaned customer profile, then read it back.

    Every run writes a new table folder under the shared storage root, so a
    reader never sees a half-written table and nothing is overwritten.
    """
    path = write_cleaned_profile(cleaned_profile_frame(spark, data_dir),
                                 run_path(spark, "cleaned_profile", data_dir))
    return spark.read.parquet(path)


CLEANED_PROFILE_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL},
aged AS (
  SELECT *, {AS_OF_YEAR} - year_birth AS age,
         CAST(year(enrollment_date) AS BIGINT) - year_birth AS age_at_enrollment
  FROM current_customers)
SELECT id, CASE WHEN age > 120 THEN NULL ELSE year_birth END AS year_birth,
       education, marital_status, income, enrollment_date, recency,
       mnt_wines, mnt_fruits, mnt_meat, mnt_fish, mnt_sweets, mnt_gold,
       num_deals, num_web, num_catalog, num_store, num_web_visits,
       accepted_cmp3, accepted_cmp4, accepted_cmp5, accepted_cmp1, accepted_cmp2,
       response, complain, country,
       CASE WHEN age > 120 THEN NULL ELSE age END AS age,
       CASE WHEN age > 120 THEN NULL ELSE age_at_enrollment END AS age_at_enrollment
FROM aged
"""
