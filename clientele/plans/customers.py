"""Current customers: the building block of every customer report.

An id's current row is its record with the latest ``extracted_at``; ties
go to the row whose batch was delivered later, then the larger batch id.
Different rows of one id can still tie on all three (a batch that carries
an id twice); the rest of the raw record, compared column by column in
table order, settles those, so every query that needs current rows picks
the same row for an id whatever columns it reads.
The chosen row is cleaned: income parsed to a number, text attributes
trimmed, country codes upper-cased and the enrollment date parsed in the
date format of the batch it arrived in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.rows import age_at, age_in
from clientele.functions.text import clean_code, parse_date_by_format, parse_income, strip_ws
from clientele.operators.current import latest_per_key
from clientele.operators.joins import join_dimension
from clientele.sources.tables import (
    CAMPAIGN_FLAGS,
    OTHER_FLAGS,
    PRODUCT_COLUMNS,
    PURCHASE_COLUMNS,
    RECORD_COLUMNS,
    read_batches,
    read_records,
)

# Year the reports measure ages against; ages depend on it, so it is fixed
# rather than taken from the clock.
AS_OF_YEAR = 2024
# Ages above this are impossible and are blanked before modelling.
MAX_PLAUSIBLE_AGE = 120
# Income value some sources use as a placeholder; left out of income stats.
INCOME_SENTINEL = 666666.0

# The tie rule that picks a customer's current version.
VERSION_ORDER = ["extracted_at", "delivered_at", "batch_id"]
# Raw record columns that settle rows tied on the version, in table order.
TIE_COLUMNS = [c for c in RECORD_COLUMNS if c not in ("id", *VERSION_ORDER)]
# The complete ordering: the greatest tuple is an id's current row.
CURRENT_ORDER = [*VERSION_ORDER, *TIE_COLUMNS]

SNAPSHOT_COLUMNS = [
    "id", "year_birth", "education", "marital_status", "income", "enrollment_date", "recency",
    *PRODUCT_COLUMNS, *PURCHASE_COLUMNS, *CAMPAIGN_FLAGS, *OTHER_FLAGS,
    "country", "batch_id", "extracted_at",
]

# Raw columns each cleaned column is derived from.
_RAW_SOURCES = {"enrollment_date": ["dt_customer", "date_format"]}


def records_with_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Records with their batch's delivery time, date format and source.

    The manifest is broadcast only when its size is checked to be small;
    a manifest that grows with the data is joined by shuffle instead.
    """
    manifest = batches.select("batch_id", "delivered_at", "date_format", "source_system")
    return join_dimension(records, manifest, "batch_id", "left")


def clean_columns(df: DataFrame) -> dict:
    """Cleaned expressions for the columns present in ``df``."""
    exprs = {}
    if "income" in df.columns:
        exprs["income"] = parse_income("income")
    for c in ("education", "marital_status"):
        if c in df.columns:
            exprs[c] = strip_ws(c)
    if "country" in df.columns:
        exprs["country"] = clean_code("country")
    if "dt_customer" in df.columns and "date_format" in df.columns:
        exprs["enrollment_date"] = parse_date_by_format("dt_customer", "date_format")
    return exprs


def clean_records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply the cleaning rules and keep ``columns`` (default: the snapshot)."""
    exprs = clean_columns(df)
    wanted = list(columns or SNAPSHOT_COLUMNS)
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in wanted])


def _raw_columns_for(columns: Sequence[str]) -> list[str]:
    raw = []
    for c in columns:
        for r in _RAW_SOURCES.get(c, [c]):
            if r not in raw:
                raw.append(r)
    return raw


def current_rows(records: DataFrame, batches: DataFrame,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned current row of every customer id.

    ``columns`` names the cleaned columns needed.  The winner is decided
    on the whole raw record (``CURRENT_ORDER``) so it never depends on
    ``columns``; the map-side ``max`` keeps one candidate per id and input
    partition, so the shuffle moves at most that many records per id.
    """
    wanted = list(columns or SNAPSHOT_COLUMNS)
    if "id" not in wanted:
        wanted = ["id", *wanted]
    raw = _raw_columns_for(wanted)
    carried = [c for c in raw if c in RECORD_COLUMNS or c == "date_format"]
    joined = records_with_batches(records, batches)
    latest = latest_per_key(joined, ["id"], CURRENT_ORDER,
                            columns=["id", *CURRENT_ORDER,
                                     *[c for c in carried if c not in ("id", *CURRENT_ORDER)]])
    return clean_records(latest, wanted)


def current_customers(spark: SparkSession, data_dir: str,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Current cleaned customers of the tables in ``data_dir``."""
    return current_rows(read_records(spark, data_dir), read_batches(spark, data_dir), columns)


def with_ages(df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Add ``age`` and, when the enrollment date is present, ``age_at_enrollment``."""
    out = df.withColumn("age", age_in("year_birth", as_of_year))
    if "enrollment_date" in df.columns:
        out = out.withColumn("age_at_enrollment", age_at("year_birth", "enrollment_date"))
    return out


def blank_impossible_ages(df: DataFrame, max_age: int = MAX_PLAUSIBLE_AGE) -> DataFrame:
    """Null the birth year and both ages where age exceeds ``max_age``.

    All three are decided on the original age in one projection, and the
    row itself is kept.
    """
    impossible = F.col("age") > max_age
    targets = [c for c in ("year_birth", "age", "age_at_enrollment") if c in df.columns]
    return df.withColumns({c: F.when(~impossible | F.col("age").isNull(), F.col(c)) for c in targets})


# DuckDB statement of the same rules, over views named after the tables.
# Queries with a SQL statement of their result build on these CTEs.
CLEAN_INCOME_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),"
    " '[$,]', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
    " THEN CAST(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[$,]', '', 'g')"
    " AS DOUBLE) END"
)
STRIP_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
PARSE_DATE_SQL = (
    "CASE {f} WHEN 'M/d/yy' THEN CAST(try_strptime({c}, '%m/%d/%y') AS DATE)"
    " WHEN 'yyyy-MM-dd' THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)"
    " WHEN 'dd.MM.yyyy' THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"
)

CURRENT_CUSTOMERS_SQL = f"""
records_with_batches AS (
  SELECT r.*, b.delivered_at, b.date_format, b.source_system
  FROM customer_records r LEFT JOIN record_batches b ON r.batch_id = b.batch_id
),
current_raw AS (
  SELECT * FROM records_with_batches
  QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in CURRENT_ORDER)}) = 1
),
current_customers AS (
  SELECT id, year_birth,
         {STRIP_SQL.format(c='education')} AS education,
         {STRIP_SQL.format(c='marital_status')} AS marital_status,
         {CLEAN_INCOME_SQL.format(c='income')} AS income,
         {PARSE_DATE_SQL.format(c='dt_customer', f='date_format')} AS enrollment_date,
         recency, mnt_wines, mnt_fruits, mnt_meat, mnt_fish, mnt_sweets, mnt_gold,
         num_deals, num_web, num_catalog, num_store, num_web_visits,
         accepted_cmp3, accepted_cmp4, accepted_cmp5, accepted_cmp1, accepted_cmp2,
         response, complain,
         upper({STRIP_SQL.format(c='country')}) AS country,
         batch_id, extracted_at
  FROM current_raw
)"""
