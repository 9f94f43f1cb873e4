"""Reader for the wide customer CSV export (one row per customer).

Some sources deliver the customer profile as a single headered CSV with
marketing-style column names and a padded income header.  This reader
declares the types instead of inferring them, strips header padding, maps
the names to the library's snake_case ones, parses income text and the
enrollment date (in an explicit pattern, since a pattern cannot be
inferred reliably), and returns a frame shaped like the current-customers
table.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.text import clean_code, parse_date_by_format, parse_income, strip_ws
from clientele.operators.columns import rename_columns
from clientele.operators.joins import join_dimension

# Header names of the export, as delivered, mapped to library names.
CSV_COLUMNS = {
    "ID": "id",
    "Year_Birth": "year_birth",
    "Education": "education",
    "Marital_Status": "marital_status",
    "Income": "income",
    "Dt_Customer": "dt_customer",
    "Recency": "recency",
    "MntWines": "mnt_wines",
    "MntFruits": "mnt_fruits",
    "MntMeatProducts": "mnt_meat",
    "MntFishProducts": "mnt_fish",
    "MntSweetProducts": "mnt_sweets",
    "MntGoldProds": "mnt_gold",
    "NumDealsPurchases": "num_deals",
    "NumWebPurchases": "num_web",
    "NumCatalogPurchases": "num_catalog",
    "NumStorePurchases": "num_store",
    "NumWebVisitsMonth": "num_web_visits",
    "AcceptedCmp3": "accepted_cmp3",
    "AcceptedCmp4": "accepted_cmp4",
    "AcceptedCmp5": "accepted_cmp5",
    "AcceptedCmp1": "accepted_cmp1",
    "AcceptedCmp2": "accepted_cmp2",
    "Response": "response",
    "Complain": "complain",
    "Country": "country",
}

_TEXT = {"education", "marital_status", "income", "dt_customer", "country"}
_INT = {"accepted_cmp3", "accepted_cmp4", "accepted_cmp5", "accepted_cmp1", "accepted_cmp2",
        "response", "complain"}


# Quotes inside a quoted value are doubled; line breaks may occur there.
CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}


def _typed(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Known columns by their trimmed header names, cleaned; ``dt_customer`` stays text.

    Stops with the names of the columns that are missing.
    """
    present = {c.strip() for c in raw.columns}
    missing = [c for c in CSV_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"the customer export lacks the columns {', '.join(missing)}")
    named = rename_columns(raw, CSV_COLUMNS)
    blank_as_null = lambda c: F.nullif(c, F.lit(""))
    exprs = {"income": parse_income("income"), "education": blank_as_null(strip_ws("education")),
             "marital_status": blank_as_null(strip_ws("marital_status")),
             "country": blank_as_null(clean_code("country")), "dt_customer": F.col("dt_customer")}
    exprs |= {c: F.col(c).try_cast("int" if c in _INT else "long") for c in CSV_COLUMNS.values() if c not in _TEXT}
    return named.select(*[exprs[c].alias(c) for c in CSV_COLUMNS.values()], *extra)


def _dated(typed: DataFrame, date: Column) -> DataFrame:
    return typed.withColumn("dt_customer", date).withColumnRenamed("dt_customer", "enrollment_date")


def read_customers_csv(spark: SparkSession, path: str, date_format: str) -> DataFrame:
    """Read customer CSV exports with one header at ``path`` into cleaned, typed columns.

    Columns are found by the names in the file's header, in any order; columns
    that the library doesn't know are left out, and a missing one is an error.
    Numbers that can't be read become null.  Income text becomes a number or
    null; text attributes are trimmed (blank ones null), country codes upper-cased;
    ``enrollment_date`` is parsed with ``date_format``.
    """
    return _dated(_typed(spark.read.options(**CSV_FORMAT).csv(path)), F.try_to_date("dt_customer", date_format))


def files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files below ``folder`` by their header line, which one pass over the text finds."""
    lines = spark.read.text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start",
                                           F.monotonically_increasing_id().alias("at"))
    headers = (lines.where("file_block_start = 0").groupBy("file_path")
               .agg(F.min_by("value", "at").alias("header")))
    rows = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).collect()
    return {r["header"]: [unquote(f) for f in r["files"]] for r in rows}


def read_customer_exports(spark: SparkSession, folder: str, batches: DataFrame) -> DataFrame:
    """Read the exports of many batches, whose columns may stand in different orders.

    Each batch has a folder ``batch_id=<n>`` of files with a header, at any one depth below
    ``folder``.  Files with equal headers are read together, and columns are
    matched by name as in :func:`read_customers_csv`.  Dates are parsed in their batch's
    ``date_format``.  Repeated rows are kept.  A file is read by one task, since
    values may hold line breaks.
    """
    parts = []
    for _, files in sorted(files_by_header(spark, folder).items()):
        raw = spark.read.options(**CSV_FORMAT, basePath=folder).csv(files)
        parts.append(_typed(raw, [F.col("batch_id").cast("long").alias("batch_id")]))
    if not parts:
        raise ValueError(f"no files below {folder}")
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    dated = join_dimension(together, batches.select("batch_id", "date_format"), "batch_id", "left")
    return _dated(dated, parse_date_by_format("dt_customer", "date_format")).select(
        *["enrollment_date" if c == "dt_customer" else c for c in CSV_COLUMNS.values()], "batch_id")
