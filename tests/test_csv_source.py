"""The customer CSV export round-trips through the reader."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clientele.plans.customers import current_customers
from clientele.sources.csv import CSV_COLUMNS, read_customer_exports, read_customers_csv


def test_csv_round_trip(spark, sf0001):
    cur = current_customers(spark, sf0001).drop("batch_id", "extracted_at")
    back_names = {v: k for k, v in CSV_COLUMNS.items()}
    text = cur.select(*[
        (F.concat(F.lit(" $"), F.format_number("income", 2), F.lit(" ")) if c == "income"
         else F.date_format("enrollment_date", "M/d/yy") if c == "enrollment_date"
         else F.col(c)).alias(" Income " if c == "income" else
                              back_names.get("dt_customer" if c == "enrollment_date" else c))
        for c in cur.columns])
    folder = os.path.join(tempfile.mkdtemp(prefix="clientele-csv-"), "customers")
    # Another column order, and two columns that the library doesn't know.
    text = text.select(F.lit(3).alias("Z_CostContact"), *reversed(text.columns), F.lit(11).alias("Z_Revenue"))
    text.write.option("header", True).csv(folder)
    got = read_customers_csv(spark, folder, "M/d/yy")
    expected = cur.withColumn("income", F.round("income", 2))
    cols = expected.columns
    assert sorted(got.select(*cols).collect()) == sorted(expected.collect())


def test_exports_of_many_batches_are_matched_by_header(spark, tmp_path):
    """Made-up files: another column order each, padded headers, quoted commas, quotes and line breaks."""
    base = dict.fromkeys(CSV_COLUMNS, "0") | {"Country": " us ", "Marital_Status": "  "}
    first = base | {"ID": "1", "Income": '" $66,267.05 "', "Education": '"Ph""D,\n 2 "', "Dt_Customer": "1/5/13"}
    second = base | {"ID": "2", "Income": "n/a", "Education": "", "Dt_Customer": "05.01.2013", "Unknown": "7"}
    for batch, row, names in ((10, first, list(first)), (11, second, list(second)[::-1])):
        folder = tmp_path / "in" / f"batch_id={batch}"
        folder.mkdir(parents=True)
        header = ",".join(" Income " if n == "Income" else n for n in names)
        (folder / "a b.csv").write_text("\n".join([header, *[",".join(row[n] for n in names)] * 2]) + "\n")
    batches = spark.createDataFrame([(10, "M/d/yy"), (11, "dd.MM.yyyy")], "batch_id long, date_format string")
    rows = read_customer_exports(spark, str(tmp_path / "in"), batches).collect()
    found = sorted((r.id, r.batch_id, r.income, r.education, r.country, r.marital_status, str(r.enrollment_date)) for r in rows)
    assert found == [(1, 10, 66267.05, 'Ph"D,\n 2', "US", None, "2013-01-05")] * 2 + [
        (2, 11, None, None, "US", None, "2013-01-05")] * 2

    short = tmp_path / "short" / "batch_id=10"
    short.mkdir(parents=True)
    (short / "a.csv").write_text("ID,Income\n1,2\n")
    with pytest.raises(ValueError, match="Year_Birth"):
        read_customer_exports(spark, str(tmp_path / "short"), batches)
