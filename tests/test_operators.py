"""Small exact cases for cleaning, predicates, shares, windows and distributions."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clientele.functions.text import is_bad_income, parse_currency, parse_date_by_format, parse_income
from clientele.operators.columns import exclude_values, mean_split, nullify_where, rename_columns
from clientele.operators.current import latest_per_key
from clientele.operators.sequences import next_value, previous_values
from clientele.plans.customers import blank_impossible_ages


def test_income_parsing(spark):
    df = spark.createDataFrame([(" $12,345.50 ",), (None,), ("abc",), ("66267.1",), ("$ ?",),
                                ("58,13O.00",), ("\t$66267 ",)], "s string")
    got = df.select(parse_income("s").alias("v"), is_bad_income("s").alias("bad")).collect()
    assert [r.v for r in got] == [12345.5, None, None, 66267.1, None, None, 66267.0]
    assert [r.bad for r in got] == [False, False, True, False, True, True, False]
    with pytest.raises(Exception):
        df.select(parse_currency("s", strict=True)).collect()


def test_dates_parse_in_each_batch_format(spark):
    rows = [("1/10/13", "M/d/yy"), ("31/31/13", "M/d/yy"), ("0/0/00", "M/d/yy"), ("", "M/d/yy"),
            ("TBD", "yyyy-MM-dd"), ("2013-02-28", "yyyy-MM-dd"), ("05.06.2013", "dd.MM.yyyy"),
            ("2013/06/05", "yyyy/MM/dd"), ("05.06.2013", None)]
    df = spark.createDataFrame(rows, "t string, f string")
    got = [r.d for r in df.select(parse_date_by_format("t", "f").alias("d")).collect()]
    d = datetime.date
    assert got == [d(2013, 1, 10), None, None, None, None, d(2013, 2, 28), d(2013, 6, 5),
                   d(2013, 6, 5), None]


def test_ages_blanked_but_rows_kept(spark):
    df = spark.createDataFrame([(1, 1904, 120), (2, 1903, 121), (3, None, None)],
                               "id long, year_birth long, age long")
    out = blank_impossible_ages(df).orderBy("id").collect()
    assert [(r.year_birth, r.age) for r in out] == [(1904, 120), (None, None), (None, None)]


def test_null_safe_exclusion_and_nullify(spark):
    df = spark.createDataFrame([(100.0,), (666666.0,), (None,)], "income double")
    kept = exclude_values(df, {"income": [666666.0]}).collect()
    assert sorted(r.income is None for r in kept) == [False, True]
    cond = F.col("income") > 1000
    out = nullify_where(df, cond, ["income"]).collect()
    assert [r.income for r in out] == [100.0, None, None]


def test_mean_split_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "gold long")
    out = [r.seg for r in mean_split(df, "gold", "seg").orderBy("gold").collect()]
    assert out == ["below", "above", "above"]


def test_rename_strips_padding(spark):
    df = spark.createDataFrame([(1, "x")], ["ID", " Income "])
    assert rename_columns(df, {"Income": "income_raw", "ID": "id"}).columns == ["id", "income_raw"]


def test_latest_per_key_is_order_independent(spark):
    rows = [(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (2, 1, 1, None), (2, 1, 1, "z")]
    df = spark.createDataFrame(rows, "id long, ts long, batch long, v string")
    a = latest_per_key(df, ["id"], ["ts", "batch"]).orderBy("id").collect()
    b = latest_per_key(df.repartition(3).orderBy(F.rand(1)), ["id"], ["ts", "batch"]).orderBy("id").collect()
    assert a == b and [r.v for r in a] == ["b", "z"]


def test_sequence_neighbours_across_buckets(spark):
    base = datetime.datetime(2014, 7, 1)
    # Made-up versions: several within one hour and some hours apart.
    minutes = [0, 5, 50, 61, 300, 301, 2000]
    rows = [(7, base + datetime.timedelta(minutes=m), float(m)) for m in minutes]
    rows += [(8, base, 1.0)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, v double")
    nxt = next_value(df, ["id"], "ts", "ts_next").orderBy("id", "ts").collect()
    expected_next = [base + datetime.timedelta(minutes=m) for m in minutes[1:]] + [None, None]
    assert [r.ts_next for r in nxt] == expected_next
    prev = previous_values(df, ["id"], "ts", ["v"]).orderBy("id", "ts").collect()
    assert [r.prev_v for r in prev] == [None] + [float(m) for m in minutes[:-1]] + [None]
