"""Lineage cuts: the stored copy equals the input and the input runs once."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.session import cut_lineage


def test_cut_lineage_evaluates_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(x):
        calls.add(1)
        return x * 2

    double = F.udf(counted, T.LongType())
    df = spark.range(0, 500, numPartitions=4).select("id", double("id").alias("twice"))
    stored = cut_lineage(df)
    rows = sorted((r.id, r.twice) for r in stored.collect())
    assert rows == [(i, 2 * i) for i in range(500)]
    # One evaluation per row: the eager checkpoint must not rerun the input
    # to write its files, and reading the stored copy must not rerun it either.
    assert calls.value == 500
