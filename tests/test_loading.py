"""Incremental loads, merges and streams on small made-up batches."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clientele.plans.customers import SNAPSHOT_COLUMNS, current_rows
from clientele.plans.changes import publish_changes
from clientele.plans.history import merge_snapshot, month_end_states
from clientele.plans.ingest import find_resent_batches, ingest_batches
from clientele.sources.tables import BATCH_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA

T0 = datetime.datetime(2014, 7, 1, 9)


def _record(cid, hours, batch, income="$50,000", dt="1/5/13", country=" us", wines=10):
    row = {c: 0 for c in RECORD_COLUMNS}
    row.update(id=cid, year_birth=1970, education=" PhD\t", marital_status="Married",
               income=income, dt_customer=dt, country=country, mnt_wines=wines, batch_id=batch,
               extracted_at=T0 + datetime.timedelta(hours=hours), accepted_cmp1=1)
    return tuple(row[c] for c in RECORD_COLUMNS)


def _batch(bid, days, fmt="M/d/yy", system="crm_export"):
    return (bid, system, f"inbound/{bid}.csv", T0 + datetime.timedelta(days=days), fmt, 0, None)


@pytest.fixture()
def tables(spark):
    # Made-up landed rows: a repeat within a batch, a full re-send, a late
    # row older than the stored version, junk income and a bad date.
    records = [
        _record(1, 0, 10), _record(1, 0, 10), _record(2, 1, 10, income="n/a"),
        _record(3, 2, 10, dt="31/31/13"), _record(4, 3, 10, income=None),
        _record(1, 5, 11, wines=99), _record(5, 6, 11, country=None),
        _record(1, 0, 12), _record(2, 1, 12, income="n/a"), _record(3, 2, 12, dt="31/31/13"),
        _record(4, 3, 12, income=None),
        _record(1, 2, 13, wines=5, dt="2013-01-05"),
    ]
    batches = [_batch(10, 1), _batch(11, 2), _batch(12, 3), _batch(13, 4, fmt="yyyy-MM-dd")]
    return (spark.createDataFrame(records, RECORD_SCHEMA),
            spark.createDataFrame(batches, BATCH_SCHEMA))


def _root(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"clientele-{name}-"), "table")


def test_merge_in_any_order_equals_current_rows(spark, tables):
    records, batches = tables
    expected = sorted(current_rows(records, batches).collect())
    one = _root("merge-one")
    assert sorted(merge_snapshot(spark, records, batches, one).collect()) == expected
    step = _root("merge-steps")
    for _ in range(4):
        out = merge_snapshot(spark, records, batches, step, max_batches=1)
    assert sorted(out.collect()) == expected
    assert sorted(merge_snapshot(spark, records, batches, step).collect()) == expected
    rev = _root("merge-reverse")
    for bid in (13, 12, 11, 10):
        out = merge_snapshot(spark, records, batches.where(F.col("batch_id") == bid), rev)
    assert sorted(out.collect()) == expected


def test_resent_batch_found(spark, tables):
    records, batches = tables
    out = find_resent_batches(records, batches).collect()
    assert [(r.batch_id, r.original_batch_id, r.copied_rows, r.own_rows) for r in out] == [(12, 10, 4, 0)]


def _land(records, batches, folder):
    order = [r.batch_id for r in batches.orderBy("delivered_at").collect()]
    for seq, bid in enumerate(order):
        records.where(F.col("batch_id") == bid).coalesce(1).write.parquet(f"{folder}/seq={seq:03d}")
    return order


def test_snapshot_columns(spark, tables):
    records, batches = tables
    assert current_rows(records, batches).columns == SNAPSHOT_COLUMNS


def test_batch_listed_before_its_file_is_loaded_later(spark, tables):
    records, batches = tables
    late = records.agg(F.max("batch_id")).first()[0]
    early = records.where(F.col("batch_id") != late)
    root = _root("listed-first")
    ingest_batches(spark, early, batches, root + "/records")
    merge_snapshot(spark, early, batches, root + "/snapshot")
    loaded = ingest_batches(spark, records, batches, root + "/records")
    merged = merge_snapshot(spark, records, batches, root + "/snapshot")
    at_once = ingest_batches(spark, records, batches, root + "/at-once")
    assert loaded.exceptAll(at_once).isEmpty() and at_once.exceptAll(loaded).isEmpty()
    expected = current_rows(records, batches).select("id", "batch_id")
    assert merged.select("id", "batch_id").exceptAll(expected).isEmpty()


def test_month_end_states_follow_moves_and_gaps(spark):
    hour = lambda month, day: (datetime.datetime(2014, month, day) - T0).total_seconds() / 3600
    records = [_record(1, hour(7, 3), 10, country="us", wines=5), _record(1, hour(7, 9), 10, country="de", wines=6),
               _record(2, hour(7, 5), 10, country="DE ", wines=1), _record(1, hour(10, 1), 11, country="US", wines=9),
               _record(2, hour(10, 2), 11, country=None), _record(3, hour(10, 2), 11, country="us", wines=2)]
    out = month_end_states(spark.createDataFrame(records, RECORD_SCHEMA),
                           spark.createDataFrame([_batch(10, 1), _batch(11, 99)], BATCH_SCHEMA))
    day = lambda month: datetime.date(2014, month, 1)
    assert sorted(map(tuple, out.collect())) == [
        (day(7), "DE", 2, 2, 7, 1.0), (day(8), "DE", 2, 0, 7, 1.0), (day(9), "DE", 2, 0, 7, 1.0),
        (day(10), "US", 2, 1, 11, 1.0)]


def test_change_feed_publishes_each_batch_once(spark, tables):
    records, batches = tables
    root = _root("feed")
    first = publish_changes(spark, records, batches.where("batch_id = 10"), root)
    assert sorted((r.id, r.change) for r in first.collect()) == [(i, "insert") for i in (1, 2, 3, 4)]
    for _ in range(2):
        feed = publish_changes(spark, records, batches, root)
        # Batch 12 repeats batch 10 and batch 13 holds an older row than batch 11: neither changes anything.
        assert sorted((r.batch_id, r.id, r.change, r.mnt_wines) for r in feed.where("batch_id > 10").collect()) == [
            (11, 1, "update", 99), (11, 5, "insert", 10)]
    at_once = publish_changes(spark, records, batches, _root("feed"))
    assert sorted(map(str, at_once.collect())) == sorted(map(str, feed.collect()))
