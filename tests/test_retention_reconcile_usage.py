"""Retention, two-way sync and storage usage on small made-up buckets, and usage against SQL."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bucketry.operators import usage
from bucketry.reconcile import newest_changes
from bucketry.retention import expired_objects
from tests.oracle import assert_matches_sql

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2026, 9, n, tzinfo=UTC)


def test_storage_usage(spark, sf001):
    assert assert_matches_sql(usage.storage_usage_for_estate(spark, sf001), usage.STORAGE_USAGE_SQL, sf001)


def test_usage_counts_what_came_and_went(spark):
    report = spark.createDataFrame([(dt.date(2026, 9, 1), "b", "kept", 10), (dt.date(2026, 9, 1), "b", "kept", None)], "snapshot_date date, bucket string, key string, size bigint")
    events = [
        (3, "b", "brief", "ObjectRemoved:Delete", day(5), "3", None), (1, "b", "brief", "ObjectCreated:Put", day(3), "1", 100),
        (1, "b", "brief", "ObjectCreated:Put", day(3), "1", 100), (4, "c", "gone", "ObjectRemoved:Delete", day(9), "1", None),
    ]
    changes = spark.createDataFrame(events, "event_id bigint, bucket string, key string, event_type string, event_time timestamp, sequencer string, size bigint")
    got = usage.storage_usage(report, changes, dt.date(2026, 9, 1), dt.date(2026, 10, 11)).collect()
    assert {(r.bucket, r.month.month): r.byte_days for r in got} == {("b", 9): 300 + 200, ("b", 10): 100, ("c", 9): 0, ("c", 10): 0}


@pytest.mark.parametrize(
    ("metadata", "expires"),
    [
        ({"Retention": " 3d "}, 4), ({"retention": "003D"}, 4), ({"retention": "0y"}, 1), ({"retention": "1y"}, None), ({"retention": "3d\n"}, None),
        ({"retention": "3 d"}, None), ({"retention": "d"}, None), ({"retention": "9" * 50 + "d"}, None), ({"retention": "٣d"}, None),
        ({"retention": "2d", "RETENTION": "5d"}, 6), ({"retention": "2d", "RETENTION": "forever"}, None), ({"retention": None}, None), ({"other": "1d"}, None), ({}, None), (None, None),
    ],
)
def test_retention_times(spark, metadata, expires):
    row = spark.createDataFrame([("b", "k", 1, day(1), metadata)], "bucket string, key string, size bigint, last_modified timestamp, metadata map<string,string>")
    got = [r.at for r in expired_objects(row, day(20)).select(F.unix_seconds("expires_at").alias("at")).collect()]
    assert got == ([day(expires).timestamp()] if expires else [])


HERE = {"same": (b"s", 1), "newer here": (b"h", 5), "newer there": (b"h", 1), "tie": (b"h", 3), "removed there": (b"h", 2), "added here": (b"h", 1), "written after removal": (b"h", 9), "é": (b"out of scope", 1)}
THERE = {"same": (b"s", 4), "newer here": (b"there", 2), "newer there": (b"there", 3), "tie": (b"there", 3)}
REMOVED_THERE = {"removed there": 4, "written after removal": 4, "gone on both sides": 4}


def changes_between(spark, here, there):
    rows = [(bucket, key, len(c), c.hex(), day(at)) for bucket, held in (("a", here), ("b", there)) for key, (c, at) in held.items()]
    listing = spark.createDataFrame(rows, "bucket string, key string, size bigint, digest string, last_modified timestamp")
    events = spark.createDataFrame([("b", key, "ObjectRemoved:Delete", day(at)) for key, at in REMOVED_THERE.items()], "bucket string, key string, event_type string, event_time timestamp")
    return newest_changes(listing, events, spark.createDataFrame([("a", "b")], "origin string, replica string"))
