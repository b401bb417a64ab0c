from pyspark.sql import functions as F

from bucketry.operators import inventory
from tests.oracle import assert_matches_sql, duck


def test_dedupe_inventory_writes_partitioned_table(spark, sf001):
    df = inventory.dedupe_inventory_for_estate(spark, sf001)
    assert_matches_sql(df, inventory.DEDUPE_INVENTORY_SQL, sf001)
    assert "snapshot_date=" in df.inputFiles()[0]


def test_inventory_snapshot_diff(spark, sf001):
    assert_matches_sql(
        inventory.inventory_snapshot_diff_for_estate(spark, sf001), inventory.INVENTORY_SNAPSHOT_DIFF_SQL, sf001
    )


def test_storage_growth(spark, sf001):
    assert_matches_sql(inventory.storage_growth_for_estate(spark, sf001), inventory.STORAGE_GROWTH_SQL, sf001)


def test_storage_by_class(spark, sf001):
    assert_matches_sql(inventory.storage_by_class_for_estate(spark, sf001), inventory.STORAGE_BY_CLASS_SQL, sf001)


def test_inventory_vs_objects(spark, sf001):
    assert_matches_sql(
        inventory.inventory_vs_objects_for_estate(spark, sf001), inventory.INVENTORY_VS_OBJECTS_SQL, sf001
    )


def test_merge_inventory_events(spark, sf001):
    assert_matches_sql(
        inventory.merge_inventory_events_for_estate(spark, sf001), inventory.MERGE_INVENTORY_EVENTS_SQL, sf001
    )


def test_upsert_is_repeatable_and_touches_only_changed_buckets(spark, sf001, scratch_dir):
    import datetime as dt

    table = f"{scratch_dir}/inventory"
    base = inventory.report(spark.read.parquet(f"{sf001}/inventory.parquet"), inventory.PREVIOUS_REPORT)
    inventory.write_partitioned(base.select("bucket", "key", "size", "etag", "last_modified"), table, "bucket")
    events = spark.read.parquet(f"{sf001}/object_events.parquet")
    since = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    once = sorted(inventory.upsert_inventory(table, events, since).collect())
    twice = sorted(inventory.upsert_inventory(table, events, since).collect())
    assert once == twice
    # Made-up notification that removes every object of one bucket.
    keys = [r.key for r in spark.read.parquet(table).where("bucket = 'scratch-fill'").collect()]
    gone = spark.createDataFrame(
        [(9_000_000 + i, "scratch-fill", k, "ObjectRemoved:Delete", dt.datetime(2026, 12, 5), dt.datetime(2026, 12, 5), None, None, "F" * 20)
         for i, k in enumerate(keys)],
        events.schema,
    )
    after = inventory.upsert_inventory(table, gone, since)
    assert after.where("bucket = 'scratch-fill'").count() == 0
    assert after.where("bucket <> 'scratch-fill'").count() == len([r for r in twice if r.bucket != "scratch-fill"])


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    got = {r.bucket: r.approx_keys for r in inventory.approx_distinct_keys_for_estate(spark, sf001).collect()}
    exact = dict(duck(sf001).sql("SELECT bucket, count(DISTINCT key) FROM inventory GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n, b


def test_write_inventory_snapshot_restart_replaces_partitions(spark, sf001, scratch_dir):
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    path = f"{scratch_dir}/snapshot"
    first = inventory.write_inventory_snapshot(objects, path).collect()
    # A rerun over one bucket only replaces that bucket's partition and keeps the others.
    inventory.write_inventory_snapshot(objects.where(F.col("bucket") == "landing-raw"), path)
    again = inventory.write_inventory_snapshot(objects, path)
    assert sorted(first) == sorted(again.collect())
    assert_matches_sql(again, inventory.WRITE_INVENTORY_SNAPSHOT_SQL, sf001)


def test_inventory_vs_objects_finds_each_issue(spark):
    import datetime as dt

    day = dt.date(2026, 12, 1)
    t = dt.datetime(2026, 11, 30)
    # Made-up report rows: a redelivered row with a null size, a wrong size, and a deleted object.
    inv = spark.createDataFrame(
        [
            (day, "b", "same", 3, t, "e1", "STANDARD"),
            (day, "b", "same", None, t, None, None),
            (day, "b", "resized", 5, t, "e2", "STANDARD"),
            (day, "b", "unknown", None, t, None, None),
            (day, "b", "gone", 7, t, "e3", "STANDARD"),
            (dt.date(2026, 11, 1), "b", "old-only", 1, t, "e4", "STANDARD"),
        ],
        "snapshot_date date, bucket string, key string, size bigint, last_modified timestamp, etag string, storage_class string",
    )
    objs = spark.createDataFrame(
        [("b", "same", b"abc"), ("b", "resized", b"abcdef"), ("b", "unknown", b"xy"), ("b", "new", b"z")],
        "bucket string, key string, content binary",
    )
    got = {(r.key, r.issue, r.inventory_size, r.store_size) for r in inventory.inventory_vs_objects(inv, objs, day).collect()}
    assert got == {
        ("resized", "size_differs", 5, 6),
        ("gone", "not_in_store", 7, None),
        ("new", "not_in_inventory", None, 1),
    }
