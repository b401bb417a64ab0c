import hashlib
import re
import zlib

from pyspark.sql import functions as F

from bucketry.functions.payload import payload, payload_bytes
from bucketry.operators import events, fill
from tests.oracle import assert_matches_sql, duck

# Expected payloads: (size, last four bytes as hex, MD5 of the whole object).
PAYLOAD_GOLDENS = [
    (4, "00000000", "f1d3ff8443297732862df21dc4e57262"),
    (5, "d202ef8d", "31fffeeb81c2beb4117e85a6aa0dc635"),
    (8, "8bb98613", "25f464972a25c7ceaebb6a81ee7aaec9"),
    (16, "9270c965", "f92ac18d4a74bef69642dc77a0581cde"),
    (260, "29058c73", "c498de3ed47cccfccf543f9cfe3b4119"),
    (1024, "f37a91a0", "b92a48885308afbf1aa933c0eace38c7"),
    (1048576, "0a66fcec", "b214100e2a89d622ca1073b2faadfc4d"),
]


def test_payload_goldens(spark):
    for size, trailer, digest in PAYLOAD_GOLDENS:
        row = spark.range(1).select(payload(size).alias("c")).first()
        assert bytes(row.c) == payload_bytes(size)
        assert bytes(row.c)[-4:].hex() == trailer
        assert hashlib.md5(bytes(row.c)).hexdigest() == digest


def test_small_sizes_rejected():
    import pytest

    for bad in (0, 1, 3, -5):
        with pytest.raises(ValueError):
            payload_bytes(bad)


def _listing(spark, keys):
    return spark.createDataFrame([(k, 0) for k in keys], "key string, size bigint")


def test_fill_quota_goldens(spark):
    cases = [
        ("all", 1000, [], 1, 4900),
        ("hex", 1000, [], 4, 1024),
        ("numeric", 100, [], 1, 100),
        ("numeric", 101, [], 2, 200),
        ("numeric", 0, [], 0, 0),
        ("numeric", 200, ["00a", "00b", "00c", "00d", "00e", "01a"], 2, 197),
    ]
    for style, count, keys, quota, created in cases:
        plan = fill.fill_plan(_listing(spark, keys), spark, style, count)
        assert {r.quota for r in plan.collect()} == {quota}
        assert plan.agg(F.sum("to_create")).first()[0] == created


def test_fill_plan(spark, sf001):
    n = assert_matches_sql(fill.fill_plan_for_estate(spark, sf001), fill.FILL_PLAN_SQL, sf001)
    assert n == 256


def test_generate_keys_rules(spark, sf001):
    keys = fill.generate_keys_for_estate(spark, sf001).collect()
    existing = {
        k for (k,) in duck(sf001).sql("SELECT DISTINCT key FROM objects WHERE bucket = 'scratch-fill'").fetchall()
    }
    plan = {r.prefix: r.to_create for r in fill.fill_plan(
        spark.read.parquet(f"{sf001}/objects.parquet").where("bucket = 'scratch-fill'").selectExpr("key", "0L as size"),
        spark, "all", 10000).collect()}
    per_prefix = {}
    for r in keys:
        assert r.key.startswith(r.prefix) and re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.key[2:])
        per_prefix[r.prefix] = per_prefix.get(r.prefix, 0) + 1
    assert per_prefix == {p: n for p, n in plan.items() if n > 0}
    assert len({r.key for r in keys}) == len(keys) and not ({r.key for r in keys} & existing)
    again = fill.generate_keys_for_estate(spark, sf001).collect()
    assert sorted(again) == sorted(keys)


def test_generate_keys_resumes_after_partial_run(spark):
    plan0 = fill.fill_plan(_listing(spark, []), spark, "numeric", 300)
    first = [r.key for r in fill.generate_keys(plan0, _listing(spark, []), seed="s").collect()]
    assert len(first) == 300
    # A partial run wrote every other key; the rerun proposes exactly the rest.
    written = first[::2]
    plan1 = fill.fill_plan(_listing(spark, written), spark, "numeric", 300)
    rest = [r.key for r in fill.generate_keys(plan1, _listing(spark, written), seed="s").collect()]
    assert sorted(rest) == sorted(set(first) - set(written))


def test_verify_fill_checksums(spark, sf001):
    got = {r.key: r for r in fill.verify_fill_checksums_for_estate(spark, sf001).collect()}
    rows = duck(sf001).sql("SELECT key, content FROM objects WHERE bucket = 'scratch-fill'").fetchall()
    assert len(got) == len(rows)
    for key, content in rows:
        r = got[key]
        assert r.size == len(content)
        if len(content) >= 4:
            assert r.stored_crc == int.from_bytes(content[-4:], "big")
            assert r.computed_crc == zlib.crc32(content[:-4])
            body = content[:-4]
            assert r.pattern_ok == all(b == i % 256 for i, b in enumerate(body))
        else:
            assert r.stored_crc is None and r.computed_crc is None
        assert r.ok == (len(content) >= 4 and r.stored_crc == r.computed_crc and r.pattern_ok)
    assert any(r.ok for r in got.values())


def test_verify_detects_damage(spark):
    good = payload_bytes(300)
    # Made-up damaged objects: a flipped trailer bit, a broken pattern byte, a short object.
    bad_trailer = good[:-1] + bytes([good[-1] ^ 1])
    bad_body = good[:10] + b"\xff" + good[11:]
    df = spark.createDataFrame(
        [("good", good), ("trailer", bad_trailer), ("body", bad_body), ("short", b"ab"), ("empty", b"")],
        "key string, content binary",
    )
    got = {r.key: r for r in fill.verify_fill_checksums(df).collect()}
    assert got["good"].ok and got["good"].pattern_ok
    assert not got["trailer"].ok and got["trailer"].pattern_ok
    assert not got["body"].ok and not got["body"].pattern_ok
    assert not got["short"].ok and got["short"].stored_crc is None
    assert not got["empty"].ok and got["empty"].size == 0


def test_replication_lag(spark, sf001):
    assert_matches_sql(events.replication_lag_for_estate(spark, sf001), events.REPLICATION_LAG_SQL, sf001)


def test_late_events_batch(spark, sf001):
    df = events.late_events(spark.read.parquet(f"{sf001}/object_events.parquet"))
    assert_matches_sql(df, events.LATE_EVENTS_SQL, sf001)


def test_quota_is_64_bit():
    assert fill.quota_for(2**31 + 5, 4900) == (2**31 + 5 + 4899) // 4900
    assert fill.quota_for(2**40, 100) == (2**40 + 99) // 100
    assert fill.quota_for(-3, 100) == 0


def test_generate_payloads_rows(spark):
    keys = spark.createDataFrame([("a1",), ("b2",)], "key string")
    rows = fill.generate_payloads(keys, 300).collect()
    assert {bytes(r.content) for r in rows} == {payload_bytes(300)} and all(r.metadata == {} for r in rows)
