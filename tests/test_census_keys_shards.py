import math

from pyspark.sql import functions as F

from bucketry.operators import census, keys, shards
from tests.oracle import assert_matches_sql, duck


def test_bucket_totals(spark, sf001):
    n = assert_matches_sql(census.bucket_totals_for_estate(spark, sf001), census.BUCKET_TOTALS_SQL, sf001)
    assert n == 16


def test_bytes_by_prefix(spark, sf001):
    assert_matches_sql(census.bytes_by_prefix_for_estate(spark, sf001), census.BYTES_BY_PREFIX_SQL, sf001)


def test_top_largest_objects(spark, sf001):
    assert_matches_sql(census.top_largest_objects_for_estate(spark, sf001), census.TOP_LARGEST_OBJECTS_SQL, sf001)


def test_top_largest_plans_a_partial_group_limit(spark, sf001):
    plan = census.top_largest_objects_for_estate(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_metadata_key_census(spark, sf001):
    assert_matches_sql(
        census.metadata_key_census_for_estate(spark, sf001), census.METADATA_KEY_CENSUS_SQL, sf001
    )


def test_approx_size_quantiles_ranks(spark, sf001):
    got = {r.bucket: r for r in census.approx_size_quantiles_for_estate(spark, sf001).collect()}
    con = duck(sf001)
    sizes = {}
    for bucket, size in con.sql("SELECT bucket, octet_length(content) FROM objects").fetchall():
        sizes.setdefault(bucket, []).append(size)
    assert set(got) == set(sizes)
    for bucket, values in sizes.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[bucket], name)
            ranks = [i + 1 for i, s in enumerate(values) if s == v]
            assert ranks, (bucket, name, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (bucket, name)


def test_case_collisions(spark, sf001):
    assert_matches_sql(keys.case_collisions_for_estate(spark, sf001), keys.CASE_COLLISIONS_SQL, sf001)


def test_case_fold_matches_python_lower(spark, sf001):
    rows = keys.case_collisions_for_estate(spark, sf001).collect()
    for r in rows:
        assert r.folded == r.key.lower()


def test_normalization_collisions(spark, sf001):
    assert_matches_sql(
        keys.normalization_collisions_for_estate(spark, sf001), keys.NORMALIZATION_COLLISIONS_SQL, sf001
    )


def test_filesystem_key_check(spark, sf001):
    assert_matches_sql(keys.filesystem_key_check_for_estate(spark, sf001), keys.FILESYSTEM_KEY_CHECK_SQL, sf001)


def test_filesystem_key_rules(spark):
    df = spark.createDataFrame(
        [("b", k) for k in ["/abs", "aa//b", "a/", "x/./y", "../x", "a", "a/b", "a/b/c", "ok.txt", "a b"]],
        "bucket string, key string",
    ).withColumn("content", F.lit(b"").cast("binary"))
    got = {r.key: r.reason for r in keys.filesystem_key_check(df).collect()}
    assert got == {
        "/abs": "absolute",
        "aa//b": "empty_segment",
        "a/": "empty_segment",
        "x/./y": "dot_segment",
        "../x": "dot_segment",
        "a": "file_dir_clash",
        "a/b": "file_dir_clash",
    }


def test_hot_prefixes(spark, sf001):
    assert_matches_sql(shards.hot_prefixes_for_estate(spark, sf001), shards.HOT_PREFIXES_SQL, sf001)


def test_partition_plan(spark, sf001):
    n = assert_matches_sql(shards.partition_plan_for_estate(spark, sf001), shards.PARTITION_PLAN_SQL, sf001)
    assert n == 4900


def _brute_force_shards(all_keys, target):
    t = max(1, math.ceil(len(all_keys) / target))
    out = {}
    work = sorted({k[0] for k in all_keys})
    while work:
        p = work.pop()
        under = [k for k in all_keys if k.startswith(p)]
        if len(under) <= t:
            out[(p, False)] = len(under)
            continue
        if p in all_keys:
            out[(p, True)] = 1
        work.extend(sorted({k[len(p)] for k in under if len(k) > len(p)} and {p + k[len(p)] for k in under if len(k) > len(p)}))
    return out


def test_balanced_shards_against_brute_force(spark, sf001):
    got = {(r.prefix, r.exact): r.objects for r in shards.balanced_shards_for_estate(spark, sf001).collect()}
    con = duck(sf001)
    all_keys = {k for (k,) in con.sql("SELECT DISTINCT key FROM objects WHERE bucket = 'landing-raw'").fetchall()}
    assert got == _brute_force_shards(all_keys, 200)
    assert sum(got.values()) == len(all_keys)


def test_balanced_shards_odd_keys(spark):
    # Made-up keys: a hot shared prefix, a key equal to a split prefix, and one-character keys.
    ks = ["in"] + [f"in/{i:04d}" for i in range(300)] + ["i", "x", "é1", "é2"] + [f"z{i}" for i in range(50)]
    df = spark.createDataFrame([(k,) for k in ks], "key string")
    got = {(r.prefix, r.exact): r.objects for r in shards.balanced_shards(df, target_shards=20).collect()}
    assert got == _brute_force_shards(set(ks), 20)


def test_collisions_on_made_up_keys(spark):
    # Made-up keys: case variants (ASCII and accented), and one text in composed and decomposed form.
    rows = [("b", "README.md"), ("b", "readme.md"), ("b", "ReadMe.md"), ("b", "Éa"), ("b", "éa"),
            ("b", "café"), ("b", "café"), ("b", "solo"), ("c", "readme.md")]
    df = spark.createDataFrame(rows, "bucket string, key string").withColumn("content", F.lit(b"").cast("binary"))
    cases = {(r.bucket, r.key): (r.folded, r.keys) for r in keys.case_collisions(df).collect()}
    assert cases == {
        ("b", "README.md"): ("readme.md", 3), ("b", "readme.md"): ("readme.md", 3), ("b", "ReadMe.md"): ("readme.md", 3),
        ("b", "Éa"): ("éa", 2), ("b", "éa"): ("éa", 2),
    }
    nfc = {(r.bucket, r.key): (r.nfc_key, r.keys) for r in keys.normalization_collisions(df).collect()}
    assert nfc == {("b", "café"): ("café", 2), ("b", "café"): ("café", 2)}


def test_collisions_at_larger_scale(spark):
    import os

    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_matches_sql(keys.case_collisions_for_estate(spark, sf01), keys.CASE_COLLISIONS_SQL, sf01)
    assert_matches_sql(keys.normalization_collisions_for_estate(spark, sf01), keys.NORMALIZATION_COLLISIONS_SQL, sf01)
