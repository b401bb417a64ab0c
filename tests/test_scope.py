from pyspark.sql import functions as F

from bucketry.functions.keyspace import STYLES, filter_by_prefix, prefix_table
from bucketry.operators import scope
from tests.oracle import assert_matches_sql

# Which styles see each edge key at length two.
EDGE_KEYS = {
    "00": {"numeric", "hex", "alphanumerics", "all"},
    "ab.txt": {"hex", "letters", "alphanumerics", "nonnumeric", "all"},
    "AB.txt": {"letters", "alphanumerics", "nonnumeric", "all"},
    "a1.txt": {"hex", "alphanumerics", "all"},
    "cd/e/f g%20.txt": {"hex", "letters", "alphanumerics", "nonnumeric", "all"},
    "_a.txt": {"nonnumeric", "all"},
    ".a.txt": {"nonnumeric", "all"},
    "*(x": {"nonnumeric", "all"},
    "'-x": {"nonnumeric", "all"},
    "z": set(),
    "a/b.txt": set(),
    "a b": set(),
    "éa.txt": set(),
}


def test_edge_keys_per_style(spark):
    df = spark.createDataFrame([(k,) for k in EDGE_KEYS], "key string")
    for style in STYLES:
        seen = {r.key for r in filter_by_prefix(df, style).collect()}
        assert seen == {k for k, s in EDGE_KEYS.items() if style in s}, style


def test_prefix_table_order_and_size(spark):
    sizes = {"numeric": 100, "letters": 2704, "hex": 256, "alphanumerics": 3844, "all": 4900, "nonnumeric": 3600}
    for style, n in sizes.items():
        assert prefix_table(spark, style).count() == n
    first = [r.prefix for r in prefix_table(spark, "numeric").orderBy("ordinal").limit(12).collect()]
    assert first == ["00", "10", "20", "30", "40", "50", "60", "70", "80", "90", "01", "11"]
    assert prefix_table(spark, "all").where(F.col("ordinal") == 4899).first().prefix == "))"


def test_keys_by_style(spark, sf001):
    assert_matches_sql(scope.keys_by_style_for_estate(spark, sf001), scope.KEYS_BY_STYLE_SQL, sf001)


def test_prefix_coverage(spark, sf001):
    assert_matches_sql(scope.prefix_coverage_for_estate(spark, sf001), scope.PREFIX_COVERAGE_SQL, sf001)


def test_out_of_scope_keys(spark, sf001):
    assert_matches_sql(scope.out_of_scope_keys_for_estate(spark, sf001), scope.OUT_OF_SCOPE_KEYS_SQL, sf001)


def test_empty_objects(spark, sf001):
    assert_matches_sql(scope.empty_objects_for_estate(spark, sf001), scope.EMPTY_OBJECTS_SQL, sf001)


def test_count_objects(spark, sf001):
    n = assert_matches_sql(scope.count_objects_for_estate(spark, sf001), scope.COUNT_OBJECTS_SQL, sf001)
    assert n == 16 * 6


def test_count_by_prefix(spark, sf001):
    n = assert_matches_sql(scope.count_by_prefix_for_estate(spark, sf001), scope.COUNT_BY_PREFIX_SQL, sf001)
    assert n == 4900


def test_list_bucket(spark, sf001):
    assert_matches_sql(scope.list_bucket_for_estate(spark, sf001), scope.LIST_BUCKET_SQL, sf001)


def test_list_bucket_summary(spark, sf001):
    assert_matches_sql(scope.list_bucket_summary_for_estate(spark, sf001), scope.LIST_BUCKET_SUMMARY_SQL, sf001)


def test_list_objects(spark, sf001):
    assert_matches_sql(scope.list_objects_for_estate(spark, sf001), scope.LIST_OBJECTS_SQL, sf001)
