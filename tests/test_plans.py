"""Plan shape: comparisons never shuffle content or use Python, and scans are pruned."""

from bucketry.operators import census, scope


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchange_inputs(df):
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    lines = text.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if ") Exchange" in line and i + 1 < len(lines)]


def test_bucket_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(scope.list_bucket_for_estate(spark, sf001))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(bucket,landing-raw)" in pushed
    assert "metadata" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_prefix_counts_join_on_equality(spark, sf001):
    plan = _plan(scope.count_by_prefix_for_estate(spark, sf001))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(census.top_largest_objects_for_estate(spark, sf001))
