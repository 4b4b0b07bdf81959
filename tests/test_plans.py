"""Physical plans: no Python evaluation or cartesian product in the jobs,
pruned scans, and bounded top-k operators."""

import os

import pytest
from pyspark.sql import functions as F

from filmlens.operators import linking
from filmlens.plans import queries as q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["curated_table", "metrics_per_genre",
                                  "curate_stage_counts", "link_title_year"])
def test_no_python_or_cartesian(spark, root, name):
    p = plan(getattr(q, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_scan_reads_only_needed_columns(spark, root):
    p = plan(q.curated_table(spark, root))
    assert "overview" not in p and "production_companies" not in p and "description" not in p


def test_top_revenue_is_a_bounded_top_k(spark, root):
    p = q.dashboard_default_top_revenue(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in p


def test_dedupe_limits_before_the_shuffle(spark, root):
    df = q.curated_table(spark, root)
    df._jdf.queryExecution().toString()
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p


def test_pairs_of_a_hot_key_are_whole_and_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 50)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        key = F.when(F.col("id") < 300, "hot").when(F.col("id") < 310, F.col("id").cast("string")).alias("title_key")
        left = spark.range(320).select(F.col("id").alias("catalog_id"), key)
        right = spark.range(320).select(F.col("id").alias("rating_id"), key)
        pairs = linking.link_pairs(left, right, ["title_key"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {(a, b) for a in range(300) for b in range(300)} | {(a, a) for a in range(300, 310)}
    assert len(pairs) == len(expected) and {(r.catalog_id, r.rating_id) for r in pairs} == expected
    assert len({r.task for r in pairs if r.title_key == "hot"}) > 3
