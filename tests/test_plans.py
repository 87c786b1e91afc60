"""Tests for the physical plan properties and cluster configuration that jobs need to scale."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan
from tillworks.operators.joins import find_hot_keys, skew_aware_left_join, lookup_join
from tillworks.reports.metrics import gross_profit
from tillworks.reports.products import top_products_per_category
from tillworks.session import configure_session
from tillworks.sources.scratch import get_checkpoint_folder


def test_scans_use_predicate_pushdown_and_column_pruning(spark, settings, messy):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = [
        line
        for line in physical_plan(gross_profit(spark, messy)).splitlines()
        if "FileScan" in line
    ]

    assert len(scans) == 3
    assert all("(created_at," in scan.split("PushedFilters")[1] for scan in scans)
    assert not any("status" in scan or "shipped_at" in scan for scan in scans)


@pytest.fixture
def tiny_cluster(settings):
    """Disable automatic broadcast joins and lower the AQE skew thresholds to a few kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_lookup_join_lets_aqe_split_hot_key(spark, tiny_cluster):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    skewed_df = (
        configure_session(spark)
        .range(0, 60_000, numPartitions=8)
        .select(join_key, F.xxhash64("id").alias("payload"))
    )
    lookup_df = skewed_df.groupBy("key").count()
    plans = []
    for joined_df in (
        skewed_df.join(lookup_df, "key", "left"),
        lookup_join(skewed_df, lookup_df, "key"),
    ):
        aggregated_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
        aggregated_df.collect()
        plans.append(physical_plan(aggregated_df))

    assert ["skew=true" in plan for plan in plans] == [False, True]


def test_skew_aware_left_join_lets_aqe_split_right_side_hot_key(
    spark, tiny_cluster, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.joins.ONE_TASK_BYTES", 1000)
    monkeypatch.setattr("tillworks.operators.joins.ONE_TASK_ROWS", 1000)
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    right_df = (
        configure_session(spark)
        .range(0, 60_000, numPartitions=8)
        .select(join_key, F.xxhash64("id").alias("payload"))
    )
    left_df = spark.createDataFrame([(0,), (1,), (-1,), (None,)], "key long")
    baseline_df = left_df.join(right_df, "key", "left")
    skew_aware_df = skew_aware_left_join(
        left_df, right_df, "key", [*find_hot_keys(right_df, "key"), -1]
    )

    assert Counter(skew_aware_df.collect()) == Counter(baseline_df.collect())
    assert [
        "skew=true" in physical_plan(joined_df)
        for joined_df in (baseline_df, skew_aware_df)
    ] == [False, True]


def test_top_products_are_limited_before_the_shuffle(spark, messy):
    assert "row_number(), 5, Partial" in physical_plan(
        top_products_per_category(spark, messy)
    )


def test_configure_session_preserves_caller_settings(spark):
    assert (
        configure_session(spark).conf.get("spark.sql.session.timeZone")
        == "Pacific/Chatham"
    )


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
