"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, when, xxhash64

from tests.support import settings
from tillwatch.catalog import discover_queries
from tillwatch.operators import joins

QUERIES = discover_queries()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name",
    ["screen_snapshot", "threshold_sweep", "card_velocity", "fraud_near_postcode"],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, awkward_dir, name):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir))
    assert not [
        node
        for node in ("Python", "InArrow", "CartesianProduct", "NestedLoop")
        if node in plan
    ]


def test_control_limits_prunes_columns_and_rows_before_single_shuffle(spark, data_dir):
    plan = get_query_plan(QUERIES["control_limits"](spark, data_dir))
    assert "EqualTo(status,GENUINE)" in plan and "pos_id" not in plan
    assert "row_number(), 10, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_filters_on_decoded_fields_do_not_reparse_json(spark, data_dir):
    verdicts_df = QUERIES["screen_snapshot"](spark, data_dir)
    assert get_query_plan(verdicts_df.filter("status = 'FRAUD'")).count(
        "from_json"
    ) == get_query_plan(verdicts_df).count("from_json")


def test_lookup_join_broadcasts_small_table_and_otherwise_uses_skew_join(
    spark, monkeypatch
):
    key = when(xxhash64("id") > 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("filler")
    )
    lookup_df = spark.range(500).groupBy(col("id").alias("key")).count()
    assert "BroadcastHashJoin" in get_query_plan(
        joins.lookup_join(skewed_df, lookup_df, "key")
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup_join(skewed_df, lookup_df, "key")
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in get_query_plan(joined_df)
