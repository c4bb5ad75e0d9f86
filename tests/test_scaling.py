"""Scalability tests: data skew, broadcast limits, shared storage and physical plans."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, sqrt, when

from skywake.catalog import discover_queries
from skywake.operators.components import connected_components
from skywake.operators.skew import SALT_COLUMN, HotKeys, fits_broadcast, lookup_join
from skywake.session import Limits, run_concurrently
from skywake.sources.workspace import (
    checkpoint_reliably,
    scratch_tables,
    get_checkpoint_dir,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def skewed_df(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 0 and some have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 > 0, col("id"))
    return spark.range(3000).withColumn("key", key)


def test_salting_distributes_hot_key_evenly(tight_spark):
    df = skewed_df(tight_spark)
    salt_counts_df = (
        HotKeys.find(df, ["key"]).scatter(df).groupBy("key", SALT_COLUMN).count()
    )
    assert (
        salt_counts_df.agg(F.max("count")).first()[0]
        <= 2 * Limits.of(tight_spark).task_rows
    )


def test_hot_key_smaller_than_its_hash_bucket_is_salted_in_large_table(tight_spark):
    key = when(col("id") < 300, 0).otherwise(col("id"))
    df = tight_spark.range(6000).withColumn("key", key)
    hot_keys = HotKeys.find(df, ["key"], slots=4)
    salt_counts_df = hot_keys.scatter(df).groupBy("key", SALT_COLUMN).count()
    assert (
        salt_counts_df.agg(F.max("count")).first()[0]
        <= 2 * Limits.of(tight_spark).task_rows
    )
    assert hot_keys.split(df)[1].count() == 300
    lookup_df = tight_spark.range(0, 900, 3).select(col("id").alias("key"), F.hex("id"))
    assert_same_rows(
        hot_keys.join(df, lookup_df, "left"), df.join(lookup_df, ["key"], "left")
    )


def test_selects_most_frequent_keys_when_hot_keys_exceed_limit(tight_spark):
    df = tight_spark.range(40**2).withColumn("key", floor(sqrt("id")))
    _, hot_df = HotKeys.find(df, ["key"], slots=4).split(df)
    assert_same_rows(hot_df.select("key").distinct(), [(36,), (37,), (38,), (39,)])


def test_uses_salted_join_when_lookup_is_too_large_to_broadcast(tight_spark, plan_of):
    df = skewed_df(tight_spark)
    lookup_df = tight_spark.range(900).select(
        (col("id") % 600).cast("int").alias("key"), F.hex("id")
    )
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert SALT_COLUMN in plan_of(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, ["key"], "left"))


def test_broadcast_limit_counts_bytes_not_rows(tight_spark):
    assert fits_broadcast(tight_spark.range(20))
    assert not fits_broadcast(tight_spark.range(1).select(array(lit("x" * 5000))))


def test_connected_components_labels_chain_and_star_graphs_by_contraction(tight_spark):
    nodes = random.Random(9).sample(range(-500, 500), 500)
    chain = nodes[:300]
    star = nodes[300:499]
    singleton = nodes[499:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(singleton * 2),
    ]
    labels_df = connected_components(
        tight_spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, singleton)
        for node in component
    ]
    assert_same_rows(labels_df, expected)


def test_checkpoints_are_reliable_and_use_shared_directory(spark):
    assert (
        b"ReliableCheckpointRDD"
        in checkpoint_reliably(spark.range(3)).rdd.toDebugString()
    )
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    original_conf = dict(spark.conf.getAll)
    with pytest.raises(OSError), scratch_tables(spark) as materialize:
        data_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert data_file.exists() and data_file.parents[2] == Path(
            get_checkpoint_dir(spark)
        )
        raise OSError("made-up outage")
    assert not data_file.parents[1].exists() and data_file.parents[2].exists()
    assert original_conf.items() <= spark.conf.getAll.items()


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_concurrent_writes_inherit_job_group_and_propagate_errors(spark):
    sc, job_groups = spark.sparkContext, []

    def record_job_group() -> None:
        job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "stream")
    with pytest.raises(OSError):
        run_concurrently(spark, Mock(side_effect=OSError), record_job_group)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["stream"]


@pytest.mark.parametrize(
    "name, shuffles, python_steps",
    [
        ("address_by_rule", 0, 0),
        ("address_by_cell_lookup", 0, 0),
        ("velocity_stats_per_second", 1, 0),
        ("velocity_minute_window", 1, 0),
        ("velocity_outliers", 1, 0),
        ("velocity_rollup", 2, 0),
        ("close_event_pairs", 2, 0),
        ("track_legs", 2, 0),
        ("nearest_five_ranked", 1, 1),
    ],
)
def test_plans_have_no_unnecessary_shuffles_or_python_operators(
    spark, sample_tables, plan_of, name, shuffles, python_steps
):
    plan = plan_of(discover_queries()[name](spark, sample_tables))
    assert plan.count(" Exchange ") <= shuffles
    assert (
        sum(map(plan.count, ["MapInArrow", "EvalPython", "InPandas"])) == python_steps
    )
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables, plan_of):
    plan = plan_of(
        discover_queries()["velocity_stats_per_second"](spark, sample_tables),
        "formatted",
    )
    assert "IsNotNull(plane_id)" in plan and "LessThanOrEqual(velocity," in plan
    assert "arrived_at" not in plan and "position_id" not in plan
