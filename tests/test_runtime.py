"""Test shared directories, broadcast size checks and temporary session settings."""

from unittest.mock import Mock

import pytest

from driftscope import runtime
from tests.support import get_physical_plan


def test_checkpoints_and_default_outputs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in runtime.get_shared_dir(spark)
    first_path, second_path = (
        runtime.resolve_output_path(spark, None, "table") for _ in range(2)
    )
    assert checkpoint_dir in first_path and first_path != second_path


def test_cluster_requires_configured_shared_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": "yarn",
        }
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_only_tables_measured_as_small_are_broadcast(spark):
    def get_join_plan(value_expr: str) -> str:
        table = runtime.store(
            spark.range(40).selectExpr("id", f"{value_expr} AS value")
        )
        return get_physical_plan(table.attach(spark.range(10**9), ["id"]))

    assert "BroadcastHashJoin" in get_join_plan("repeat('x', 1000)")
    assert "BroadcastHashJoin" not in get_join_plan("repeat('x', 1000000)")
    assert "BroadcastHashJoin" not in get_join_plan(
        "array_repeat(array_repeat(id, 400), 400)"
    )


def test_session_settings_are_restored_after_failure(spark):
    with pytest.raises(InterruptedError), runtime.session_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise InterruptedError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
