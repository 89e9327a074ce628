"""Helpers for inspecting which physical operators share a stage in a job's checkpointed DataFrames."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def capture_materialized_frames(spark: SparkSession, monkeypatch) -> list[DataFrame]:
    """Patch ``DataFrame.checkpoint`` to append each checkpointed DataFrame to the returned list."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        captured_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return captured_dfs


def get_stages(df: DataFrame) -> list[list]:
    """Group an executed DataFrame's physical operators by stage, final stage first. Each exchange starts a group."""
    stages = [[]]

    def visit(node, stage: list) -> None:
        if node.nodeName().endswith("Exchange"):
            stages.append(stage := [])
        stage.append(node)
        for child in _iter_children(node):
            visit(child, stage)

    visit(df._jdf.queryExecution().executedPlan(), stages[0])
    return stages


def find_nodes_by_name(stage: list, name: str) -> list:
    return [node for node in stage if node.nodeName() == name]


def _iter_children(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield node.executedPlan()
    elif node.nodeName().endswith("QueryStage"):
        yield node.plan()
    else:
        children = node.children()
        yield from (children.apply(index) for index in range(children.size()))
