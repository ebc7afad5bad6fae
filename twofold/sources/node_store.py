"""Parquet storage for tree nodes. Trained forests store counts and derive statistics on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.sources.scratch import write_parquet_v2

# A node's bootstrap sample count per class, and each class's per-sample weight in that tree.
BOOTSTRAP_COLUMNS = ("n_0", "n_1", "weight_0", "weight_1")

_DERIVED_COLUMNS = {
    "right_no": "if(left_no < 0, -1L, left_no + 1)",
    "weight": "weight_0 * n_0 + weight_1 * n_1",
    "positive_share": "weight_1 * n_1 / greatest(weight, 1e-300D)",
    "impurity": "2 * positive_share * (1 - positive_share)",
    "leaf_value": "if(feature_no < 0, positive_share, 0D)",
}


def write_nodes(nodes: DataFrame, path: str) -> None:
    """Write a node table, omitting any columns that :func:`read_nodes` can derive."""
    if set(BOOTSTRAP_COLUMNS) <= set(nodes.columns):
        nodes = nodes.drop(*_DERIVED_COLUMNS).withColumn(
            "left_no", F.expr("nullif(left_no, -1)")
        )
    write_parquet_v2(nodes, path)


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the node table at ``path``, restoring any derived columns."""
    nodes = spark.read.parquet(path)
    if set(BOOTSTRAP_COLUMNS) <= set(nodes.columns):
        for name, expression in {
            "left_no": "coalesce(left_no, -1L)",
            **_DERIVED_COLUMNS,
        }.items():
            nodes = nodes.withColumn(name, F.expr(expression))
    return nodes
