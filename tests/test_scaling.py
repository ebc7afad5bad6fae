"""Test scalability safeguards: bounded group sizes, size checks and pruned scans."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from twofold.errors import TooLargeError
from twofold.operators import ordering
from twofold.operators.batch_sums import sum_over_batches
from twofold.operators.joins import skew_join
from twofold.queries import evaluation, scoring
from twofold.runtime import collect_bounded, materialize, output_folder, shared_root


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data where a third of the rows have a null key and tightly clustered values."""
    return spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 50) AS key",
        "if(id % 3 = 0, 0.5D + id * 1e-15D, id / 30000D) AS value",
        "xxhash64(id) AS draw",
        "md5(string(id)) AS text",
    )


@pytest.mark.parametrize("order", ["value", "draw", "text"])
def test_hot_key_running_totals_are_exact_with_small_buckets(skewed, order):
    bucketed = {
        "value": lambda: ordering.bucket_by_value(skewed, "value"),
        "draw": lambda: ordering.bucket_by_hash(skewed, "draw"),
        "text": lambda: ordering.bucket_by_range(skewed, ["text"]),
    }[order]()
    rows = (
        ordering.with_running_totals(bucketed, ["key"], [order], ["id"])
        .toPandas()
        .sort_values(order)
    )
    groups = rows.groupby("key", dropna=False).id
    assert rows.id_running.equals(groups.cumsum()) and rows.id_total.equals(
        groups.transform("sum")
    )
    assert (
        rows.groupby(["key", ordering.BUCKET_COLUMN], dropna=False).size().max()
        < len(rows) / 12
    )


def test_next_value_wraps_around_within_each_group(skewed):
    bucketed = ordering.bucket_by_hash(skewed, "draw")
    rows = ordering.with_next_value(
        bucketed, ["key"], ["draw"], "id", wrap=True
    ).toPandas()
    for _, group in rows.sort_values("draw").groupby("key", dropna=False):
        assert list(group.following) == list(np.roll(group.id, -1))
        assert list(np.flatnonzero(group.is_first)) == [0]


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_without_broadcast_matches_regular_join(
    spark, skewed, as_if_large, how
):
    df = skewed.selectExpr("id", "if(id % 6 = 0, 7, key) AS key")
    lookup_df = spark.range(40).selectExpr("id AS key", "id * id AS square")
    expected = df.join(lookup_df, "key", how).sort("id").collect()
    assert skew_join(df, lookup_df, ["key"], how).sort("id").collect() == expected


def test_multi_stage_aggregation_merges_partial_sums(spark, as_if_large):
    def aggregate_batch(batch):
        ids = batch["id"].to_numpy()
        for key in np.unique(ids // 400):
            yield int(key), np.array([(ids // 400 == key).sum(), 0.5])

    sums = sum_over_batches(spark.range(0, 1000, 1, 10), aggregate_batch)
    assert [list(sums[key]) for key in sorted(sums)] == [[400, 2], [400, 2], [200, 1]]


def test_collect_bounded_raises_when_limit_exceeded(spark):
    with pytest.raises(TooLargeError, match="more than 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_checkpoints_and_outputs_use_shared_root(spark):
    materialized_df = materialize(spark.range(3).select(F.expr("uuid()")))
    assert materialized_df.collect() == materialized_df.select("*").collect()
    assert shared_root(spark) in spark.sparkContext.getCheckpointDir()
    assert output_folder(spark, None, "job").startswith(shared_root(spark))


def test_metrics_use_column_pruning_and_predicate_pushdown(spark, small_tables, capsys):
    plan = get_query_plan(evaluation.label_metrics(spark, small_tables), capsys)
    assert "ReadSchema: struct<run_id:bigint,label:int,prediction:int>" in plan
    assert re.search(r"PushedFilters: .*In\(label", plan)


def test_linear_scoring_avoids_python_udfs_and_prunes_columns(
    spark, small_tables, capsys
):
    plan = get_query_plan(scoring.score_linear_models(spark, small_tables), capsys)
    assert "Python" not in plan and "Join" not in plan and "note" not in plan
