"""Approximate ranking metrics from bounded-size summaries, with guaranteed error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.functions import rates
from twofold.functions.columns import array_literal
from twofold.operators.joins import skew_join
from twofold.operators.metrics import RANKING_METRICS, evaluate
from twofold.operators.ordering import CUMULATIVE_FRAME, over_clause
from twofold.runtime import materialize

BINS_PER_LOG_ODDS = 1024
MAX_LOG_ODDS = 40
QUANTILES = 1000
QUANTILE_ACCURACY = 5000


def _with_running_counts(
    counts: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Add running ``pos`` and ``neg`` totals to a summary small enough for a single window."""
    running_window = over_clause(keys, [f"{order_column} DESC"], CUMULATIVE_FRAME)
    return counts.selectExpr(
        "*",
        f"sum(pos) {running_window} AS pos_running",
        f"sum(neg) {running_window} AS neg_running",
    )


def estimate_ranking(
    df: DataFrame,
    keys: Sequence[str],
    auc_tolerance: float = 0.005,
    ap_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision from probabilities, within absolute tolerances.

    A single scan counts rows per fixed-width log-odds bin, which avoids shuffling the full input.
    The counts also bound the error caused by the unknown order within each bin. Groups whose
    error bound is too large fall back to exact evaluation. Keys must not be null.
    """
    log_odds = f"""CASE score WHEN 0 THEN {-MAX_LOG_ODDS} WHEN 1 THEN {MAX_LOG_ODDS}
                   ELSE greatest(ln(score / (1 - score)), {-MAX_LOG_ODDS}) END"""
    bins = df.groupBy(
        *keys, F.expr(f"floor({log_odds} * {BINS_PER_LOG_ODDS}) AS bin")
    ).agg(
        F.expr("count_if(label = 1) AS pos"),
        F.expr("count_if(label = 0) AS neg"),
        F.expr("min(score) < max(score) AS mixed"),
    )
    # Precision at a bin's positives when they are all tied, ranked first, or ranked last in the bin.
    tied = "try_divide(pos_running, pos_running + neg_running)"
    best = (
        f"if(mixed, try_divide(pos_running, pos_running + neg_running - neg), {tied})"
    )
    worst = f"if(mixed, (pos_running - pos + 1) / (pos_running - pos + 1 + neg_running), {tied})"
    max_auc_error = rates.safe_divide(
        "sum(if(mixed, pos / 2D * neg, 0))", "double(sum(pos)) * sum(neg)"
    )
    max_ap_error = rates.safe_divide(
        f"sum(pos * greatest({best} - {tied}, {tied} - {worst}))", "sum(pos)"
    )
    estimates = materialize(
        _with_running_counts(bins, keys, "bin")
        .groupBy(*keys)
        .agg(
            F.expr("sum(pos) AS n_positive"),
            F.expr("sum(neg) AS n_negative"),
            F.expr(f"{RANKING_METRICS['roc_auc']} AS roc_auc"),
            F.expr(f"{RANKING_METRICS['avg_precision']} AS avg_precision"),
            F.expr(
                f"{max_auc_error} < {auc_tolerance} AND {max_ap_error} < {ap_tolerance} AS sure"
            ),
        )
    )
    accepted = estimates.filter("sure").drop("sure")
    fallback_keys = estimates.filter("NOT sure").select(*keys)
    if fallback_keys.isEmpty():
        return accepted
    exact = evaluate(
        skew_join(df, fallback_keys, list(keys), "semi"),
        keys,
        accepted.columns[len(keys) :],
    )
    return accepted.unionByName(exact)


def class_quantiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute row counts and evenly spaced score quantiles per group and class. Supports streaming."""
    percentiles = array_literal(
        ((i + 0.5) / QUANTILES for i in range(QUANTILES)), "double"
    )

    def estimate_quantiles(label: int) -> Column:
        scores = F.expr(f"if(label = {label}, score, NULL)")
        return F.percentile_approx(scores, percentiles, QUANTILE_ACCURACY)

    return df.groupBy(*keys).agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = 0) AS n_negative"),
        estimate_quantiles(1).alias("positive_scores"),
        estimate_quantiles(0).alias("negative_scores"),
    )


def roc_auc_from_quantiles(quantiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC from each class's score quantiles.

    The error in each class's CDF is at most ``1/(2 QUANTILES) + 1/QUANTILE_ACCURACY`` at any point,
    so the combined error is at most 0.0014, regardless of score distribution or ties.
    """
    group_columns = [*keys, "n_positive", "n_negative"]
    points = quantiles.selectExpr(
        *group_columns,
        "stack(2, 1, positive_scores, 0, negative_scores) AS (label, scores)",
    ).selectExpr(*group_columns, "label", "explode(scores) AS score")
    counts = points.groupBy(*group_columns, "score").agg(
        F.expr("count_if(label = 1) AS pos"), F.expr("count_if(label = 0) AS neg")
    )
    ranked = _with_running_counts(counts, group_columns, "score")
    return ranked.groupBy(*group_columns).agg(
        F.expr(f"{RANKING_METRICS['roc_auc']} AS roc_auc")
    )
