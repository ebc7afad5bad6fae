"""Exact per-group evaluation metrics for scored rows.

Input rows have a ``label`` of 0 or 1 and, depending on the metrics, a ``score`` and the model's
``prediction``; neither is derived from the other. Class 1 is the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.functions import rates
from twofold.functions.columns import double_literal
from twofold.operators.ordering import with_running_totals, bucket_by_value
from twofold.runtime import materialize

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking logarithms.
CLIP_EPSILON = 2.0**-52


def _negative_log_sql(probability: str) -> str:
    lower_bound = double_literal(CLIP_EPSILON)
    upper_bound = double_literal(1 - CLIP_EPSILON)
    return f"-ln(least(greatest({probability}, {lower_bound}), {upper_bound}))"


def _mean_loss_sql(positive_loss: str, negative_loss: str) -> str:
    return f"try_divide(sum(pos * {positive_loss} + neg * {negative_loss}), sum(pos + neg))"


# Aggregates over raw or pre-aggregated rows that have a `score` and `pos` and `neg` counts.
_LOSSES = {
    "brier": _mean_loss_sql("(1 - score) * (1 - score)", "score * score"),
    "log_loss": _mean_loss_sql(
        _negative_log_sql("score"), _negative_log_sql("1 - score")
    ),
}

# Aggregates over the threshold table.
RANKING_METRICS = {
    "n_thresholds": "count(score)",
    "roc_auc": "try_divide(sum(neg * (pos_running - pos / 2D)), double(sum(pos)) * sum(neg))",
    "avg_precision": rates.safe_divide(
        "sum(pos * try_divide(pos_running, pos_running + neg_running))", "sum(pos)"
    ),
}

PROBABILITY_METRICS = ("roc_auc", "avg_precision", "brier", "log_loss")
ALL_METRICS = (*rates.LABEL_METRICS, *PROBABILITY_METRICS)

# Test metrics logged by each job, keyed by their logged name.
BASELINE_METRICS = {f"test_{metric}": metric for metric in ALL_METRICS}
TUNING_METRICS = {
    "test_accuracy": "accuracy",
    "test_precision": "precision",
    "test_recall": "recall",
    "test_f1": "f1",
    "test_balanced_acc": "balanced_acc",
    "test_mcc": "mcc",
    "test_roc_auc": "roc_auc",
    "test_pr_auc": "avg_precision",
    "test_brier": "brier",
}


def _confusion_aggregates(df: DataFrame) -> list[Column]:
    predicted_positive = "prediction = 1" if "prediction" in df.columns else "false"
    return [
        F.expr(f"count_if(label = 0 AND NOT {predicted_positive}) AS tn"),
        F.expr(f"count_if(label = 0 AND {predicted_positive}) AS fp"),
        F.expr(f"count_if(label = 1 AND NOT {predicted_positive}) AS fn"),
        F.expr(f"count_if(label = 1 AND {predicted_positive}) AS tp"),
    ]


def sum_confusion_counts() -> list[Column]:
    """Return aggregate expressions that sum the confusion counts."""
    return [F.expr(f"sum({count}) AS {count}") for count in rates.CONFUSION_COUNTS]


def _metric_aggregates(
    formulas: dict[str, str], metrics: Sequence[str]
) -> list[Column]:
    return [
        F.expr(f"{formulas[name]} AS {name}") for name in metrics if name in formulas
    ]


def _select_metrics(
    totals: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    formulas = (f"{rates.COUNT_METRICS.get(name, name)} AS {name}" for name in metrics)
    return totals.selectExpr(*keys, *formulas)


def confusion_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    return df.groupBy(*keys).agg(*_confusion_aggregates(df))


def count_by_score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group and distinct score, which suffice for every metric."""
    return confusion_counts(df, [*keys, "score"])


def bucket_score_counts(score_counts: DataFrame) -> DataFrame:
    """Bucket materialized counts by descending score, adding ``pos`` and ``neg`` (0 if unscored)."""
    class_counts = score_counts.selectExpr(
        "*",
        "if(score IS NULL, 0, fn + tp) AS pos",
        "if(score IS NULL, 0, tn + fp) AS neg",
    )
    return bucket_by_value(class_counts, "score", descending=True)


def threshold_table(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add running and total ``pos`` and ``neg`` to materialized counts, by descending score."""
    return with_running_totals(
        bucket_score_counts(score_counts), keys, ["score DESC"], ["pos", "neg"]
    )


def evaluate_score_counts(
    score_counts: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute the same metrics as :func:`evaluate` from materialized per-score counts."""
    aggregates = _metric_aggregates({**_LOSSES, **RANKING_METRICS}, metrics)
    totals = (
        threshold_table(score_counts, keys)
        .groupBy(*keys)
        .agg(*sum_confusion_counts(), *aggregates)
    )
    return _select_metrics(totals, keys, metrics)


def evaluate(
    df: DataFrame, keys: Sequence[str] = (), metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Return one row per group with the requested metrics, scanning ``df`` once.

    Without ranking metrics this is a single aggregation, which also supports streaming. Rows with
    a null score count toward hard-prediction metrics but are excluded from ranking metrics.
    """
    if any(metric in RANKING_METRICS for metric in metrics):
        return evaluate_score_counts(
            materialize(count_by_score(df, keys)), keys, metrics
        )
    class_counts = df.selectExpr("*", "label AS pos", "1 - label AS neg")
    totals = class_counts.groupBy(*keys).agg(
        *_confusion_aggregates(df), *_metric_aggregates(_LOSSES, metrics)
    )
    return _select_metrics(totals, keys, metrics)


def confusion_cells(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four rows of ``label``, ``prediction`` and ``n``, keeping zeros."""
    unpivot_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, n)"
    )
    return counts.selectExpr(*keys, unpivot_expr)


def _report_entries() -> str:
    def build_entry(
        name: str, values: Sequence[str], support: str, condition: str = "true"
    ) -> str:
        fields = ", ".join(
            f"{v} AS {rate}" for v, rate in zip(values, rates.CLASS_RATES)
        )
        return f"struct('{name}' AS entry, {fields}, {support} AS support, {condition} AS shown)"

    entries = [
        build_entry(
            str(label),
            [rates.class_rate(rate, label) for rate in rates.CLASS_RATES],
            rates.support(label),
            rates.is_class_present(label),
        )
        for label in (0, 1)
    ]
    entries += [
        build_entry(
            "accuracy",
            [*["double(NULL)"] * 2, rates.LABEL_METRICS["accuracy"]],
            rates.TOTAL_COUNT_SQL,
        ),
        build_entry(
            "macro avg",
            [rates.macro_average(rate) for rate in rates.CLASS_RATES],
            rates.TOTAL_COUNT_SQL,
        ),
        build_entry(
            "weighted avg",
            [rates.weighted_average(r) for r in rates.CLASS_RATES],
            rates.TOTAL_COUNT_SQL,
        ),
    ]
    return f"filter(array({', '.join(entries)}), e -> e.shown)"


def class_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages."""
    return counts.selectExpr(*keys, f"inline({_report_entries()})").drop("shown")


def class_report_text(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format each group's classification report as aligned ``text`` with four decimal places."""
    row_format = "%12s %10s %10s %10s %10s"
    formatted_rates = ", ".join(
        f"coalesce(format_number(e.{rate}, 4), '')" for rate in rates.CLASS_RATES
    )
    line = (
        f"format_string('{row_format}', e.entry, {formatted_rates}, string(e.support))"
    )
    header = row_format % ("", "precision", "recall", "f1-score", "support")
    lines = f"transform({_report_entries()}, e -> {line})"
    return counts.selectExpr(*keys, f"concat_ws(chr(10), '{header}', {lines}) AS text")
