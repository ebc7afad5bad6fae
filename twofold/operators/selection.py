"""Model selection: rank search candidates, baseline models and tuned model families.

Window functions here run over one row per candidate or model, never over scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.functions.rates import CLASS_RATES
from twofold.operators.ordering import with_rank, over_clause

# Tie-breaker columns for ranking the runs within a session.
DECLARED_ORDER = ("model_order", "run_id")


class Scorer(NamedTuple):
    """A metric and the sign to apply so that higher scores are better."""

    metric: str
    sign: int = 1

    @property
    def needs_probabilities(self) -> bool:
        return self.metric in ("brier", "log_loss")

    @property
    def formula(self) -> str:
        return f"{self.sign} * {self.metric}"


# Scorers keyed by their scikit-learn names.
SCORERS = {
    "accuracy": Scorer("accuracy"),
    "balanced_accuracy": Scorer("balanced_acc"),
    "matthews_corrcoef": Scorer("mcc"),
    "jaccard": Scorer("jaccard"),
    "roc_auc": Scorer("roc_auc"),
    "average_precision": Scorer("avg_precision"),
    "neg_brier_score": Scorer("brier", -1),
    "neg_log_loss": Scorer("log_loss", -1),
    **{
        f"{metric}{average}": Scorer(f"{metric}{average}")
        for metric in CLASS_RATES
        for average in ("", "_macro", "_weighted")
    },
    **{f"{metric}_micro": Scorer("accuracy") for metric in CLASS_RATES},
}


def get_scorer(name: str) -> Scorer:
    """Look up a scorer by name, raising ``InputError`` if it is unknown."""
    if name not in SCORERS:
        raise InputError(
            f"Unknown scorer {name!r}; choose one of {', '.join(sorted(SCORERS))}."
        )
    return SCORERS[name]


def rank_candidates(
    fold_metrics_df: DataFrame, search_keys: Sequence[str], scorers: Sequence[str]
) -> DataFrame:
    """Aggregate metrics per ``candidate`` and ``fold`` into one ranked row per scorer and candidate.

    ``search_keys`` are the columns that identify a search. A candidate fails under a scorer if any
    fold of its search has no value: its mean is null and it ranks last. Means equal to nine
    decimals share a ``place``, and ``is_best`` marks the lowest ``candidate`` in first place.
    """
    rank_asc, rank_desc = (
        f"dense_rank() {over_clause(search_keys, [order])}"
        for order in ("fold", "fold DESC")
    )
    stack_args = ", ".join(f"'{name}', {get_scorer(name).formula}" for name in scorers)
    scores_df = fold_metrics_df.selectExpr(
        "*", f"{rank_asc} + {rank_desc} - 1 AS search_folds"
    ).selectExpr(
        *search_keys,
        "candidate",
        "search_folds",
        f"stack({len(scorers)}, {stack_args}) AS (scorer, value)",
    )
    has_all_folds = "count(value) = max(search_folds)"
    summary_df = scores_df.groupBy(*search_keys, "scorer", "candidate").agg(
        F.expr("int(count(value)) AS n_folds"),
        F.expr(f"if({has_all_folds}, avg(value), NULL) AS mean_score"),
        F.expr(f"if({has_all_folds}, stddev_pop(value), NULL) AS std_score"),
    )
    partition_keys = [*search_keys, "scorer"]
    score_order = "round(mean_score, 9) DESC NULLS LAST"
    return summary_df.selectExpr(
        "*",
        f"rank() {over_clause(partition_keys, [score_order])} AS place",
        f"""row_number() {over_clause(partition_keys, [score_order, "candidate"])} = 1
            AND mean_score IS NOT NULL AS is_best""",
    )


def rank_by_roc_auc(
    metrics_df: DataFrame,
    session_keys: Sequence[str] = (),
    tie_breakers: Sequence[str] = ("model_order",),
) -> DataFrame:
    """Add ``place``, ranking baseline models by ROC AUC, then F1, then declared order."""
    score_order = [
        "round(roc_auc, 12) DESC NULLS LAST",
        "round(f1, 12) DESC NULLS LAST",
    ]
    return with_rank(metrics_df, session_keys, [*score_order, *tie_breakers])


def rank_by_f1(
    metrics_df: DataFrame,
    session_keys: Sequence[str] = (),
    tie_breakers: Sequence[str] = ("model_order",),
) -> DataFrame:
    """Add ``place``, ranking tuned models by F1, then declared order."""
    return with_rank(metrics_df, session_keys, ["f1 DESC NULLS LAST", *tie_breakers])
