"""Shared text classifier utilities for sampling labelled documents and calibrating scores."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.functions.columns import seeded_hash
from twofold.llm.texts import document_texts
from twofold.runtime import materialize

_NEWTON_STEPS = 100
_RIDGE = 1e-6


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_per_class`` IDs per class, sampled by hash.

    Labels other than 0 and 1 are ignored, as are IDs labelled with both.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).try_cast("double")
    )
    resolved_labels = (
        typed_labels.toDF("doc_id", "label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), int(min(label)), NULL) AS label"))
    )
    class_samples = (
        resolved_labels.filter(F.col("label") == label)
        .orderBy(seeded_hash("labelled", "doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_labels = materialize(reduce(DataFrame.union, class_samples))
    return document_texts(docs).join(F.broadcast(sampled_labels), "doc_id")


def predict_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's logistic regression probability. The last weight is the intercept."""
    return np.exp(
        -np.logaddexp(0, -(features * weights[:-1]).sum(axis=1) - weights[-1])
    )


def fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights for :func:`predict_probability` using Platt scaling.

    Weights stay finite even for separable classes. With no training rows, all predictions are 0.5.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.column_stack([features, np.ones(len(features))])

    def compute_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = predict_probability(features, weights)
        gradient = design.T @ (probs - targets) + _RIDGE * weights
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights
