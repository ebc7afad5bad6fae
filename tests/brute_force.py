"""Brute-force reference implementations used to verify the library's results."""

import itertools
import math

import numpy as np
import pandas as pd

NUMERIC_COLUMNS = "age rest_bp cholesterol bmi ecg_leads max_rate st_depression vessels troponin".split()
CATEGORICAL_COLUMNS = "sex chest_pain rest_ecg exercise_angina clinic".split()


def read(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_exams(data_dir, *splits, labelled=True):
    split_dfs = [
        read(data_dir, f"exams_{split}").assign(split=split) for split in splits
    ]
    df = pd.concat(split_dfs, ignore_index=True).replace([np.inf, -np.inf], np.nan)
    df["exercise_angina"] = df.exercise_angina.map({True: "true", False: "false"})
    df["label"] = np.trunc(df.target)
    return df[df.label.isin([0, 1])].astype({"label": int}) if labelled else df


def fit_encoder(train, numeric=NUMERIC_COLUMNS, categorical=CATEGORICAL_COLUMNS):
    """Return a function that imputes, scales and one-hot encodes using ``train`` statistics."""

    def encode(df):
        columns = {}
        for name in numeric:
            if train[name].notna().any():
                median = train[name].median()
                imputed = train[name].fillna(median)
                scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
                columns[f"num__{name}"] = (
                    df[name].fillna(median) - imputed.mean()
                ) / scale
        for name in categorical:
            imputed = df[name].fillna(min(train[name].mode()))
            for value in sorted(train[name].dropna().unique()):
                columns[f"cat__{name}_{value}"] = (imputed == value).astype(float)
        return pd.DataFrame(columns)

    return encode


def sigmoid(z):
    return (1 + np.tanh(np.asarray(z) / 2)) / 2


def balanced_sample_weights(labels):
    return (len(labels) / (2 * np.bincount(labels)))[labels]


def fit_logistic_regression(x, labels, c=1.0):
    """Fit class-balanced L2 logistic regression; return coefficients, intercept and objective."""
    x = np.column_stack([x, np.ones(len(x))])
    labels = np.asarray(labels)
    weights = c * balanced_sample_weights(labels)
    penalty = np.append(np.ones(x.shape[1] - 1), 0)
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ beta)
        hessian = np.diag(penalty) + (x.T * weights * p * (1 - p)) @ x
        beta -= np.linalg.solve(
            hessian, penalty * beta + x.T @ (weights * (p - labels))
        )
    loss = weights @ np.logaddexp(0, (1 - 2 * labels) * (x @ beta))
    return beta[:-1], beta[-1], loss + beta[:-1] @ beta[:-1] / 2


def logistic_scores(train, df, c=1.0, **encoder_kwargs):
    encode = fit_encoder(train, **encoder_kwargs)
    coefficients, intercept, _ = fit_logistic_regression(encode(train), train.label, c)
    return sigmoid(encode(df) @ coefficients + intercept)


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return (
        np.mean([labels[scores >= s].mean() for s in scores[labels == 1]])
        if labels.any()
        else 0.0
    )


def shapley_values(value_fn, players):
    """Compute exact Shapley values over all coalitions; ``value_fn`` takes a set of players."""
    sizes = range(len(players) + 1)
    subsets = [set(s) for size in sizes for s in itertools.combinations(players, size)]
    coalition_values = {frozenset(subset): value_fn(subset) for subset in subsets}
    return {
        player: sum(
            (coalition_values[subset | {player}] - value)
            / math.comb(len(players) - 1, len(subset))
            for subset, value in coalition_values.items()
            if player not in subset
        )
        / len(players)
        for player in players
    }


class SavedModel:
    """Reference implementation that evaluates a saved model directly from its table rows."""

    def __init__(self, data_dir, name):
        def read_model_rows(table_name):
            df = read(data_dir, table_name)
            return df[df.model_name == name]

        self.head = read_model_rows("saved_models").iloc[0]
        self.features = read_model_rows("model_features").sort_values("feature_no")
        self.trees = [
            {node.node_no: node for node in tree.itertuples()}
            for _, tree in read_model_rows("tree_nodes").groupby("tree_no")
        ]
        self.background = np.stack(self.head.background)
        self.columns = list(self.features.source_column.unique())

    def encode(self, df):
        return np.column_stack(
            [
                (
                    (df[f.source_column].fillna(f.fill_number) - f.center) / f.spread
                    if f.is_numeric
                    else df[f.source_column].fillna(f.fill_text) == f.category
                )
                for f in self.features.itertuples()
            ]
        )

    def output(self, x, known_features=None):
        """Return the raw output. Trees marginalize features not in ``known_features``, if given."""
        model = self.head
        if model.kind == "linear":
            return model.intercept + x @ self.features.coefficient.to_numpy()
        if model.kind == "kernel":
            return model.intercept + sum(
                s["weight"] * np.exp(-model.gamma * ((x - s["point"]) ** 2).sum(axis=1))
                for s in model.support
            )
        tree_outputs = [
            np.zeros(len(x)) + self.tree_value(tree, x, known_features)
            for tree in self.trees
        ]
        if model.kind == "forest":
            return np.mean(tree_outputs, axis=0)
        return model.intercept + model.learning_rate * np.sum(tree_outputs, axis=0)

    def score(self, x):
        return sigmoid(
            self.head.sigmoid_slope * self.output(x) + self.head.sigmoid_shift
        )

    def predict(self, x):
        return self.output(x) > (0.5 if self.head.kind == "forest" else 0)

    def tree_value(self, tree, x, known_features, node_no=0):
        node = tree[node_no]
        if node.feature_no < 0:
            return node.leaf_value
        left = self.tree_value(tree, x, known_features, node.left_no)
        right = self.tree_value(tree, x, known_features, node.right_no)
        if known_features is None or node.feature_no in known_features:
            return np.where(x[:, node.feature_no] <= node.threshold, left, right)
        weights = tree[node.left_no].weight, tree[node.right_no].weight
        return (weights[0] * left + weights[1] * right) / sum(weights)
