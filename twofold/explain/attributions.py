"""Row-level Shapley attributions and their summaries.

An attribution table has the ``keep`` columns plus ``model``, ``method``, ``feature_no``,
``feature``, its encoded ``value``, ``phi`` and ``base_value``. A row's ``phi`` values sum to the
explained output minus ``base_value``. The method depends only on the model kind, never on its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.errors import InputError
from twofold.explain.coalitions import CoalitionGame, coalition_design, order_design
from twofold.explain.forest_parts import summed_over_parts
from twofold.explain.kernel_orders import KernelOrders
from twofold.explain.pair_walks import PairWalks
from twofold.explain.tree_paths import LeafTables, leaf_blocks, path_attributions
from twofold.functions.batches import to_list_array
from twofold.functions.columns import SEED, element_of
from twofold.functions.names import to_original_name
from twofold.functions.rates import safe_divide
from twofold.models.encoding import RowFunction, raw_features
from twofold.models.model import Model
from twofold.models.trees import NODE_LINKS, Trees
from twofold.operators.ordering import with_rank, over_clause
from twofold.operators.preparation import impute_categorical_column, scale_numeric_sql
from twofold.operators.scoring import MAX_EXPRESSION_WIDTH
from twofold.runtime import materialize

# Leaf paths are broadcast for models with up to this many nodes. Larger models are combined with
# the rows through a shuffle, which gives the same result.
MAX_BROADCAST_PATH_NODES = 20_000

COLUMN_PERMUTATIONS = 12

TOP_FEATURES = 20
PLOT_BINS = 60


def _add_attribution_metadata(
    long_df: DataFrame,
    model: Model,
    method: str,
    feature_names: Iterable[str],
    base_value: float | None = None,
) -> DataFrame:
    return long_df.withColumns(
        {
            "model": F.lit(model.name),
            "method": F.lit(method),
            "feature": element_of(feature_names, "string", "feature_no"),
            "base_value": (
                F.col("base_value") if base_value is None else F.lit(float(base_value))
            ),
        }
    )


def _count_trees(model: Model) -> int:
    return model.nodes.agg(F.max("tree_no")).first()[0] + 1


def _batch_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str], **batch_funcs: RowFunction
) -> DataFrame:
    """Return one row per input row and feature, with a column per function of an encoded batch."""
    encoding = model.encoding
    encoding.check_input(rows.schema)

    def build_udf_column(func: RowFunction) -> Column:
        @F.arrow_udf("array<double>")
        def apply_to_batch(raw_batch: pa.Array) -> pa.Array:
            return to_list_array(encoding.apply(func, raw_batch))

        return apply_to_batch(raw_features(encoding.roles))

    wide_df = rows.select(
        *keep,
        *(build_udf_column(func).alias(name) for name, func in batch_funcs.items()),
    )
    # posexplode_outer prevents Catalyst from recomputing the arrays to filter out empty ones.
    first_col, *other_cols = batch_funcs
    long_df = wide_df.selectExpr(
        *keep,
        *other_cols,
        f"posexplode_outer({first_col}) AS (feature_no, {first_col})",
    )
    return long_df.withColumns({name: F.get(name, "feature_no") for name in other_cols})


def linear_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str], means: np.ndarray | None = None
) -> DataFrame:
    """Attribute linear output to encoded features, relative to ``means`` or the background means."""
    if model.kind != "linear" or model.background is None:
        raise InputError(f"Model {model.name!r} is no linear model with a background.")
    encoding = model.encoding
    encoding.check_input(rows.schema)
    means = encoding.dense(model.background).mean(axis=0) if means is None else means
    if encoding.width > MAX_EXPRESSION_WIDTH:
        long_df = _batch_attributions(rows, model, keep, value=np.asarray)
    else:
        encoded_cols = (
            (
                F.expr(scale_numeric_sql(f.column, f.fill_number, f.center, f.spread))
                if f.category is None
                else (
                    impute_categorical_column(f.column, f.fill_text) == f.category
                ).cast("double")
            )
            for f in encoding.features
        )
        long_df = rows.select(
            *keep, F.posexplode(F.array(*encoded_cols)).alias("feature_no", "value")
        )
    return linear_attributions_by_value(long_df, model, means)


def linear_attributions_by_value(
    long_df: DataFrame, model: Model, means: np.ndarray
) -> DataFrame:
    """Compute a linear model's attribution for each ``feature_no`` and encoded ``value``."""
    feature_mean = element_of(means.tolist(), "double", "feature_no")
    coefficient = element_of(
        model.predictor.coefficients.tolist(), "double", "feature_no"
    )
    attributions_df = long_df.withColumn(
        "phi", coefficient * (F.col("value") - feature_mean)
    )
    base_value = model.predictor(means[None])[0]
    return _add_attribution_metadata(
        attributions_df, model, "linear", model.encoding.names, base_value
    )


def _leaf_table_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str], feature_indices: list[int]
) -> DataFrame:
    """Attribute a small tree model's output to the given features.

    ``feature_indices`` must be in ascending order and include every feature used in a split.
    """
    ensemble = model.predictor
    nodes = model.nodes.select(*NODE_LINKS, "weight", "leaf_value").toArrow()
    trees = Trees.of(nodes)
    leaf_values = ensemble.scaled(nodes["leaf_value"].to_numpy())
    local_indices = np.where(
        trees.feature < 0, -1, np.searchsorted(feature_indices, trees.feature)
    )
    tables = LeafTables(
        replace(trees, feature=local_indices), leaf_values, nodes["weight"].to_numpy()
    )
    long_df = _batch_attributions(
        rows,
        model,
        keep,
        phi=lambda x: tables(x[:, feature_indices]),
        value=lambda x: x[:, feature_indices],
    ).withColumn("feature_no", element_of(feature_indices, "int", "feature_no"))
    return _add_attribution_metadata(
        long_df,
        model,
        "tree",
        model.encoding.names,
        ensemble.intercept + tables.base_value,
    )


def tree_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str], tested_only: bool = False
) -> DataFrame:
    """Compute a tree model's exact attributions per encoded feature in O(rows * leaves).

    ``tested_only`` excludes features that no tree splits on, whose attributions are all zero.
    """
    encoding = model.encoding
    ensemble = model.predictor
    encoding.check_input(rows.schema)
    feature_indices = list(range(encoding.width))
    if tested_only:
        split_features_df = (
            model.nodes.filter("feature_no >= 0").select("feature_no").distinct()
        )
        feature_indices = sorted(row.feature_no for row in split_features_df.collect())
    if (
        feature_indices
        and ensemble is not None
        and len(ensemble.leaf_value) <= MAX_BROADCAST_PATH_NODES
    ):
        return _leaf_table_attributions(rows, model, keep, feature_indices)

    scale = ensemble.scaled(1) if ensemble else 1 / _count_trees(model)
    intercept = ensemble.intercept if ensemble else 0.0

    def explain_partition(
        nodes: pa.Table, compact_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        leaf_values = scale * nodes["leaf_value"].to_numpy()
        encoded = encoding.dense(compact_rows)
        leaves = leaf_blocks(Trees.of(nodes), leaf_values, nodes["weight"].to_numpy())
        return encoded, *path_attributions(leaves, encoded)

    long_df = summed_over_parts(rows, model, keep, explain_partition, encoding.width)
    long_df = long_df.withColumn("base_value", F.col("base_value") + intercept)
    if tested_only:
        long_df = long_df.filter(F.col("feature_no").isin(feature_indices))
    return _add_attribution_metadata(long_df, model, "tree", encoding.names)


def kernel_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str]
) -> DataFrame:
    """Estimate each encoded feature's contribution to a kernel model's margin."""
    explainer = KernelOrders(
        model.predictor, model.encoding.dense(model.background), SEED
    )
    long_df = _batch_attributions(rows, model, keep, phi=explainer, value=np.asarray)
    return _add_attribution_metadata(
        long_df, model, "kernel", model.encoding.names, explainer.base_value
    )


def output_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str]
) -> DataFrame:
    """Attribute a model's output to encoded features, dispatching on the model kind."""
    methods = {"linear": linear_attributions, "kernel": kernel_attributions}
    return methods.get(model.kind, tree_attributions)(rows, model, keep)


def probability_attributions(
    rows: DataFrame,
    model: Model,
    keep: Sequence[str],
    budget: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Attribute a non-forest model's probability to raw columns; exact if ``budget`` is None."""
    design = coalition_design(len(model.encoding.columns), budget, seed)
    return _coalition_attributions(rows, model, keep, design)


def _coalition_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str], design: tuple
) -> DataFrame:
    explainer = CoalitionGame(model, *design)
    encoding = model.encoding
    long_df = _batch_attributions(
        rows, model, keep, phi=explainer, value=encoding.compact
    )
    return _add_attribution_metadata(
        long_df,
        model,
        "coalitions",
        map(to_original_name, encoding.columns),
        explainer.base_value,
    )


def column_attributions(
    rows: DataFrame, model: Model, keep: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Attribute any model's probability to raw columns, relative to its background data.

    The result is a close approximation. The ``value`` of a categorical column is its category code.
    """
    encoding = model.encoding
    background = model.background
    ensemble = model.predictor
    names = list(map(to_original_name, encoding.columns))
    layout = (encoding.column_of, encoding.code_of)
    if model.kind != "forest":
        return _coalition_attributions(
            rows, model, keep, order_design(len(names), COLUMN_PERMUTATIONS, seed)
        )
    n_trees = _count_trees(model)
    if ensemble is not None:
        trees = ensemble.trees.by_column(*layout)
        explainer = PairWalks(
            trees, ensemble.leaf_value, np.arange(n_trees), n_trees, background
        )
        long_df = _batch_attributions(
            rows,
            model,
            keep,
            phi=lambda x: explainer(encoding.compact(x)),
            value=encoding.compact,
        )
        return _add_attribution_metadata(
            long_df, model, "pair_walks", names, explainer.base_value
        )

    def explain_partition(
        nodes: pa.Table, compact_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        local_trees = Trees.of(nodes).by_column(*layout)
        tree_indices = nodes["tree_no"].to_numpy()[local_trees.roots]
        local_explainer = PairWalks(
            local_trees,
            nodes["leaf_value"].to_numpy(),
            tree_indices,
            n_trees,
            background,
        )
        return compact_rows, local_explainer(compact_rows), local_explainer.base_value

    encoding.check_input(rows.schema)
    long_df = summed_over_parts(rows, model, keep, explain_partition, len(names))
    return _add_attribution_metadata(long_df, model, "pair_walks", names)


def _weighted_mean_sql(attributions_df: DataFrame, expr: str) -> str:
    weight = _weight_sql(attributions_df)
    return f"sum({weight} * {expr}) / sum({weight})"


def _weight_sql(attributions_df: DataFrame) -> str:
    """Return SQL for an attribution's weight, i.e. the number of input rows it represents."""
    return "stands_for" if "stands_for" in attributions_df.columns else "1"


def summarise(attributions_df: DataFrame, top: int | None = TOP_FEATURES) -> DataFrame:
    """Return each model's ``top`` features by mean absolute attribution, ranked in ``place``."""
    shifted_phi = (
        "(phi + mean_shift)" if "mean_shift" in attributions_df.columns else "phi"
    )
    summary_df = attributions_df.groupBy(
        "model", "method", "feature_no", "feature"
    ).agg(
        F.expr(f"bigint(round(sum({_weight_sql(attributions_df)}))) AS n_rows"),
        F.expr(f"{_weighted_mean_sql(attributions_df, 'abs(phi)')} AS mean_abs_phi"),
        F.expr(f"{_weighted_mean_sql(attributions_df, shifted_phi)} AS mean_phi"),
        F.expr("min(phi) AS min_phi"),
        F.expr("max(phi) AS max_phi"),
        F.expr("max(base_value) AS base_value"),
    )
    ranked_df = with_rank(
        summary_df, ["model"], ["round(mean_abs_phi, 9) DESC", "feature_no"]
    )
    return ranked_df if top is None else ranked_df.filter(f"place <= {top}")


def summary_plot_points(
    attributions_df: DataFrame, top: int = TOP_FEATURES, n_bins: int = PLOT_BINS
) -> DataFrame:
    """Aggregate attributions into at most ``n_bins`` summary plot points per top feature.

    Each point represents one equal-width bin between the feature's minimum and maximum
    attribution. Its position is the bin's mean ``phi``, its size is the bin's ``share`` of the rows,
    and its ``shade`` is the bin's mean feature value, min-max scaled to [0, 1] within the feature.
    """
    feature_keys = ["model", "feature_no", "feature"]
    # No more than `top` rows per model, so this broadcast is bounded.
    top_features_df = F.broadcast(
        materialize(summarise(attributions_df, top).drop("method", "base_value"))
    )
    bin_expr = f"least(int({safe_divide('phi - min_phi', 'max_phi - min_phi')} * {n_bins}), {n_bins - 1}) AS bin"
    points_df = (
        attributions_df.join(top_features_df, feature_keys)
        .groupBy(*feature_keys, "place", "mean_abs_phi", F.expr(bin_expr))
        .agg(
            F.expr(f"bigint(round(sum({_weight_sql(attributions_df)}))) AS n"),
            F.expr(f"{_weighted_mean_sql(attributions_df, 'phi')} AS phi"),
            F.expr(f"{_weighted_mean_sql(attributions_df, 'value')} AS mean_value"),
        )
    )
    min_expr, max_expr = (
        f"{agg_func}(mean_value) {over_clause(feature_keys)}"
        for agg_func in ("min", "max")
    )
    return points_df.selectExpr(
        "* EXCEPT (feature_no)",
        f"n / sum(n) {over_clause(feature_keys)} AS share",
        f"coalesce(try_divide(mean_value - {min_expr}, {max_expr} - {min_expr}), 0.5D) AS shade",
    )
