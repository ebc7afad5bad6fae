"""Table-based feature preprocessing: fit on training data, then apply to any split.

The fitted state is a table of encoded features. Categories are matched with a join, so there is
no limit on a column's cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from twofold.functions.columns import double_literal, finite_or_null, quote_identifier
from twofold.operators.joins import skew_join
from twofold.operators.ordering import with_row_number, bucket_by_range
from twofold.operators.splits import FeatureRoles
from twofold.operators.statistics import (
    categorical_statistics,
    numeric_statistics,
    regroup_counts,
    value_counts,
    with_source_column,
)
from twofold.runtime import run_concurrently, create_local_dataframe, materialize


def impute_numeric_sql(name: str, fill_value: float) -> str:
    """Build a SQL expression that imputes null and non-finite values in a numeric column."""
    return f"coalesce({finite_or_null(quote_identifier(name))}, {double_literal(fill_value)})"


def scale_numeric_sql(name: str, fill_value: float, center: float, scale: float) -> str:
    """Build a SQL expression that imputes, centers and scales a numeric column."""
    return f"(({impute_numeric_sql(name, fill_value)} - {double_literal(center)}) / {double_literal(scale)})"


def impute_categorical_column(name: str, fill_value: str) -> Column:
    """Cast a categorical column to string and replace nulls with ``fill_value``."""
    return F.coalesce(F.expr(f"string({quote_identifier(name)})"), F.lit(fill_value))


def _collect_by_column(statistics: DataFrame) -> dict[str, Row]:
    """Collect statistics keyed by source column. The result is bounded by the column count."""
    return {row.source_column: row for row in statistics.collect()}


def fit_numeric_statistics(train: DataFrame, roles: FeatureRoles) -> dict[str, Row]:
    """Compute ``fill_number``, ``center`` and ``spread`` for each non-empty numeric column."""
    numeric_roles = roles.only_numeric()
    statistics = numeric_statistics(
        materialize(value_counts(train, numeric_roles)), numeric_roles
    )
    return _collect_by_column(
        with_source_column(statistics.drop("edges"), numeric_roles)
    )


def fit_modes(train: DataFrame, roles: FeatureRoles) -> dict[str, Row]:
    """Compute the mode (``fill_text``) of each non-empty categorical column."""
    categorical_roles = roles.only_categorical()
    statistics = categorical_statistics(
        value_counts(train, categorical_roles), categorical_roles
    )
    return _collect_by_column(with_source_column(statistics, categorical_roles))


def impute_numeric(
    df: DataFrame,
    columns: Sequence[str],
    column_stats: dict[str, Row],
    scale: bool = False,
) -> DataFrame:
    """Impute and optionally scale numeric columns. Columns without fitted statistics become null."""

    def build_expr(name: str) -> str:
        if (stats := column_stats.get(name)) is None:
            return "double(NULL)"
        if scale:
            return scale_numeric_sql(
                name, stats.fill_number, stats.center, stats.spread
            )
        return impute_numeric_sql(name, stats.fill_number)

    return df.withColumns({name: F.expr(build_expr(name)) for name in columns})


def impute_categorical(
    df: DataFrame, columns: Sequence[str], column_stats: dict[str, Row]
) -> DataFrame:
    """Impute categorical columns. Columns without fitted statistics become null."""

    def build_expr(name: str) -> Column:
        if name not in column_stats:
            return F.expr("string(NULL)")
        return impute_categorical_column(name, column_stats[name].fill_text)

    return df.withColumns({name: build_expr(name) for name in columns})


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state with one row per encoded feature, numeric before categorical.

    ``features`` can be persisted like any table, and a reloaded copy behaves identically.
    """

    features: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, roles: FeatureRoles) -> Preparation:
        """Fit on ``train`` in a single scan. Columns with only missing values produce no feature."""
        counts = materialize(value_counts(train, roles))
        order = ["column_no", "text"]
        numeric_stats, categories = run_concurrently(
            train.sparkSession,
            lambda: _collect_by_column(
                with_source_column(numeric_statistics(counts, roles), roles)
            ),
            lambda: bucket_by_range(
                counts.filter("text IS NOT NULL").select(order), order
            ),
        )
        ordered_stats = [
            numeric_stats[name] for name in roles.numeric if name in numeric_stats
        ]
        numeric_features = create_local_dataframe(
            train.sparkSession,
            (
                (i, s.source_column, s.fill_number, s.center, s.spread)
                for i, s in enumerate(ordered_stats)
            ),
            """feature_no int, source_column string,
               fill_number double, center double, spread double""",
        )
        # Safe to broadcast: the modes table has only one row per column.
        modes = F.broadcast(
            with_source_column(categorical_statistics(counts, roles), roles)
        )
        indexed_categories = with_row_number(categories, [], order, "no").join(
            modes, "column_no"
        )
        categorical_features = indexed_categories.selectExpr(
            f"int({len(ordered_stats)} + no) AS feature_no",
            "source_column",
            "fill_text",
            "text AS category",
        )
        return cls(
            numeric_features.unionByName(
                categorical_features, allowMissingColumns=True
            ).selectExpr(
                "feature_no",
                """if(category IS NULL, 'num__' || source_column,
                      'cat__' || source_column || '_' || category) AS feature""",
                "* EXCEPT (feature_no)",
            )
        )

    def one_hot(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return the active one-hot ``feature_no`` and ``feature`` per row and categorical column.

        Both are null for categories not seen during training.
        """
        categorical_stats = [
            stats for stats in self._columns() if stats.fill_text is not None
        ]
        return self._cells(df, keep_columns, categorical_stats).drop("value")

    def cells(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return the sparse design matrix: all numeric entries and the active one-hot entries."""
        entries = self._cells(df, keep_columns, self._columns()).filter(
            "feature_no IS NOT NULL"
        )
        return entries.select(*keep_columns, "feature_no", "value")

    def _columns(self) -> list[Row]:
        column_stats = self.features.drop(
            "feature_no", "feature", "category"
        ).distinct()
        return list(_collect_by_column(column_stats).values())

    def _cells(
        self, df: DataFrame, keep_columns: Sequence[str], column_stats: list[Row]
    ) -> DataFrame:
        def build_entry(stats: Row) -> Column:
            name = stats.source_column
            if stats.fill_text is not None:
                return F.struct(
                    F.lit(name),
                    impute_categorical_column(name, stats.fill_text),
                    F.lit(1.0),
                )
            value = scale_numeric_sql(
                name, stats.fill_number, stats.center, stats.spread
            )
            return F.struct(F.lit(name), F.lit(""), F.expr(value))

        schema = "array<struct<source_column string, category string, value double>>"
        long_df = df.select(
            *keep_columns,
            F.inline(F.array(*map(build_entry, column_stats)).cast(schema)),
        )
        feature_lookup = self.features.selectExpr(
            "source_column",
            "coalesce(category, '') AS category",
            "feature_no",
            "feature",
        )
        joined = skew_join(
            long_df, feature_lookup, ["source_column", "category"], "left"
        )
        return joined.select(
            *keep_columns, "source_column", "feature_no", "feature", "value"
        )


def logged_fold_statistics(
    train: DataFrame, roles: FeatureRoles, logged_folds: DataFrame
) -> DataFrame:
    """Compute preprocessing statistics per fold of logged searches, excluding its held-out rows.

    A row is in a fold's training set if the run logged it under another fold and never that one.
    """
    held_out = logged_folds.select("run_id", "row_id", "fold")
    run_folds = held_out.groupBy("run_id").agg(F.expr("collect_set(fold) AS _folds"))
    row_folds = held_out.groupBy("run_id", "row_id").agg(
        F.expr("collect_set(fold) AS _held_out")
    )
    training_folds = skew_join(
        row_folds, materialize(run_folds), ["run_id"]
    ).selectExpr(
        "run_id", "row_id", "sort_array(array_except(_folds, _held_out)) AS _trains"
    )
    # Pre-aggregate rows that share the same training folds before exploding the counts by fold.
    fold_set_counts = value_counts(
        training_folds.join(train, "row_id"), roles, ["run_id", "_trains"]
    )
    keys = ["run_id", "fold"]
    counts = materialize(
        regroup_counts(
            fold_set_counts.selectExpr("*", "explode(_trains) AS fold"), keys
        )
    )
    statistics = numeric_statistics(counts, roles, keys).unionByName(
        categorical_statistics(counts, roles, keys), allowMissingColumns=True
    )
    return with_source_column(statistics, roles)
