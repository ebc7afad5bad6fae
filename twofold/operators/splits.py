"""Train, validation and test splits: label validation, feature roles and unions by column name."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NullType, NumericType, StructType, VariantType

from twofold.errors import InputError
from twofold.functions.columns import quote_identifier
from twofold.functions.labels import (
    LABEL_COLUMN_NAMES,
    find_label_column,
    is_binary,
    target_to_label,
    invalid_label_reason,
)
from twofold.functions.names import to_internal_names
from twofold.runtime import materialize

ROW_KEY_COLUMNS = ("train", "val", "test")

# Composite key that identifies a row. These columns are never used as features.
IDENTITY = ("split", "row_id")


@dataclass(frozen=True)
class FeatureRoles:
    """Feature columns grouped by preprocessing type, each group in column order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, exclude: Collection[str] = ()) -> FeatureRoles:
        """Classify columns as numeric or categorical (string, boolean, date); reject nested types."""
        fields = [field for field in schema if field.name not in exclude]
        for field in fields:
            is_atomic = isinstance(field.dataType, (AtomicType, NullType))
            if not is_atomic or isinstance(field.dataType, VariantType):
                type_name = field.dataType.simpleString()
                raise InputError(
                    f"Column {field.name!r} is nested ({type_name}); flatten it first."
                )
        numeric = tuple(
            field.name for field in fields if isinstance(field.dataType, NumericType)
        )
        return cls(
            numeric, tuple(field.name for field in fields if field.name not in numeric)
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def only_numeric(self) -> FeatureRoles:
        return FeatureRoles(self.numeric, ())

    def only_categorical(self) -> FeatureRoles:
        return FeatureRoles((), self.categorical)


@dataclass(frozen=True)
class Splits:
    """A dataset's tables keyed by split name. ``row_id`` is unique within each split."""

    tables: dict[str, DataFrame]
    label_column: str

    @classmethod
    def of(cls, label_column: str | None = None, **tables: DataFrame | None) -> Splits:
        """Validate the ``train``, ``val`` and ``test`` tables and resolve their label column.

        A table without a ``row_id`` is materialized with generated IDs, so its folds and samples
        depend on row order. Any column name is allowed: reserved names are mapped to internal
        names here and restored in saved models and explanations.
        """
        if unknown_splits := set(tables) - set(ROW_KEY_COLUMNS):
            raise InputError(
                f"Unknown splits {sorted(unknown_splits)}; use {', '.join(ROW_KEY_COLUMNS)}."
            )
        split_dfs = {
            name: tables[name]
            for name in ROW_KEY_COLUMNS
            if tables.get(name) is not None
        }
        if not split_dfs:
            raise InputError("No split was given.")
        label_column = label_column or find_label_column(
            next(iter(split_dfs.values())).columns
        )
        if label_column is None:
            raise InputError(
                f"No label column: expected one named {' or '.join(LABEL_COLUMN_NAMES)}."
            )
        column_names = dict.fromkeys(
            column for df in split_dfs.values() for column in df.columns
        )
        preserved_names = {"row_id"} | ({"label"} & {label_column})
        internal_names = dict(
            zip(column_names, to_internal_names(column_names, preserved_names))
        )
        for name, df in split_dfs.items():
            if label_column not in df.columns:
                raise InputError(
                    f"The {name} split lacks the label column {label_column!r}."
                )
            split_dfs[name] = df.toDF(*map(internal_names.get, df.columns))
            if "row_id" not in df.columns:
                indexed_df = split_dfs[name].withColumn(
                    "row_id", F.monotonically_increasing_id()
                )
                split_dfs[name] = materialize(indexed_df)
        return cls(split_dfs, internal_names[label_column])

    def require(self, *split_names: str) -> None:
        """Raise ``InputError`` if any of the named splits is missing."""
        if missing_splits := [name for name in split_names if name not in self.tables]:
            raise InputError(
                f"This job needs the {' and '.join(missing_splits)} split."
            )

    def stacked(self, *split_names: str) -> DataFrame:
        """Union the named splits by column name, skipping missing ones and adding ``split``."""
        split_dfs = [
            self.tables[name].selectExpr(f"'{name}' AS split", "*")
            for name in split_names or ROW_KEY_COLUMNS
            if name in self.tables
        ]
        if not split_dfs:
            self.require(*split_names)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), split_dfs
        )

    def roles(self, *split_names: str) -> FeatureRoles:
        """Infer feature roles from the combined schema of the named splits."""
        return FeatureRoles.of(
            self.stacked(*split_names).schema, (*IDENTITY, self.label_column)
        )

    def checked(self, *split_names: str, strict: bool = False) -> DataFrame:
        """Return all rows with ``label`` and ``problem``. If ``strict``, raise on an invalid label."""
        if strict and (row := self.rejected(*split_names).first()):
            raise InputError(
                f"The label of {row.split} row {row.row_id} is {row.problem}."
            )
        label = F.expr(target_to_label(self._target))
        problem = F.expr(invalid_label_reason(self._target))
        return self.stacked(*split_names).withColumns(
            {"label": label, "problem": problem}
        )

    def labelled(self, *split_names: str) -> DataFrame:
        """Return the rows that are valid for training or evaluation, with a ``label`` column."""
        valid_df = self.stacked(*split_names).filter(is_binary(self._target))
        return valid_df.withColumn("label", F.expr(target_to_label(self._target)))

    def rejected(self, *split_names: str) -> DataFrame:
        """Return rows with invalid labels, keeping their values and adding a ``problem`` column."""
        df = self.stacked(*split_names).withColumn(
            "problem", F.expr(invalid_label_reason(self._target))
        )
        return df.filter("problem IS NOT NULL")

    @property
    def _target(self) -> str:
        return f"try_cast({quote_identifier(self.label_column)} AS double)"


def shapes(splits: Splits) -> DataFrame:
    """Return row, feature and class counts for each split and for train and val combined."""
    split_groups = {name: [name] for name in splits.tables}
    if "train" in splits.tables:
        split_groups["train_val"] = ["train", "val"]
    struct_exprs = []
    for name, split_names in split_groups.items():
        roles = splits.roles(*split_names)
        split_filter = f"split IN ({', '.join(map(repr, split_names))})"
        struct_exprs.append(
            f"""struct('{name}' AS split, count_if({split_filter}) AS n_rows,
                       {len(roles.names)} AS n_features, {len(roles.numeric)} AS n_numeric,
                       {len(roles.categorical)} AS n_categorical,
                       count_if({split_filter} AND label = 0) AS n_negative,
                       count_if({split_filter} AND label = 1) AS n_positive,
                       count_if({split_filter} AND label IS NULL) AS n_bad_label)"""
        )
    return splits.checked().selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` that gives every class present the same total and sums to the row count."""
    n_rows, n_positive = df.selectExpr("count(*)", "count_if(label = 1)").first()
    class_counts = (n_rows - n_positive, n_positive)
    n_classes = sum(count > 0 for count in class_counts)
    negative_weight, positive_weight = (
        n_rows / (n_classes * count) if count else 0.0 for count in class_counts
    )
    return df.withColumn(
        "weight",
        F.when(F.col("label") == 1, positive_weight).otherwise(negative_weight),
    )
