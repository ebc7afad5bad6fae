"""Labelled data persisted once, with preprocessing fitted separately for each training set."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from twofold.errors import InputError
from twofold.functions.columns import SEED, seeded_hash
from twofold.functions.names import to_original_name
from twofold.models.encoding import Encoding, Feature, raw_features
from twofold.operators.sampling import draw_sample, with_stratified_folds
from twofold.operators.splits import IDENTITY, FeatureRoles, Splits
from twofold.operators.statistics import (
    MAX_EDGES,
    categorical_statistics,
    numeric_statistics,
    regroup_counts,
    value_counts,
)
from twofold.runtime import run_concurrently, materialize, spread
from twofold.sources import scratch

CALIBRATION_FOLDS = 5
BACKGROUND_ROWS = 200
MAX_BINS = MAX_EDGES + 1

# Initial size of the seeded sample that supplies both landmarks and background rows.
SAMPLE_ROWS = 1024

# Minimum rows per task to justify the scheduling overhead in an iterative fit.
MIN_ROWS_PER_TASK = 2000

# Sentinel held-out fold for the training set that uses all rows.
_FULL_DATA_FOLD = -1


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """The subset of rows used by one fit, with preprocessing fitted on those rows only.

    ``held_out`` lists the (column, value) pairs that exclude rows, outermost split first.
    ``edges`` holds each numeric column's unscaled split thresholds for trees, and ``inner_rows``
    holds the row counts by calibration fold and class.
    """

    encoding: Encoding
    inner_rows: np.ndarray
    edges: dict[str, np.ndarray]
    held_out: tuple[tuple[str, int], ...] = ()

    @property
    def class_rows(self) -> np.ndarray:
        return self.inner_rows.sum(axis=0)

    @property
    def n_rows(self) -> int:
        return int(self.inner_rows.sum())

    @property
    def class_weights(self) -> np.ndarray:
        """Per-class sample weights that give both classes the same total weight."""
        return self.n_rows / (2 * np.maximum(self.class_rows, 1))

    @property
    def condition(self) -> str:
        """SQL predicate that selects this set's rows."""
        return (
            " AND ".join(f"{column} <> {value}" for column, value in self.held_out)
            or "true"
        )

    def holds(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return a boolean mask of the rows in ``batch`` that belong to this set."""
        mask = np.ones(len(batch), bool)
        for column, value in self.held_out:
            mask &= batch[column].to_numpy() != value
        return mask

    def leaves_out(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of the rows that are in the parent set but held out of this one."""
        return replace(self, held_out=self.held_out[:-1]).holds(batch) & ~self.holds(
            batch
        )

    def calibration_sets(self) -> list[TrainingSet]:
        """Return one subset per held-out calibration fold, reusing this set's preprocessing."""
        return [
            replace(
                self,
                inner_rows=np.delete(self.inner_rows, fold, axis=0),
                held_out=(*self.held_out, ("inner_fold", fold)),
            )
            for fold in range(CALIBRATION_FOLDS)
        ]


@dataclass(frozen=True)
class TrainingData:
    """Persisted rows and their training sets: the full set (``whole``) and one per held-out fold.

    Each row has identity columns, ``label``, raw ``features``, ``fold``, ``inner_fold``, a unique
    ``key``, and a seeded hash ``draw`` that determines its bootstrap counts. ``sample`` is a
    fixed-size random sample of the rows.
    """

    stored: DataFrame
    whole: TrainingSet
    folds: list[TrainingSet]
    sample: pa.Table
    seed: int

    @classmethod
    def prepare(
        cls,
        splits: Splits,
        *split_names: str,
        n_folds: int | None = None,
        seed: int = SEED,
        max_bins: int = MAX_BINS,
    ) -> TrainingData:
        """Persist the labelled rows of the named splits and fit all preprocessing in one scan.

        For trees, a numeric column gets one bin per distinct value, or ``max_bins`` quantile bins
        if it has more values than that.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise InputError(f"max_bins must be from 2 to {MAX_BINS}.")
        roles = splits.roles(*split_names)
        if not roles.names:
            raise InputError("There are no feature columns.")
        features = raw_features(roles).alias("features")
        df = splits.labelled(*split_names).select(*IDENTITY, "label", features)
        if n_folds is None:
            df = spread(df).withColumn("fold", F.lit(0))
        else:
            df = spread(materialize(with_stratified_folds(df, n_folds, seed=seed)))
        calibration_hash = seeded_hash("calibration", *IDENTITY, seed=seed)
        stored_df = scratch.stored(
            df.select(
                "*",
                F.monotonically_increasing_id().alias("key"),
                seeded_hash("bootstrap", *IDENTITY, seed=seed).alias("draw"),
                F.pmod(calibration_hash, CALIBRATION_FOLDS).alias("inner_fold"),
            )
        )
        (full_set, *fold_sets), sample = run_concurrently(
            stored_df.sparkSession,
            lambda: _build_training_sets(stored_df, roles, n_folds or 0, max_bins),
            lambda: _collect_sample(stored_df, SAMPLE_ROWS, seed),
        )
        return cls(stored_df, full_set, fold_sets, sample, seed)

    @property
    def spark(self) -> SparkSession:
        return self.stored.sparkSession

    @cached_property
    def rows(self) -> DataFrame:
        """The persisted rows, coalesced to limit task overhead across repeated passes."""
        return self.stored.coalesce(math.ceil(self.whole.n_rows / MIN_ROWS_PER_TASK))

    def coded_rows(self) -> DataFrame:
        """Return labels, folds and ``features``, index-encoded with the full set's categories."""
        encoding = self.whole.encoding

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                encoded = encoding.coded(batch["features"])
                yield batch.drop_columns("features").append_column("features", encoded)

        fields = [
            StructField(
                column, IntegerType() if column in encoding.categories else DoubleType()
            )
            for column in encoding.columns
        ]
        df = self.rows.select("label", "fold", "inner_fold", "features")
        return df.mapInArrow(
            encode_batches, df.schema[:-1].add("features", StructType(fields))
        )

    def raw_rows(self) -> DataFrame:
        """Return the identity columns and the raw features as top-level columns."""
        return self.stored.select(*IDENTITY, "features.*")

    def sampled_cells(self, training_set: TrainingSet, size: int) -> np.ndarray:
        """Return encoded cells for ``size`` sampled rows, or all rows if the set has fewer."""
        sample = self.sample.filter(training_set.holds(self.sample))
        if len(sample) < min(size, training_set.n_rows):
            sample = _collect_sample(
                self.stored.filter(training_set.condition), size, self.seed
            )
        return training_set.encoding.cells(sample["features"][:size].combine_chunks())


def _collect_sample(df: DataFrame, size: int, seed: int) -> pa.Table:
    return draw_sample(df, size, "background", seed=seed).toArrow().sort_by("draw_no")


def _build_training_sets(
    df: DataFrame, roles: FeatureRoles, n_folds: int, max_bins: int
) -> list[TrainingSet]:
    """Build the training sets by counting values once per fold and summing each set's folds."""
    group_keys = ["held_out"]
    counts_df = value_counts(
        df.select("fold", "features.*"), roles, ["fold"]
    ).selectExpr(
        "*",
        f"explode(array_remove(sequence({_FULL_DATA_FOLD}, {n_folds - 1}), fold)) AS held_out",
    )
    counts_df = materialize(
        regroup_counts(counts_df, group_keys) if n_folds else counts_df
    )
    # Models need an entry per category, so collect each once, with the sets that contain it.
    categories_df = (
        counts_df.filter("text IS NOT NULL")
        .groupBy("column_no", "text")
        .agg(F.collect_set("held_out").alias("sets"))
    )
    numeric_stats, modes, categories, class_counts = run_concurrently(
        df.sparkSession,
        lambda: numeric_statistics(
            counts_df, roles, group_keys, max_bins - 1
        ).collect(),
        lambda: categorical_statistics(counts_df, roles, group_keys).collect(),
        categories_df.collect,
        lambda: df.groupBy("fold", "inner_fold", "label").count().collect(),
    )

    def build_training_set(held_out: int) -> TrainingSet:
        def filter_stats(rows: list[Row]) -> list[Row]:
            return sorted(
                (r for r in rows if r.held_out == held_out), key=lambda r: r.column_no
            )

        row_counts = np.zeros((CALIBRATION_FOLDS, 2), np.int64)
        for fold, inner_fold, label, count in class_counts:
            row_counts[inner_fold, label] += count * (fold != held_out)
        if not row_counts.sum(axis=0).all():
            fold_suffix = (
                "" if held_out == _FULL_DATA_FOLD else f" outside fold {held_out}"
            )
            raise InputError(
                f"The training rows{fold_suffix} do not hold both classes."
            )
        return TrainingSet(
            _build_encoding(
                roles,
                filter_stats(numeric_stats),
                filter_stats(modes),
                [r for r in categories if held_out in r.sets],
            ),
            row_counts,
            {
                roles.names[r.column_no]: np.array(r.edges, float)
                for r in filter_stats(numeric_stats)
            },
            () if held_out == _FULL_DATA_FOLD else (("fold", held_out),),
        )

    return [
        build_training_set(held_out) for held_out in range(_FULL_DATA_FOLD, n_folds)
    ]


def _build_encoding(
    roles: FeatureRoles,
    numeric_stats: list[Row],
    modes: list[Row],
    categories: list[Row],
) -> Encoding:
    features = []
    for row in numeric_stats:
        column = roles.names[row.column_no]
        name = f"num__{to_original_name(column)}"
        features.append(Feature(name, column, row.fill_number, row.center, row.spread))
    fill_values = {row.column_no: row.fill_text for row in modes}
    for column_no, category in sorted((row.column_no, row.text) for row in categories):
        column = roles.names[column_no]
        name = f"cat__{to_original_name(column)}_{category}"
        features.append(
            Feature(name, column, fill_text=fill_values[column_no], category=category)
        )
    if not features:
        raise InputError("No feature has a value in the training rows.")
    return Encoding(features)
