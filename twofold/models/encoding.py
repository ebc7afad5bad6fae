"""Preprocessing stored with a model: its input columns and how they are encoded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType, StructType

from twofold.errors import InputError
from twofold.functions.batches import pack_rows, unpack_binary
from twofold.functions.columns import finite_or_null, quote_identifier
from twofold.operators.splits import FeatureRoles

# Number of dense matrix elements a task encodes at a time, regardless of the feature count.
CHUNK_CELLS = 1 << 20

# Maps a matrix of encoded rows to one result per row.
RowFunction = Callable[[np.ndarray], np.ndarray]


class Feature(NamedTuple):
    """An encoded feature: a standardized numeric value or a one-hot indicator for ``category``."""

    name: str
    column: str
    fill_number: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    fill_text: str = ""
    category: str | None = None


def raw_features(roles: FeatureRoles) -> Column:
    """Build the struct of raw columns passed to tasks, cast to finite doubles and strings."""
    fields = [
        f"{finite_or_null(quote_identifier(name))} AS {quote_identifier(name)}"
        for name in roles.numeric
    ]
    fields += [
        f"string({quote_identifier(name)}) AS {quote_identifier(name)}"
        for name in roles.categorical
    ]
    return F.expr(f"struct({', '.join(fields)})")


class Encoding:
    """Converts batches of raw columns to encoded rows.

    The compact intermediate format, *cells*, has one value per raw column: a standardized number
    or a category code (-1 if unknown). Its size is independent of categorical cardinality.
    """

    def __init__(self, features: Iterable[Feature]):
        self.features = tuple(features)
        indices_by_column: dict[str, list[int]] = {}
        for feature_idx, feature in enumerate(self.features):
            indices_by_column.setdefault(feature.column, []).append(feature_idx)
        self.members = {
            column: np.array(indices) for column, indices in indices_by_column.items()
        }
        self.columns = tuple(indices_by_column)
        self.column_of = np.zeros(self.width, np.intp)
        self.code_of = np.full(self.width, -1, np.int32)
        for column_idx, (column, indices) in enumerate(indices_by_column.items()):
            self._check_column(column)
            self.column_of[indices] = column_idx
            if self.features[indices[0]].category is not None:
                self.code_of[indices] = np.arange(len(indices))

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def roles(self) -> FeatureRoles:
        numeric = tuple(
            feature.column for feature in self.features if feature.category is None
        )
        return FeatureRoles(
            numeric, tuple(name for name in self.columns if name not in numeric)
        )

    @cached_property
    def categories(self) -> dict[str, pa.Array]:
        """The known values of each categorical column, ordered by category code."""
        return {
            column: pa.array([feature.category for feature in self.features_of(column)])
            for column in self.roles.categorical
        }

    def reading(self, columns: Iterable[str]) -> Encoding:
        """Return a copy of this encoding with its input :attr:`columns` renamed."""
        renames = dict(zip(self.columns, columns, strict=True))
        return Encoding(
            feature._replace(column=renames[feature.column])
            for feature in self.features
        )

    def features_of(self, column: str) -> list[Feature]:
        return [self.features[feature_idx] for feature_idx in self.members[column]]

    def check_input(self, schema: StructType) -> None:
        """Validate that all required columns exist and numeric features have numeric types."""
        types = {field.name: field.dataType for field in schema}
        if missing := [name for name in self.columns if name not in types]:
            raise InputError(
                f"The input lacks columns that the model reads: {missing}."
            )
        numeric_types = (NumericType, NullType)
        if non_numeric := [
            name
            for name in self.roles.numeric
            if not isinstance(types[name], numeric_types)
        ]:
            raise InputError(
                f"The model reads these columns as numbers: {non_numeric}."
            )

    def cells(
        self, batch: pa.StructArray, code_maps: dict[str, np.ndarray] | None = None
    ) -> np.ndarray:
        """Convert a :func:`raw_features` batch to cells of shape ``(n_rows, n_columns)``.

        If ``code_maps`` from :meth:`codes_for` is given, the batch must come from :meth:`coded`.
        """
        cells = np.empty((len(batch), len(self.columns)), order="F")
        for column, col_cells in zip(self.columns, cells.T):
            values = batch.field(column)
            feature = self.features[self.members[column][0]]
            if feature.category is None:
                col_cells[:] = values.to_numpy(zero_copy_only=False)
                col_cells[np.isnan(col_cells)] = feature.fill_number
                col_cells[:] = (col_cells - feature.center) / feature.spread
            elif code_maps:
                col_cells[:] = code_maps[column][values.to_numpy()]
            else:
                col_cells[:] = self._codes(column, values.fill_null(feature.fill_text))
        return cells

    def _codes(self, column: str, values: pa.Array) -> pa.Array:
        return pc.index_in(values, self.categories[column].cast(values.type)).fill_null(
            -1
        )

    def coded(self, batch: pa.StructArray) -> pa.StructArray:
        """Replace category strings with codes and nulls with -1. Assumes no unseen categories."""
        fields = (
            (
                self._codes(name, batch.field(name))
                if name in self.categories
                else batch.field(name)
            )
            for name in self.columns
        )
        return pa.StructArray.from_arrays(list(fields), self.columns)

    def codes_for(self, other: Encoding) -> dict[str, np.ndarray]:
        """Build per-column lookup arrays from ``other``'s category codes to this encoding's.

        The last entry of each array is the code imputed for missing values.
        """
        code_maps = {}
        for column in self.categories:
            fill_value = pa.array([self.features[self.members[column][0]].fill_text])
            values = pa.concat_arrays([other.categories[column], fill_value])
            code_maps[column] = self._codes(column, values).to_numpy()
        return code_maps

    def compact(self, rows: np.ndarray) -> np.ndarray:
        """Convert dense encoded rows to cells. This is the inverse of :meth:`dense`."""
        cells = np.empty((len(rows), len(self.columns)))
        for indices, col_cells in zip(self.members.values(), cells.T):
            codes = self.code_of[indices]
            col_cells[:] = (
                rows[:, indices[0]]
                if codes[0] < 0
                else rows[:, indices] @ (codes + 1) - 1
            )
        return cells

    def dense(self, cells: np.ndarray) -> np.ndarray:
        """Expand cells to a dense matrix of shape ``(n_rows, n_features)``."""
        rows = np.zeros((len(cells), self.width))
        for indices, col_cells in zip(self.members.values(), cells.T):
            if self.code_of[indices[0]] < 0:
                rows[:, indices[0]] = col_cells
            else:
                known_idx = np.flatnonzero(col_cells >= 0)
                rows.ravel()[
                    known_idx * self.width
                    + indices[col_cells[known_idx].astype(np.intp)]
                ] = 1
        return rows

    def dense_chunks(self, cells: np.ndarray) -> Iterator[np.ndarray]:
        """Yield :meth:`dense` output in bounded chunks; empty input yields one empty chunk."""
        chunk_size = max(1, CHUNK_CELLS // self.width)
        for start in range(0, max(len(cells), 1), chunk_size):
            yield self.dense(cells[start : start + chunk_size])

    def apply(self, function: RowFunction, batch: pa.StructArray) -> np.ndarray:
        """Encode a raw batch and apply ``function``, evaluating each distinct row only once."""
        packed = pack_rows(self.cells(batch)).dictionary_encode()
        distinct = unpack_binary(packed.dictionary, np.float64).reshape(
            -1, len(self.columns)
        )
        results = np.concatenate(
            [function(rows) for rows in self.dense_chunks(distinct)]
        )
        return results[packed.indices.to_numpy()]

    def weighted_sum(self, weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Compute each row's dot product with ``weights`` in time independent of encoded width."""
        total = np.zeros(len(cells))
        for indices, col_cells in zip(self.members.values(), cells.T):
            if self.code_of[indices[0]] < 0:
                total += weights[indices[0]] * col_cells
            else:
                total += np.where(
                    col_cells < 0, 0, weights[indices[col_cells.astype(np.intp)]]
                )
        return total

    def _check_column(self, column: str) -> None:
        features = self.features_of(column)
        categories = {feature.category for feature in features}
        has_mixed_types = len(features) > 1 and None in categories
        if (
            has_mixed_types
            or len(categories) < len(features)
            or len({f.fill_text for f in features}) > 1
        ):
            raise InputError(
                f"The encoded features of column {column!r} contradict each other."
            )
