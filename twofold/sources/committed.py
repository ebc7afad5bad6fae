"""A Parquet sink with atomic, idempotent batch commits."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twofold.errors import InputError
from twofold.runtime import collect_bounded, create_local_dataframe
from twofold.sources.folders import folder_size_bytes, list_names
from twofold.sources.versions import VersionedDocumentStore, generate_version_name

MAX_PARTS = 1_000_000
MAX_APPENDED_FOLDERS = 32


def upsert_rows(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``stored`` with ``changes`` upserted on ``keys``."""
    return stored.join(changes, keys, "anti").unionByName(changes)


@dataclass(frozen=True)
class CommittedTable:
    """A Parquet table whose active data directories are listed in a versioned manifest.

    An interrupted batch leaves the previous version readable, and a committed batch id is never
    reapplied. ``part_by`` is a SQL expression for a row's integer partition id; a batch rewrites
    only the affected partitions. ``condense`` drops superseded rows during compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    part_by: str = "0"
    condense: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to ``partitions``."""
        directories = self._folders()
        selected_keys = (
            directories
            if partitions is None
            else [str(partition) for partition in partitions]
        )
        paths = [
            f"{self.path}/{directories[key]}"
            for key in selected_keys
            if key in directories
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def has_batch(self, batch_id: object) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return VersionedDocumentStore(self.spark, self.path).has(batch_id)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition ids of the rows in ``df``."""
        partitions = df.selectExpr(f"bigint({self.part_by})").distinct()
        return [
            partition
            for (partition,) in collect_bounded(
                partitions, MAX_PARTS, "parts in one batch"
            )
        ]

    def append(self, df: DataFrame, batch_id: object) -> None:
        """Add ``df`` to an append-only table, compacting it when it has too many directories."""
        if not self.has_batch(batch_id):
            self._add_folder(df, batch_id)
        if len(self._folders()) > MAX_APPENDED_FOLDERS:
            self.compact(keep=MAX_APPENDED_FOLDERS // 2)

    def replace(
        self, df: DataFrame, batch_id: object, partitions: Collection[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``."""
        if self.has_batch(batch_id):
            return
        batch_dir = f"data/{generate_version_name()}"
        partitioned_df = df.withColumn("part", F.expr(f"bigint({self.part_by})"))
        # Rebalance to coalesce small partitions into few files and split skewed ones across tasks.
        partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{self.path}/{batch_dir}"
        )
        cleared_keys = {str(partition) for partition in partitions}
        directories = {
            key: subdir
            for key, subdir in self._folders().items()
            if key not in cleared_keys
        }
        for name in list_names(self.spark, f"{self.path}/{batch_dir}"):
            directories[name.removeprefix("part=")] = f"{batch_dir}/{name}"
        self._publish(directories, batch_id)

    def merge(
        self,
        changes: DataFrame,
        batch_id: object,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(stored, changes)``."""
        if not self.has_batch(batch_id):
            self.replace(merge_fn(self.read(self.parts_of(changes)), changes), batch_id)

    def upsert(self, changes: DataFrame, batch_id: object, keys: list[str]) -> None:
        """Insert ``changes``, replacing the stored rows that have the same ``keys``."""
        self.merge(changes, batch_id, partial(upsert_rows, keys=keys))

    def compact(self, keep: int = 0) -> None:
        """Compact the appended directories into one, except for the ``keep`` largest."""
        sizes = {
            key: folder_size_bytes(self.spark, f"{self.path}/{subdir}")
            for key, subdir in self._folders().items()
        }
        keys_to_compact = sorted(sizes, key=sizes.get, reverse=True)[keep:]
        self._add_folder(
            self.condense(self.read(keys_to_compact)).hint("rebalance"),
            None,
            keys_to_compact,
        )

    def _add_folder(
        self, df: DataFrame, batch_id: object, replaced_keys: Collection[str] = ()
    ) -> None:
        batch_dir = f"data/{generate_version_name()}"
        df.write.parquet(f"{self.path}/{batch_dir}")
        retained_dirs = {
            key: subdir
            for key, subdir in self._folders().items()
            if key not in replaced_keys
        }
        self._publish({**retained_dirs, batch_dir: batch_dir}, batch_id)

    def _folders(self) -> dict[str, str]:
        manifest = VersionedDocumentStore(self.spark, self.path).latest()
        if manifest and manifest["part_by"] != self.part_by:
            raise InputError(
                f"The table at {self.path} is parted by {manifest['part_by']}."
            )
        return manifest["folders"] if manifest else {}

    def _publish(self, directories: dict[str, str], batch_id: object) -> None:
        manifest = {"part_by": self.part_by, "folders": directories}
        VersionedDocumentStore(self.spark, self.path).publish(manifest, batch_id)
