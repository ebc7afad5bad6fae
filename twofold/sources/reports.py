"""Report storage in a job's output directory, with one subdirectory per report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twofold.functions.columns import quote_identifier
from twofold.runtime import create_local_dataframe, output_folder
from twofold.sources.folders import list_names, write_json_document, write_text
from twofold.sources.versions import VersionedDocumentStore, generate_version_name

# Use standard CSV quoting and preserve whitespace so that any feature name round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "json": {"ignoreNullFields": False}}

# A non-default nullValue prevents quoted empty strings from being read as null.
_READ_OPTIONS = {"csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}}


@dataclass(frozen=True)
class ReportStore:
    """Writes named reports to ``<folder>/<name>/version=<time>/`` and reads their latest versions.

    Writing an existing report replaces it. If ``by`` is given, the report is partitioned by that
    column and only the partitions being written are replaced.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> ReportStore:
        """Create a store in ``out_dir``, or in a new shared directory if none is given."""
        return cls(spark, output_folder(spark, out_dir, job_name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet and read it back so downstream steps avoid recomputing it."""
        output_path = self._write(name, df, by, "parquet")
        return self.spark.read.schema(df.schema).parquet(output_path)

    def csv(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Write ``df`` as CSV with a header row."""
        self._write(name, df, by, "csv")

    def json(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Write ``df`` as JSON Lines, including null fields."""
        self._write(name, df, by, "json")

    def lines(self, name: str, df: DataFrame, by: str | None = None) -> None:
        """Write ``df`` as plain text. It must have a single string column apart from ``by``."""
        self._write(name, df, by, "text")

    def document(self, name: str, content: object) -> None:
        """Write a small driver-side object to the JSON file ``name``."""
        write_json_document(self.spark, self.path(name), content)

    def text(self, name: str, content: str) -> None:
        """Write a small driver-side string to the file ``name``."""
        write_text(self.spark, self.path(name), content)

    def current_folders(self, name: str) -> list[str]:
        """Return the data directories of a report's latest version."""
        manifest = VersionedDocumentStore(self.spark, self.path(name)).latest() or {}
        return [self.path(f"{name}/{folder}") for folder in manifest.values()]

    def read(self, name: str, file_format: str, schema: StructType | str) -> DataFrame:
        """Read the latest version of a report."""
        if not (folders := self.current_folders(name)):
            return create_local_dataframe(self.spark, [], schema)
        options = {"basePath": self.path(name), **_READ_OPTIONS.get(file_format, {})}
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = self.spark.read.load(folders, file_format, read_schema, **options)
        return df.select(*map(quote_identifier, read_schema.names))

    def _write(self, name: str, df: DataFrame, by: str | None, file_format: str) -> str:
        version_store = VersionedDocumentStore(self.spark, self.path(name))
        version = f"version={generate_version_name()}"
        folder = self.path(f"{name}/{version}")
        df.write.save(
            folder, file_format, partitionBy=by, **_WRITE_OPTIONS.get(file_format, {})
        )
        if by is None:
            version_store.publish({"all": version})
        else:
            partition_paths = {
                partition: f"{version}/{partition}"
                for partition in list_names(self.spark, folder)
            }
            version_store.publish({**(version_store.latest() or {}), **partition_paths})
        return folder
