"""Atomic, non-destructive replacement of stored data.

New data is written to a new directory and committed by publishing a small, numbered JSON document
that points to it. Readers use the latest document, so they never see an interrupted job's partial
writes. Each path supports a single writer at a time. Cleanup of superseded directories is left to
a retention policy.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from twofold.sources.folders import (
    exists,
    publish_document,
    read_json_document,
    write_text,
)


def generate_version_name() -> str:
    """Return a unique version name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class VersionedDocumentStore:
    """A versioned log of the JSON documents published for ``path``.

    Lookups never list the directory, so they stay fast even for long-running streams.
    """

    spark: SparkSession
    path: str

    def latest(self) -> Any | None:
        """Return the latest document, or ``None`` if nothing has been published."""
        return self._entry(self._count()).get("current")

    def has(self, tag: object) -> bool:
        """Return whether any document was published with ``tag``."""
        latest_entry = self._entry(self._count())
        return latest_entry.get("tag") == str(tag) or exists(
            self.spark, self._marker(str(tag))
        )

    def publish(self, document: Any, tag: object = None) -> None:
        """Publish ``document`` as the latest version, writing a marker for any superseded tag."""
        latest_version = self._count()
        if (previous_tag := self._entry(latest_version).get("tag")) is not None:
            write_text(self.spark, self._marker(previous_tag), "")
        entry = {"tag": None if tag is None else str(tag), "current": document}
        publish_document(self.spark, self._file(latest_version + 1), entry)

    def _file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _marker(self, tag: str) -> str:
        return f"{self.path}/_versions/tag-{quote(tag, safe='')}"

    def _entry(self, number: int) -> dict[str, Any]:
        return read_json_document(self.spark, self._file(number)) if number else {}

    def _count(self) -> int:
        """Find the latest version number by binary search, as versions are contiguous from 1."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
