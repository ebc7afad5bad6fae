"""Stored tables must not depend on batch sizes, arrival order, replays or restarts."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from twofold.errors import InputError
from twofold.sources import versions
from twofold.sources.model_tables import read_model
from twofold.sources.tables import read_table, read_table_stream
from twofold.streaming.feed_scores import ScoreLog


def inject_publish_failure(monkeypatch, after_commit):
    """Simulate a crash immediately before or after a batch is committed to a table."""
    publish = versions.publish_document

    def crash(*args):
        if after_commit:
            publish(*args)
        raise OSError("made-up crash")

    monkeypatch.setattr(versions, "publish_document", crash)


def test_versioned_store_returns_latest_document_and_tracks_all_tags(spark, tmp_path):
    store = versions.VersionedDocumentStore(spark, str(tmp_path))
    assert store.latest() is None
    for number in range(10):
        assert not store.has(number)
        store.publish({"number": number}, tag=number)
        assert store.latest() == {"number": number}
    store.publish("untagged")
    assert all(map(store.has, range(10))) and not store.has("None")


def test_rejects_stream_missing_model_input_columns(spark, small_tables, tmp_path):
    score_log = ScoreLog(
        spark, read_model(spark, small_tables, "logreg_l2"), str(tmp_path)
    )
    with pytest.raises(InputError, match="vessels"):
        score_log.start(
            read_table_stream(spark, small_tables, "exam_feed").drop("vessels")
        )
