"""Scoring for an exam feed that may contain corrected, duplicate or late-arriving messages.

Messages are keyed by ``exam_id`` and ``revision``; messages with the same key are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twofold.functions.columns import quote_identifier
from twofold.models.model import Model
from twofold.operators.scoring import required_columns, score_rows
from twofold.sources.committed import CommittedTable
from twofold.streaming.batches import start

MESSAGE_KEY = ["exam_id", "revision"]


def _select_scoring_columns(
    feed: DataFrame, models: Sequence[Model], *extra_columns: str
) -> DataFrame:
    """Validate the schema and prune unneeded columns so they are not read or shuffled."""
    for model in models:
        model.encoding.check_input(feed.schema)
    return feed.select(
        *map(
            quote_identifier,
            dict.fromkeys([*MESSAGE_KEY, *extra_columns, *required_columns(models)]),
        )
    )


def deduplicate_messages(
    feed: DataFrame, models: Sequence[Model], *extra_columns: str
) -> DataFrame:
    """Return distinct messages with their key, model input columns and ``extra_columns``."""
    return _select_scoring_columns(feed, models, *extra_columns).distinct()


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return each exam's latest revision. Map-side aggregation avoids skew from duplicates."""
    value_columns = [
        quote_identifier(name) for name in feed.columns if name != "exam_id"
    ]
    latest_df = feed.groupBy("exam_id").agg(
        F.max_by(F.struct(*value_columns), "revision").alias("_newest")
    )
    return latest_df.select("exam_id", "_newest.*")


def score_latest_revisions(
    feed: DataFrame, model: Model, *extra_columns: str
) -> DataFrame:
    """Return the score and prediction for each exam's latest revision, with ``extra_columns``."""
    scored_df = score_rows(
        get_latest_revisions(_select_scoring_columns(feed, [model], *extra_columns)),
        model,
    )
    return scored_df.select(*MESSAGE_KEY, *extra_columns, "score", "prediction")


class CurrentScores:
    """A merge-on-read table with the score of each exam's latest revision.

    A batch only appends its own rows, regardless of which exams it touches. Reads select each
    exam's latest revision, and compaction drops the superseded ones.
    """

    SCHEMA = """exam_id long, revision int, clinic string, taken_at timestamp_ntz,
                score double, prediction int"""

    def __init__(self, spark: SparkSession, model: Model, folder: str):
        self.model = model
        path = f"{folder}/current_scores"
        self.table = CommittedTable(
            spark, path, self.SCHEMA, condense=get_latest_revisions
        )

    def apply(self, messages_df: DataFrame, batch_id: object = None) -> None:
        """Merge a batch. This is idempotent and order-independent, so ``batch_id`` is unused."""
        self.table.append(
            score_latest_revisions(messages_df, self.model, "clinic", "taken_at"), None
        )

    def read(self) -> DataFrame:
        """Return the latest scored revision of each exam."""
        return get_latest_revisions(self.table.read())


class ScoreLog:
    """A table that records the score of every message exactly once.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of a streaming
    deduplication. The table itself serves as state: each batch is anti-joined against its keys.
    """

    SCHEMA = "exam_id long, revision int, sent_at timestamp_ntz, score double, prediction int"

    def __init__(self, spark: SparkSession, model: Model, folder: str):
        self.model, self.folder = model, folder
        self.table = CommittedTable(spark, f"{folder}/scores", self.SCHEMA)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Validate the stream's schema against the model's inputs and start the scoring query."""
        return start(
            _select_scoring_columns(feed, [self.model], "sent_at"),
            self.apply,
            self.folder,
            every=every,
        )

    def apply(self, messages_df: DataFrame, batch_id: object) -> None:
        """Score and append the messages that are not already in the table."""
        # Filter on the batch's ID range so Parquet min/max statistics can skip files outside it.
        id_range = messages_df.selectExpr("min(exam_id)", "max(exam_id)").first()
        existing_df = self.table.read().filter(F.col("exam_id").between(*id_range))
        new_df = deduplicate_messages(messages_df, [self.model], "sent_at").join(
            existing_df, MESSAGE_KEY, "anti"
        )
        scored_df = score_rows(new_df, self.model).select(
            *MESSAGE_KEY, "sent_at", "score", "prediction"
        )
        self.table.append(scored_df, batch_id)
