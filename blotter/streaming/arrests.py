"""Streaming jobs that track follow-up arrests and predict arrests as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from blotter.ml.classifier import load_model, predict
from blotter.operators.deliveries import earliest_delivery
from blotter.operators.projection import with_totals
from blotter.plans.prediction.outcome import train_and_save
from blotter.schema import to_ddl
from blotter.sources.parquet import load_table
from blotter.streaming.job import StreamingJob, create_replay_stream
from blotter.streaming.tables import BatchTable, KeyedTable, TotalsTable
from blotter.workspace import scratch_path


class ArrestFollowups(StreamingJob):
    """Matches each incident first reported without an arrest to the first later delivery that reports one.

    The state per id is its first delivery and its first arrest. Whether a follow-up is ``open`` or ``expired``
    depends only on the feed's latest arrival time, so the status is computed at read time and needs no timers.
    """

    _TYPES = {
        "id": "bigint",
        "opened_at": "timestamp_ntz",
        "opened_as": "string",
        "arrest_row_id": "bigint",
        "arrest_seen_at": "timestamp_ntz",
        "last_seen_at": "timestamp_ntz",
    }

    def __init__(self, feed: DataFrame, folder: str, days: int = 30):
        super().__init__(feed, folder)
        self._days = int(days)
        self.table = KeyedTable(
            self.spark, f"{folder}/followups", to_ddl(self._TYPES), ["id"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        state_df = self.source.groupBy("id").agg(
            earliest_delivery("arrest").alias("opening"),
            earliest_delivery(where="arrest = 'true'").alias("arrested"),
            F.max("received_at").alias("last_seen_at"),
        )
        flat_df = state_df.select(
            "id",
            "opening.received_at",
            "opening.arrest",
            "arrested.row_id",
            "arrested.received_at",
            "last_seen_at",
        )
        return {
            "followups": flat_df.toDF(*self._TYPES)
            .writeStream.outputMode("update")
            .foreachBatch(self.table.write)
        }

    def result(self) -> DataFrame:
        """Return every incident first reported without an arrest, with its follow-up and ``status``."""
        state_df = self.table.read()
        followups_df = with_totals(
            state_df.where("opened_as = 'false'"), state_df, now=F.max("last_seen_at")
        )
        deadline = col("opened_at") + expr(f"INTERVAL {self._days} DAYS")
        within_deadline = col("arrest_seen_at") <= deadline
        arrest_cols = (
            when(within_deadline, col(name)).alias(name)
            for name in ("arrest_row_id", "arrest_seen_at")
        )
        status = (
            when(within_deadline, "arrested")
            .when(col("now") > deadline, "expired")
            .otherwise("open")
        )
        return followups_df.select(
            "id", "opened_at", *arrest_cols, status.alias("status")
        )


class ArrestScores(StreamingJob):
    """Scores every delivery with a saved model and maintains daily evaluation counts."""

    _SCORE_TYPES = {
        "row_id": "bigint",
        "id": "bigint",
        "received_at": "timestamp_ntz",
        "arrest": "string",
        "probability": "double",
        "prediction": "double",
    }
    _TALLIES = {
        "scored": "true",
        "labelled": "arrest IN ('true', 'false')",
        "arrests": "arrest = 'true'",
        "tp": "arrest = 'true' AND prediction = 1",
        "fp": "arrest = 'false' AND prediction = 1",
    }

    def __init__(self, feed: DataFrame, folder: str, model_path: str):
        super().__init__(feed, folder)
        self._model = load_model(model_path)
        self.scores = BatchTable(
            self.spark, f"{folder}/scores", to_ddl(self._SCORE_TYPES)
        )
        self.tally = TotalsTable(
            self.spark, f"{folder}/tally", {"received_on": "date"}, list(self._TALLIES)
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        scores_df = predict(self._model, self.source).select(*self._SCORE_TYPES)
        return {"scores": scores_df.writeStream.foreachBatch(self._record)}

    def result(self) -> DataFrame:
        """Return the evaluation counts per arrival date."""
        return self.tally.read()

    def _record(self, scores_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's scores, then update the counts from the stored rows to avoid scoring twice."""
        self.scores.write(scores_df, batch_id)
        stored_df = self.scores.read_last(before=batch_id + 1)
        indicator_exprs = (
            f"if({condition}, 1L, 0L) AS {name}"
            for name, condition in self._TALLIES.items()
        )
        self.tally.add(
            stored_df.selectExpr("date(received_at) AS received_on", *indicator_exprs),
            batch_id,
        )


def run_stream_arrest_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the final arrest follow-ups."""
    feed, replay_batches = create_replay_stream(spark, data_dir)
    return ArrestFollowups(feed, scratch_path(spark, "stream")).replay(replay_batches)


def run_stream_arrest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored incidents, then score the replayed feed with the saved model."""
    model_path = scratch_path(spark, "model")
    train_and_save(load_table(spark, data_dir, "incidents"), model_path)
    feed, replay_batches = create_replay_stream(spark, data_dir)
    return ArrestScores(feed, scratch_path(spark, "stream"), model_path).replay(
        replay_batches
    )
