"""Start, stop and resume streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from blotter import limits
from blotter.schema import FEED_TYPES, to_ddl
from blotter.session import overridden
from blotter.sources.parquet import load_table
from blotter.sources.replay import ReplayWaves, replay_feed

REPLAY_WAVES = 3

_POLL_SECONDS = 5

# State grows with the number of incidents, so store it off-heap unless the session config overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamingJob(ABC):
    """One or more streaming queries over ``source``, with all output and checkpoints stored under ``folder``."""

    def __init__(self, source: DataFrame, folder: str):
        self.spark = source.sparkSession
        self.source = source
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, configured except for the trigger and checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, with a trigger such as ``processingTime="1 minute"``.

        The number of state partitions is fixed on the first start. It is derived from the core count unless set
        in the session config.
        """
        defaults = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(limits.num_tasks_for_cores(self.spark)),
        }
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        with overridden(self.spark, missing_settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        _await_all(self.start(availableNow=True))

    def keep_up(self, interval: str) -> None:
        """Process new input at every ``interval``, such as ``1 minute``, until stopped or a query fails."""
        _await_all(self.start(processingTime=interval))

    def replay(self, waves: ReplayWaves) -> DataFrame:
        """Process each replay wave in a separate run, then return the result."""
        for _ in waves:
            self.catch_up()
        return self.result()


def create_landing_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    """Create a reader for a landing directory. ``max_files`` limits the files per batch, read oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def feed_stream(
    spark: SparkSession, landing_path: str, max_files: int | None = None
) -> DataFrame:
    """Stream deliveries from the Parquet files under ``landing_path``."""
    return create_landing_reader(spark, to_ddl(FEED_TYPES), max_files).parquet(
        landing_path
    )


def create_replay_stream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ReplayWaves]:
    """Return a stream of the archived deliveries and the replay waves that populate it when iterated."""
    waves = replay_feed(load_table(spark, data_dir, "incident_feed"), REPLAY_WAVES)
    return feed_stream(spark, waves.landing), waves


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, promptly stop the others and raise its exception."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
