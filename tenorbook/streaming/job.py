"""Common streaming job logic: checkpointing alongside the outputs, triggers and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenorbook.session import is_single_machine, temporary_settings
from tenorbook.sources.outputs import OutputFolder

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults the session can override: RocksDB, with one store per core on a single machine.

    Spark opens one state store per shuffle partition and never coalesces them, however small they are.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_single_machine(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def drop_local_duplicates(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate within each Arrow batch so that bursts of redelivered messages are dropped before a shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first message for each ID and drop duplicates, however late they arrive."""
    return drop_local_duplicates(stream_df, id_column).dropDuplicates([id_column])


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write it in micro-batches.

    Spark retries an interrupted micro-batch with the same batch ID, and writes to the sink tables are
    idempotent per batch ID. Together these give exactly-once semantics.
    """

    streams: tuple[str, ...]
    """Names of the input streams passed to ``transform``, in order."""
    static_tables: tuple[str, ...] = ()
    """Names of the book's tables passed to the constructor after ``outputs``."""
    output_mode = "append"
    has_state = True

    def __init__(self, outputs: OutputFolder) -> None:
        self.outputs = outputs

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the output streaming DataFrame from the input streams."""

    @abstractmethod
    def store(self, batch_id: str, batch_df: DataFrame) -> None:
        """Write one output micro-batch. Must be idempotent for a given batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at an interval such as ``"5 minutes"`` or else with ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.outputs.claim(f"{type(self).__name__}_checkpoint"),
            )
            .trigger(**trigger)
            .foreachBatch(self._store_batch)
        )
        with temporary_settings(
            self.outputs.spark, _state_settings(self.outputs.spark)
        ):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_state:
            # Stage the batch: committing state requires consuming all rows exactly once, even if the batch was
            # already written. Caching would not guarantee that, as the cache is missed when a plan uses it twice.
            staging_table = f"{type(self).__name__}_batch"
            if not self.outputs.replace(staging_table, batch_df):
                return
            batch_df = self.outputs.read(staging_table)
        self.store(str(batch_id), batch_df)
