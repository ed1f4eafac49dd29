"""Base class for streaming jobs: query lifecycle and exactly-once micro-batch processing."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchside.files import materialize
from pitchside.sources.store import Store, Table, Transaction
from pitchside.streaming.inputs import LiveInput

LIVE_TRIGGER_INTERVAL = "5 seconds"
# Store progress key for the number of rows dropped by the watermark.
BEHIND_HORIZON = "behind_horizon"

_query_start_lock = threading.Lock()
_log = logging.getLogger(__name__)

# Applied unless set on the session. State grows with event volume, so keep it on disk rather than on the heap.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def _use_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config at startup, so it retains them."""
    unset_keys = [key for key in _STREAM_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STREAM_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LiveJob(ABC):
    """A streaming query that incrementally updates the tables in `folder`.

    The folder also holds the query's checkpoint. Each batch ID is committed together with the batch's writes, so a
    batch that Spark replays after a failure is detected and skipped.
    """

    output: Table

    def __init__(self, inputs: LiveInput, folder: str):
        self.inputs = inputs
        self.store = Store(inputs.spark, folder)
        self.checkpoint = f"{self.store.folder}/_checkpoint"
        self._idle = threading.Event()
        self._idle.set()
        self._query: StreamingQuery | None = None

    @property
    def players(self) -> DataFrame:
        """The current snapshot of the player register."""
        return self.inputs.table("players")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame, which runs in update output mode."""

    @abstractmethod
    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        """Apply one micro-batch to the tables."""

    def prepare(self) -> None:
        """Initialise the tables that must exist before the first batch. Called on every start."""

    def end_input(self) -> None:
        """Flush any pending state at the end of the input."""

    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""
        return self.store.read(self.output)

    def catch_up(self) -> None:
        """Process all available input, then stop. The next run resumes from the checkpoint."""
        self._start(availableNow=True).awaitTermination()
        self._count_dropped_rows()

    def complete(self) -> DataFrame:
        """Process a bounded input to completion and return the output table."""
        self.catch_up()
        self.end_input()
        return self.result()

    def run_until(
        self, stop_event: threading.Event, interval: str = LIVE_TRIGGER_INTERVAL
    ) -> None:
        """Process new input every `interval` until `stop_event` is set. Any in-flight batch is committed first."""
        query = self._start(processingTime=interval)
        try:
            while not stop_event.is_set() and not query.awaitTermination(timeout=1):
                continue
            self._idle.wait()
        finally:
            query.stop()
        self._count_dropped_rows()

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and commit a batch, skipping it if it has already been committed."""
        last_batch_id = self.store.progress.get("batch_id", -1)
        if batch_id == last_batch_id:
            # Force evaluation: Spark only commits the query's state if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"The checkpoint is at batch {batch_id}, but the tables are at batch {last_batch_id}."
            )
        self._idle.clear()
        try:
            self._count_dropped_rows()
            with self.store.transaction() as txn:
                self.apply(materialize(batch, reader=self.store.spark), txn)
                txn.progress["batch_id"] = batch_id
        finally:
            self._idle.set()

    def _start(self, **trigger) -> StreamingQuery:
        self.prepare()
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_once)
            .trigger(**trigger)
        )
        with _query_start_lock, _use_stream_defaults(self.store.spark):
            self._query = writer.option("checkpointLocation", self.checkpoint).start()
        return self._query

    def _count_dropped_rows(self) -> None:
        """Record how many rows the watermark dropped in completed batches. Spark counts them after aggregation."""
        for progress in (
            self._query.recentProgress if self._query and self.inputs.horizon else []
        ):
            n_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if n_dropped and progress.batchId > self.store.progress.get(
                "last_batch_with_drops", -1
            ):
                _log.warning(
                    "Batch %d dropped %d rows that came behind the horizon.",
                    progress.batchId,
                    n_dropped,
                )
                with self.store.transaction() as txn:
                    txn.progress[BEHIND_HORIZON] = (
                        txn.progress.get(BEHIND_HORIZON, 0) + n_dropped
                    )
                    txn.progress["last_batch_with_drops"] = progress.batchId


def merge_aggregates(
    txn: Transaction, table: Table, updates: DataFrame, merge_exprs: Sequence[Column]
) -> DataFrame:
    """Merge `updates` (one row per key) with the existing rows for the same keys by aggregating with `merge_exprs`."""
    if not txn.has(table):
        return updates
    updates = materialize(updates)
    existing = txn.read_matching(table, updates.select(*table.key))
    return (
        updates.unionByName(existing, allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(*merge_exprs)
    )
