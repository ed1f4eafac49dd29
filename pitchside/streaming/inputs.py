"""Input sources for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources.tables import read_table, stream_table
from pitchside.sources.text import stream_lines


@dataclass(frozen=True)
class LiveInput:
    """A season folder that is still being written to. To stream from another source, override `events` or `lines`.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch, read oldest first. Defaults to all new files.
        horizon: Watermark delay on `received_at`, such as "1 hour". Older event IDs are evicted from state, and rows
            behind the watermark are dropped and counted as `behind_horizon` in the store's progress.
            By default all IDs stay in state, rows may arrive in any order, and none are dropped.
        feed_folder: A folder of numbered JSON Lines files to stream instead of the `feed_lines` table.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    horizon: str | None = None
    feed_folder: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a table's current rows. Jobs call this every micro-batch to pick up new records without a restart."""
        return read_table(self.spark, self.folder, name)

    def events(self) -> DataFrame:
        """Return the stream of stored events, with a watermark if `horizon` is set."""
        events = stream_table(
            self.spark, self.folder, "match_events", self.files_per_batch
        )
        return (
            events.withWatermark("received_at", self.horizon)
            if self.horizon
            else events
        )

    def headers(self) -> DataFrame:
        """Return the stream of stored match headers."""
        return stream_table(
            self.spark, self.folder, "match_headers", self.files_per_batch
        )

    def lines(self) -> DataFrame:
        """Return the stream of raw feed lines."""
        if self.feed_folder:
            return stream_lines(self.spark, self.feed_folder, self.files_per_batch)
        return stream_table(self.spark, self.folder, "feed_lines", self.files_per_batch)
