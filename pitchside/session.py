"""SparkSession setup and accessors for the configuration that the library reads."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HEAVY_KEY_ROWS = "spark.pitchside.heavyKeyRows"
BUCKET_BYTES = "spark.pitchside.bucketBytes"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default encoding, this one has statistics that enable data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and monthly jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI or tests. The library also works with any other classic SparkSession."""
    builder = SparkSession.builder.appName("pitchside").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def heavy_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HEAVY_KEY_ROWS, "100000"))


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size: roughly the bytes read from each table part to look up one key."""
    return int(spark.conf.get(BUCKET_BYTES, str(2 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes. A negative value means broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
