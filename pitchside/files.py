"""Utilities for small metadata files and scratch tables on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.skew import estimated_bytes

_SHUFFLE_CLEANUP_MIN_BYTES = 32 * 2**20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host, as Spark would resolve it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def drafting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, then rename it to `path`. Raise `FileExistsError` if `path` already exists.

    The commit is atomic on file systems with atomic rename. HDFS and Azure Data Lake also guarantee that only one
    concurrent writer succeeds; elsewhere, writers can race between the existence check and the rename.
    """
    parent_dir, _, name = path.rpartition("/")
    staging_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    yield staging_path
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target_path
    ):
        raise FileExistsError(path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, without overwriting an existing file."""
    with drafting(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="pitchside-")).as_uri()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    parent_dir = (
        _scope.get()
        or f"{get_checkpoint_dir(spark)}/pitchside-{spark.sparkContext.applicationId}"
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a dedicated directory for scratch tables written in this context, and delete it on exit.

    Long-running jobs wrap each unit of work in a scope so that scratch data does not accumulate.
    """
    scope_dir = new_scratch_path(spark, "scope")
    fs, hadoop_path = _get_fs_and_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, *partition_by: str, reader: SparkSession | None = None
) -> DataFrame:
    """Truncate lineage by writing the rows to a scratch table and reading them back, in the `reader` session if given.

    The Parquet copy survives executor loss, supports column pruning, and gives the optimizer accurate size statistics.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def clean_up_shuffle_files(source: DataFrame) -> None:
    """Trigger cleanup of unreferenced shuffle files, unless the `source` DataFrame is small.

    Spark removes them on driver JVM garbage collection, which may not run for 30 minutes on an idle driver.
    """
    if estimated_bytes(source) >= _SHUFFLE_CLEANUP_MIN_BYTES:
        source.sparkSession._jvm.System.gc()
