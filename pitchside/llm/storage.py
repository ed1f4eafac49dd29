"""Helpers for broadcasting models to tasks and accessing binary files on any Arrow-supported filesystem."""

import os
import pickle
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_BUFFER_BYTES = 2**20


class _PortablePickle:
    """Wrapper that unpickles to the wrapped object, even where that object's class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PortablePickle(model))


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and path. Spark paths aren't percent-encoded and use `s3a` for S3."""
    if not urlsplit(path).scheme:
        return FileSystem.from_uri(os.path.abspath(path))
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def make_folder(path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads of its raw bytes."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it to `path` on success.

    Failed or concurrent task attempts therefore never expose a partial file to readers.
    """
    fs, target_path = _resolve_filesystem(path)
    parent_dir, _, name = target_path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, target_path)
