"""Files that tasks write and read themselves, in any store that pyarrow reaches."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession


def open_output(path: str) -> NativeFile:
    """A new file at ``path`` (a URI or an absolute path); missing folders are made."""
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_input(path: str) -> NativeFile:
    """Random access to the file at ``path``."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def attempt_path(folder: str, suffix: str) -> str:
    """A name that no other attempt of a task uses.

    A task that is run twice leaves two files; only the one that its
    returned row names is ever read.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
