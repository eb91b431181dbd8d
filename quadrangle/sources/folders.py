"""File and folder utilities for any Hadoop-compatible file system."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Output folders created by this run. No other output is ever deleted.
_own_folders: set[str] = set()


@cache
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [status.getLen() for status in file_system.globStatus(hadoop_path) or ()]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder to a path that does not exist yet. Atomic on file systems with real directories."""
    (file_system, source), (_, destination) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_new_folder(folder: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a previously unused folder path and register the folder as owned by this run."""
    write(folder)
    _own_folders.add(folder)


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if ``write_new_folder`` created it or an ancestor in this run. Return True if deleted."""
    segments = folder.split("/")
    if ".." in segments or _own_folders.isdisjoint(
        "/".join(segments[: i + 1]) for i in range(len(segments))
    ):
        return False
    _own_folders.discard(folder)
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.delete(hadoop_path, True)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_fallback_folder()


@cache
def _local_fallback_folder() -> str:
    """Create a temporary folder for local mode, where any folder is shared. Leaves the session config unchanged."""
    return f"file:{tempfile.mkdtemp(prefix='quadrangle-')}"


def _generate_unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/quadrangle-{purpose}-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _generate_unique_path(spark, "scratch")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty folder that is deleted when the context exits."""
    folder = _generate_unique_path(spark, "scratch")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def output_folder(spark: SparkSession, target: str | None) -> str:
    """Return the fully qualified path of ``target``, defaulting to a new path under the shared folder."""
    if target is None:
        target = _generate_unique_path(spark, "output")
        log.info("no target given, writing to %s", target)
    file_system, hadoop_path = _resolve_path(spark, str(target))
    return file_system.makeQualified(hadoop_path).toString()
