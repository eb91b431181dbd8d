"""Group the Parquet files in a folder by schema.

Spark can merge schemas, but fails when a column's type has changed, and cannot distinguish a missing column from
a null one. Instead, tasks read only the file footers, and Spark infers the schema from one file per group.
"""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrangle.operators.parallel import map_concurrently
from quadrangle.sources.folders import output_folder
from quadrangle.sources.task_files import task_file_system

log = logging.getLogger(__name__)


class FileLayout(NamedTuple):
    """A group of files with identical column names, order and types."""

    schema: StructType
    files: list[str]

    def read(self, spark: SparkSession) -> DataFrame:
        return _read(spark.read.schema(self.schema), self.files)


def file_layouts(spark: SparkSession, folder: str) -> list[FileLayout]:
    """Return the layouts of all non-hidden files under ``folder``, recursively, ordered by their first file.

    The driver collects only the file listing, as it does for any read.
    """
    folder = output_folder(spark, folder)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    files_by_digest = defaultdict(list)
    for path, digest in sorted(
        files_df.select("path", _footer_digest(folder)).collect()
    ):
        files_by_digest[digest].append(path)

    layouts: dict[str, FileLayout] = {}
    schemas = map_concurrently(
        spark,
        lambda files: _read(spark.read, files[:1]).schema,
        files_by_digest.values(),
    )
    for schema, files in zip(schemas, files_by_digest.values()):
        layouts.setdefault(schema.simpleString(), FileLayout(schema, [])).files.extend(
            files
        )
    return list(layouts.values())


def _footer_digest(folder: str) -> Column:
    """Return a fingerprint column that matches for two files only if their schemas match."""
    try:
        file_system, root = task_file_system(folder)
    except OSError as error:
        log.warning("asking Spark for the schema of every single file, since %s", error)
        return F.col("path")

    def hash_schema(path: str) -> bytes:
        try:
            with file_system.open_input_file(root + path.removeprefix(folder)) as file:
                schema = pq.read_metadata(file).schema
        except pa.ArrowInvalid as error:
            raise ValueError(f"{path} is no Parquet file: {error}") from error
        columns = [
            (column.path, column.physical_type, str(column.logical_type))
            for column in schema
        ]
        return hashlib.sha256(repr(columns).encode()).digest()

    @F.arrow_udf("binary")
    def hash_schema_udf(paths: pa.Array) -> pa.Array:
        return pa.array(map(hash_schema, paths.to_pylist()), pa.binary())

    return hash_schema_udf("path")


def _read(reader: DataFrameReader, files: Sequence[str]) -> DataFrame:
    """Read ``files`` without glob expansion or partition discovery, so folders like ``year=2025`` add no column."""
    escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in files)
    return reader.option("recursiveFileLookup", "true").parquet(*escaped_paths)
