"""Helpers for processing archive files on executors, one task per file.

Files are streamed through PyArrow filesystems (local or mounted, HDFS, S3, GCS), so a task reads one record into
memory at a time regardless of file size.
"""

import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lienbook.llm.arrays import CHUNK_BYTES
from lienbook.storage import files

_BUFFER_BYTES = 2**16
_ROW_OVERHEAD_BYTES = 512


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, so that it resolves the same way on every node."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_archives(spark: SparkSession, root_dir: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` and relative ``name`` of each file with the given extension, gzipped or not."""
    listing = spark.read.load(
        root_dir,
        "binaryFile",
        pathGlobFilter=f"*.{extension}{{,.gz}}",
        recursiveFileLookup=True,
    )
    return listing.select(
        "path",
        F.substr("path", F.lit(len(qualify_path(spark, root_dir)) + 2)).alias("name"),
    )


def flat_map_files(
    archives: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``archives``, emitting Arrow batches bounded by total ``payload`` size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for archive in batch.to_pylist()
            for row in func(archive)
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + _ROW_OVERHEAD_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return archives.repartition(max(archives.count(), 1)).mapInArrow(
        process_partition, schema
    )


@contextmanager
def reading(uri: str) -> Iterator[io.BufferedReader]:
    """Open a buffered input stream, decompressing the file if its name ends in ``.gz``."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression="detect") as stream:
        yield io.BufferedReader(stream, _BUFFER_BYTES)


@contextmanager
def publishing(uri: str) -> Iterator[BinaryIO]:
    """Open an output stream to a hidden temporary file, and move the file to ``uri`` on success."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))
