"""Read and write web archive files on the executors."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.tasks import (
    arrow_schema,
    rows_to_batches,
    map_batches,
    batches_to_rows,
)
from airshed.sources.files import Location

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_MANIFEST = "_manifest"
_MANIFEST_DDL = "name string, bytes bigint"


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `name` and `content` of each file in a directory.

    Each file must fit in a task's memory. If the directory was created by `write_files`,
    uncommitted files are skipped.
    """
    binary_df = spark.read.format("binaryFile").load(input_dir)
    files_df = binary_df.select(
        F.substring_index("path", "/", -1).alias("name"), "content"
    )
    manifest = Location(spark, input_dir) / _MANIFEST
    if not manifest.exists():
        return files_df
    committed_df = spark.read.schema(_MANIFEST_DDL).parquet(f"{manifest.path}/files")
    uncommitted = (
        files_df.select("name").subtract(committed_df.select("name")).collect()
    )
    return files_df.filter(~F.col("name").isin([row.name for row in uncommitted]))


def write_files(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    serialize: Callable[[Iterator[tuple]], Iterable[bytes]],
) -> None:
    """Convert each partition's rows to files with `serialize` and write them to a new directory.

    Each task attempt uses unique file names, and a manifest committed by Spark lists the files from
    committed attempts. A lost executor therefore leaves at most some unlisted orphan files.
    """
    target = Location(df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} already holds files")
    (target / _MANIFEST).make_folder()
    uri = target.uri()
    schema = arrow_schema(_MANIFEST_DDL)

    def write_file(content: bytes) -> tuple[str, int]:
        (filesystem, path), name = FileSystem.from_uri(uri), uuid.uuid4().hex + suffix
        with filesystem.open_output_stream(
            f"{path}/{name}", compression=None
        ) as stream:
            stream.write(content)
        return name, len(content)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            schema, map(write_file, serialize(batches_to_rows(batches)))
        )

    map_batches(df, write_partition, _MANIFEST_DDL).write.parquet(
        f"{target.path}/{_MANIFEST}/files"
    )


def compress_records(
    records: Iterable[bytes], target_bytes: int, level: int
) -> Iterator[bytes]:
    """Yield files of about `target_bytes`, one gzip member per record as archive tools expect."""
    buffer = bytearray()
    for record in records:
        buffer += zlib.compress(record, level, wbits=zlib.MAX_WBITS + 16)
        if len(buffer) >= target_bytes:
            yield buffer
            buffer = bytearray()
    if buffer:
        yield buffer


def open_stream(content: bytes) -> BinaryIO:
    """Open a file's bytes as a stream, decompressing on the fly if they are gzipped."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a record into its HTTP header section, if any, and its payload.

    The header section includes the status line and the terminating blank line.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]
