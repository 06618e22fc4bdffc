"""Helpers for running vectorised Python in Spark tasks with bounded memory."""

import pickle
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm import ragged
from airshed.llm.texts import Texts

# Process text in small chunks so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**18

_ROW_OVERHEAD_BYTES = 32
_BATCH_BYTES = 2**22
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_ROWS_PER_TASK = 2_000

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(schema: pa.Schema, columns: Columns) -> pa.RecordBatch:
    """Build a record batch from `columns`, cast to the schema's types."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def rows_to_batches(
    schema: pa.Schema, rows: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of a few megabytes each."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(sys.getsizeof, row))
        if buffer_bytes > _BATCH_BYTES:
            yield to_record_batch(schema, list(zip(*buffer)))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield to_record_batch(schema, list(zip(*buffer)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    ddl: str,
) -> DataFrame:
    """Run `mapInArrow` on batches of a few megabytes, releasing unused memory after each task."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, ddl)


def flat_map(
    df: DataFrame, ddl: str, func: Callable[..., Iterable[tuple]]
) -> DataFrame:
    """Call `func` with each row's values and flatten the resulting rows, e.g. for parsing."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            schema,
            (result for row in batches_to_rows(batches) for result in func(*row)),
        )

    return map_batches(df, map_partition, ddl)


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one small slice at a time to bound memory."""
    for batch in batches:
        step = max(1, len(batch) * CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of roughly `max_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    return (
        slice(*bounds)
        for bounds in ragged.iter_chunk_ranges(
            ragged.lengths_to_offsets(sizes), max_bytes
        )
    )


def with_text_results(
    docs: DataFrame,
    ddl: str,
    func: Callable[[Texts], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from the text, replacing any with the same name.

    Only the text column is sent to Python and only the results are returned. No shuffle is needed.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def text_results(texts: pa.Array) -> pa.Array:
        results = (func(Texts.of(texts[chunk])) for chunk in chunks(texts, chunk_bytes))
        return pa.concat_arrays(
            [to_record_batch(schema, columns).to_struct_array() for columns in results]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its output.
    results_udf = text_results.asNondeterministic()
    temp_col = f"results_{uuid.uuid4().hex}"
    result_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        docs.withColumn(temp_col, results_udf(sanitize_text()))
        .withColumns(result_cols)
        .drop(temp_col)
    )


def sample_texts(docs: DataFrame, num_rows: int) -> DataFrame:
    """Sample about `num_rows` texts uniformly. The partition count depends only on `num_rows`."""
    fraction = min(1.0, num_rows / max(1, docs.count()))
    sample = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(sanitize_text().alias("text"))
    )
    return sample.repartition(max(1, num_rows // _SAMPLE_ROWS_PER_TASK))


def map_groups(
    df: DataFrame,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Group by the first of `sort_cols` and apply `func` to batches of complete groups.

    `func` receives the sorted rows and the group offsets. When most groups are tiny, this is far
    cheaper than `applyInArrow`. The caller must ensure that group sizes are bounded.
    """
    schema, key = arrow_schema(ddl), sort_cols[0]

    def process_groups(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if any(len(batch) for batch in batches):
            groups = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
            for columns in func(groups, ragged.run_offsets(groups[key].to_numpy())):
                yield to_record_batch(schema, columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            offsets = ragged.run_offsets(batch[key].to_numpy())
            if len(offsets) > 2:
                yield from process_groups([*pending, batch[: offsets[1]]])
                yield from process_groups([batch[offsets[1] : offsets[-2]]])
                pending = []
                batch = batch.take(np.arange(offsets[-2], offsets[-1]))
            pending.append(batch)
        yield from process_groups(pending)

    return map_batches(
        df.repartition(key).sortWithinPartitions(*sort_cols), map_partition, ddl
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless the user has configured one.

    Spark's default allows 64 MB batches, and each task holds several off-heap copies of a batch.
    The setting is only read at execution time, so it cannot be scoped to a single call.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
