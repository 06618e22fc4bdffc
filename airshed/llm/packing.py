"""Best-fit packing of documents into training sequences, with optimality certificates.

Pieces are hash-partitioned into partitions of bounded size, each packed by best-fit decreasing. A
partition that reaches its lower bound on sequences is certified optimal. The others have an
optimality gap: they exchange their underfilled sequences, which are then repacked. Only lengths
are used for packing; the remaining columns are joined back at the end.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import ragged
from airshed.llm.bins import best_fit_decreasing, lower_bound
from airshed.llm.tasks import (
    arrow_schema,
    to_record_batch,
    chunks,
    map_batches,
    sanitize_text,
)
from airshed.llm.texts import Texts
from airshed.llm.token_counts import ID_TYPE, broadcast_encoder
from airshed.session import written

CAPACITY = 2048
PIECES_PER_PARTITION = 50_000
MAX_EXCHANGES = 4

_PLACEMENT_COLUMNS = ("row", "sequence_id", "offset")
_PIECE_DDL = "row bigint, draw bigint, length bigint, sequence_id bigint, offset bigint"
_CERTIFICATE_DDL = "partition int, sequences bigint, lower_bound bigint, saved bigint"


@dataclass(frozen=True)
class PackingResult:
    """The result of `pack`.

    `placements` holds the pieces with their `sequence_id` and `offset`. `certificates` has one row
    per `exchange` (0 for the initial packing) and `partition`, with the number of `sequences` used,
    its `lower_bound`, and the number `saved` by repacking.
    """

    placements: DataFrame
    certificates: DataFrame
    capacity: int

    def fewest_possible(self) -> int:
        """Return a global lower bound on the number of sequences needed to pack all pieces."""
        length_counts = self.placements.groupBy("length").count().toArrow()
        return lower_bound(
            length_counts["length"].to_numpy(),
            length_counts["count"].to_numpy(),
            self.capacity,
        )

    def sequences(self) -> DataFrame:
        """Return the concatenated token `ids`, `doc_ids` and piece `lengths` per `sequence_id`."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        grouped = self.placements.groupBy("sequence_id").agg(
            sorted_pieces.alias("pieces")
        )
        return grouped.select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize the documents, append `eos_id` to each, and split only those over `capacity` tokens.

    Each output row has `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). The first piece holds the remainder and all others are
    full. A null or empty text yields one piece containing only `eos_id`. Every input row is treated
    as a document, even with a null or duplicate `doc_id`. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs, tokenizer_path)
    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    schema = arrow_schema(ddl)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder.value.encode(Texts.of(batch["text"]))
        token_ids = np.insert(token_ids, offsets[1:], eos_id)
        full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
        doc_index = ragged.parent_indices(ragged.lengths_to_offsets(full_pieces + 1))
        piece_index = ragged.concat_ranges(0, full_pieces + 1)
        stop = remainder[doc_index] + 1 + piece_index * capacity
        length = np.minimum(stop, capacity)
        token_bytes = Texts(
            token_ids.view(np.uint8),
            ragged.lengths_to_offsets(length) * ID_TYPE.itemsize,
        )
        columns = [
            batch["doc_id"].take(doc_index),
            piece_index,
            stop - length,
            length,
            token_bytes.to_arrow(),
        ]
        return to_record_batch(schema, columns)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(batch[rows])
            for batch in batches
            for rows in chunks(batch["text"])
        )

    return map_batches(
        docs.select("doc_id", sanitize_text().alias("text")), split_batches, ddl
    )


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_exchanges: int = MAX_EXCHANGES,
) -> PackingResult:
    """Pack pieces (`doc_id`, `piece`, `length`), aiming for the fewest sequences of `capacity` tokens.

    Every row, including duplicates, is placed once, and offsets are contiguous from 0. Ties in length
    are broken by a hash of `doc_id` and `piece`. Other columns pass through, unless they are named
    `sequence_id` or `offset`. A length that is null or outside 1 to `capacity` raises an error, and
    empty input gives no sequences. Exchanges stop when at most one partition has an optimality gap,
    when an exchange saves no sequences, or after `max_exchanges`; the packing is complete and valid
    in each case.
    """
    length = F.col("piece.length").cast("bigint")
    length_error = F.raise_error(f"a piece must have 1 to {capacity} tokens")
    indexed_pieces = written(
        pieces.drop("sequence_id", "offset")
        .select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        )
        .withColumn("draw", F.xxhash64("piece.doc_id", "piece.piece"))
        .withColumn(
            "length",
            F.when(length.between(1, capacity), length).otherwise(length_error),
        )
    )
    # Start with one sequence per piece, using the row id as the sequence id.
    singletons = indexed_pieces.drop("piece").withColumns(
        {"sequence_id": F.col("row"), "offset": F.lit(0).cast("bigint")}
    )
    is_full = F.col("length") == capacity
    completed = [singletons.filter(is_full)]
    certificates = []
    pending, partition_key = singletons.filter(~is_full), F.col("draw")
    has_gap = F.col("sequences") > F.col("lower_bound")

    for exchange in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(pending.count() / pieces_per_partition))
        packed = written(
            _repack_partitions(pending, partition_key, n_partitions, capacity)
        )
        partition_stats = packed.select(
            "partition", "sequences", "lower_bound", "saved"
        ).distinct()
        certificates.append(
            partition_stats.select(F.lit(exchange).alias("exchange"), "*")
        )
        needs_repack = has_gap & F.col("has_room")
        completed.append(packed.filter(~needs_repack))
        pending, partition_key = packed.filter(needs_repack), F.xxhash64(
            "first_draw", F.lit(exchange)
        )
        n_gaps, n_saved = partition_stats.agg(
            F.count_if(has_gap), F.sum("saved")
        ).first()
        if n_gaps <= 1 or (exchange and not n_saved):
            break

    assignments = reduce(
        DataFrame.union,
        (df.select(*_PLACEMENT_COLUMNS) for df in [*completed, pending]),
    )
    placements = indexed_pieces.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )
    return PackingResult(placements, reduce(DataFrame.union, certificates), capacity)


def _repack_partitions(
    pieces: DataFrame, partition_key: Column, n_partitions: int, capacity: int
) -> DataFrame:
    """Repartition whole sequences, and repack each partition if that reduces its sequence count."""
    ddl = f"{_PIECE_DDL}, first_draw bigint, has_room boolean, {_CERTIFICATE_DDL}"
    schema = arrow_schema(ddl)
    piece_cols = arrow_schema(_PIECE_DDL).names
    tie_breakers = [("draw", "ascending"), ("row", "ascending")]

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by(tie_breakers)
        row_id, piece_hash, length, sequence_id, offset, partition = (
            c.to_numpy() for c in table.columns
        )
        first_piece, new_offset = best_fit_decreasing(length, capacity)
        n_saved = max(0, np.sum(offset == 0) - np.sum(new_offset == 0))
        if n_saved:
            sequence_id = row_id[first_piece]
            offset = new_offset
        _, first_index, sequence_index = np.unique(
            sequence_id, return_index=True, return_inverse=True
        )
        has_room = np.bincount(sequence_index, length) < capacity
        min_sequences = lower_bound(*np.unique(length, return_counts=True), capacity)
        placement_cols = [
            row_id,
            piece_hash,
            length,
            sequence_id,
            offset,
            piece_hash[first_index][sequence_index],
            has_room[sequence_index],
        ]
        certificate_cols = [
            np.full(len(row_id), value)
            for value in (len(first_index), min_sequences, n_saved)
        ]
        yield to_record_batch(schema, [*placement_cols, partition, *certificate_cols])

    keyed_pieces = pieces.select(
        *piece_cols, F.pmod(partition_key, n_partitions).cast("int").alias("partition")
    )
    return keyed_pieces.repartitionById(n_partitions, "partition").mapInArrow(
        repack, ddl
    )
