"""Token counting with a two-tier, map-side lookup.

A byte-level BPE encodes each pre-token independently, and a small set of pre-tokens covers nearly
all text. Frequent pre-tokens are encoded once and broadcast as a hash table that NumPy probes in
batches. The rest go through a cache in each Python worker, which calls the tokenizer only on a
miss. Pre-tokens are never shuffled. The contents of the tiers affect performance, never results.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm import ragged
from airshed.llm.pretokens import ByteLevelBpe
from airshed.llm.tasks import (
    CHUNK_BYTES,
    arrow_schema,
    rows_to_batches,
    broadcast,
    chunks,
    map_batches,
    sample_texts,
    with_text_results,
)
from airshed.llm.texts import Spans, Texts, uint64_windows, low_byte_masks

TABLE_ENTRIES = 2**18
SAMPLE_ROWS = 8_000
CACHE_BYTES = 48 * 2**20
ID_TYPE = np.dtype("<u4")

_KEY_BYTES = 15
_CACHE_ENTRY_BYTES = 150


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 1024,
    table_entries: int = TABLE_ENTRIES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) to every row.

    Counts match `tokenizers` without added BOS or EOS tokens; a special token's string inside a
    text counts as that token. Null and empty texts have 0 bytes and 0 tokens. Duplicate rows are
    counted independently. Existing columns with these three names are overwritten, and all others
    pass through. Empty input returns an empty DataFrame.
    """
    encoder = broadcast_encoder(docs, tokenizer_path, table_entries, sample_rows)
    with_counts = with_text_results(
        docs,
        "n_bytes bigint, n_tokens bigint",
        lambda texts: (np.diff(texts.offsets), encoder.value.count(texts)),
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def broadcast_encoder(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sample_rows: int = SAMPLE_ROWS,
) -> Broadcast:
    """Broadcast a `TwoTierEncoder` with up to `table_entries` frequent pre-tokens from `docs`."""
    spark = docs.sparkSession
    bpe = ByteLevelBpe(tokenizer_path)
    bpe_broadcast = broadcast(spark, bpe)
    ddl = "pretoken binary, ids binary, occurrences bigint"
    schema = arrow_schema(ddl)

    def find_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bpe, frequencies = bpe_broadcast.value, Counter()
        for texts in (batch["text"] for batch in batches):
            for chunk in chunks(texts, 4 * CHUNK_BYTES):
                spans = bpe.split(Texts.of(texts[chunk]))
                pretokens, counts = (
                    spans.to_arrow(spans.lengths <= _KEY_BYTES).value_counts().flatten()
                )
                frequencies.update(
                    dict(zip(pretokens.to_numpy(False), counts.to_numpy().tolist()))
                )
        top = frequencies.most_common(table_entries)
        return rows_to_batches(
            schema, ((key, _encode_packed_ids(bpe, key), count) for key, count in top)
        )

    candidates = map_batches(sample_texts(docs, sample_rows), find_top_pretokens, ddl)
    table = _build_frequent_pretoken_table(candidates.toArrow(), table_entries)
    bpe_broadcast.unpersist()
    pa.default_memory_pool().release_unused()
    return broadcast(spark, TwoTierEncoder(bpe, table))


class PretokenTable:
    """An open-addressing hash table from short pre-tokens to their token counts and ids.

    Keys pack the pre-token's bytes and length into two 64-bit words, so hash collisions cannot
    cause false hits. Earlier entries win slot conflicts. Entry -1 is the sentinel for a miss and
    has no tokens.
    """

    def __init__(self, pretokens: pa.Array, packed_ids: pa.Array):
        keys = Texts.of(pretokens)
        ids = Texts.of(packed_ids)
        low, high = _pack_keys(keys.data, keys.offsets[:-1], np.diff(keys.offsets))
        self._low = np.append(low, np.uint64(0))
        self._high = np.append(high, np.uint64(0))
        self.lengths = np.append(np.diff(ids.offsets) // ID_TYPE.itemsize, 0).astype(
            np.uint8
        )
        self.starts = ragged.lengths_to_offsets(self.lengths)[:-1].astype(np.int32)
        self.ids = ids.data.view(ID_TYPE)

        self._bits = (4 * len(keys) | 1).bit_length()
        self._slots = np.full(2**self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slot = self._home(low, high)
        while len(pending):
            target_slots, first_idx = np.unique(slot, return_index=True)
            is_free = self._slots[target_slots] < 0
            self._slots[target_slots[is_free]] = pending[first_idx[is_free]]
            collided = self._slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) % len(self._slots)

    def find(self, spans: Spans) -> np.ndarray:
        """Return the entry index of each pre-token, or -1 for a miss."""
        low, high = _pack_keys(spans.data, spans.starts, spans.lengths)
        slot = self._home(low, high)
        entries = self._slots[slot].astype(np.int64)
        probing = np.flatnonzero(self._is_other(entries, low, high))
        while len(probing):
            slot[probing] += 1
            entries[probing] = self._slots.take(slot[probing], mode="wrap")
            probing = probing[
                self._is_other(entries[probing], low[probing], high[probing])
            ]
        return entries

    def _is_other(
        self, entries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return (entries >= 0) & (
            (self._low[entries] != low) | (self._high[entries] != high)
        )

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (_hash(low, high) >> np.uint64(64 - self._bits)).view(np.int64)


class TwoTierEncoder:
    """Encodes texts with a static lookup table, falling back to a size-bounded cache."""

    def __init__(
        self, bpe: ByteLevelBpe, table: PretokenTable, cache_bytes: int = CACHE_BYTES
    ):
        self.bpe = bpe
        self._table = table
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = self._room = cache_bytes

    def count(self, texts: Texts) -> np.ndarray:
        """Return the number of tokens in each text."""
        spans = self.bpe.split(texts)
        entries = self._table.find(spans)
        miss_idx = np.flatnonzero(entries < 0)
        lengths = self._table.lengths[entries].astype(np.int64)
        lengths[miss_idx] = np.diff(self._second_tier(spans, miss_idx)[1])
        return ragged.segment_sums(lengths, spans.offsets)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text within them."""
        table, spans = self._table, self.bpe.split(texts)
        entries = table.find(spans)
        miss_idx = np.flatnonzero(entries < 0)
        fallback_ids, fallback_offsets = self._second_tier(spans, miss_idx)
        starts = table.starts[entries]
        lengths = table.lengths[entries].astype(np.int64)
        starts[miss_idx], lengths[miss_idx] = len(table.ids) + fallback_offsets[
            :-1
        ], np.diff(fallback_offsets)
        ids = np.concatenate([table.ids, fallback_ids])[
            ragged.concat_ranges(starts, lengths)
        ]
        return ids, ragged.lengths_to_offsets(
            ragged.segment_sums(lengths, spans.offsets)
        )

    def cached_ids(self, pretoken: bytes) -> bytes:
        """Return a pre-token's packed ids via the cache, which is cleared when full."""
        ids = self._cache.get(pretoken)
        if ids is None:
            ids = self._cache[pretoken] = _encode_packed_ids(self.bpe, pretoken)
            self._room -= len(pretoken) + len(ids) + _CACHE_ENTRY_BYTES
            if self._room < 0:
                self._cache, self._room = {}, self._cache_bytes
        return ids

    def _second_tier(
        self, spans: Spans, miss_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        misses = pc.dictionary_encode(spans.to_arrow(miss_idx))
        pretokens = misses.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(list(map(self.cached_ids, pretokens)), pa.large_binary())
        ids = Texts.of(packed_ids.take(misses.indices))
        return ids.data.view(ID_TYPE), ids.offsets // ID_TYPE.itemsize


def _build_frequent_pretoken_table(
    candidates: pa.Table, max_entries: int
) -> PretokenTable:
    """Sum per-task counts by hash and keep the top pre-tokens. A collision only omits an entry."""
    batches = (Texts.of(chunk) for chunk in candidates["pretoken"].chunks)
    hashes = [
        _hash(*_pack_keys(batch.data, batch.offsets[:-1], np.diff(batch.offsets)))
        for batch in batches
    ]
    codes, unique_hashes = pd.factorize(
        np.concatenate([np.zeros(0, np.uint64), *hashes])
    )
    row_by_code = np.zeros(len(unique_hashes), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    occurrences = np.bincount(codes, candidates["occurrences"].to_numpy())
    top_rows = row_by_code[np.argsort(-occurrences, kind="stable")[:max_entries]]
    return PretokenTable(
        *(candidates[c].take(top_rows).combine_chunks() for c in ("pretoken", "ids"))
    )


def _hash(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return low * np.uint64(0x9E3779B97F4A7C15) + high * np.uint64(0xBF58476D1CE4E5B9)


def _encode_packed_ids(bpe: ByteLevelBpe, pretoken: bytes) -> bytes:
    return np.array(bpe.ids_of(pretoken), ID_TYPE).tobytes()


def _pack_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each span's first 15 bytes and length. Longer spans get length 16 and never match."""
    blocks = uint64_windows(data)
    high = np.minimum(lengths, _KEY_BYTES + 1).view(np.uint64) << np.uint64(56)
    long_idx = np.flatnonzero(lengths > 8)
    high[long_idx] |= blocks[starts[long_idx] + 8] & low_byte_masks(
        np.minimum(lengths[long_idx], _KEY_BYTES) - 8
    )
    return blocks[starts] & low_byte_masks(lengths), high
