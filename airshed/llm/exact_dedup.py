"""Exact deduplication using Patricia tries.

Texts are partitioned by length and content hash. Each task inserts the full bytes into a compressed
radix trie. Each terminal node holds a claim: a partial aggregate of a text's duplicates and the
document to keep. Hashes are only used to partition texts; equality is checked on the bytes.

Two mechanisms bound task size. A trie that exceeds its memory budget spills whole subtrees, and
hot keys are salted across tasks. In both cases the task writes its partial aggregates to shared
storage, and the same step merges them in a later, much smaller pass.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import ragged
from airshed.llm.radix_trie import RadixTrie
from airshed.llm.tasks import (
    arrow_schema,
    to_record_batch,
    rows_to_batches,
    map_batches,
    batches_to_rows,
    sanitize_text,
)
from airshed.llm.texts import WHITESPACE
from airshed.session import get_shuffle_partition_count, written

TRIE_BYTES = 160 * 2**20
COPIES_PER_SHARD = 100_000

_MAX_SALTED_TEXTS = 100_000
_SAMPLED_COPIES_PER_SHARD = 50
_NODE_BYTES = 700
_MEMBER_BYTES = 260

_MEMBER = "struct<doc_id: bigint, text_hash: bigint>"
_COPIES = (
    f"priority bigint, keep_id bigint, group_size bigint, members array<{_MEMBER}>"
)
_CLAIM = f"key binary, shard int, {_COPIES}"


def remove_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs and line breaks from the text."""
    return F.regexp_replace(text, f"[{re.escape(WHITESPACE)}]+", "")


def find_exact_duplicates(
    docs_df: DataFrame,
    key: Column | None = None,
    priority: Column | None = None,
    trie_bytes: int = TRIE_BYTES,
    copies_per_shard: int = COPIES_PER_SHARD,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Documents are duplicates if their `key` (the text by default) is byte-identical; `text_sha256`
    is the key's digest. Each group keeps the document with the highest `priority`, breaking ties by
    smallest `doc_id`; a null priority counts as 0 and a null ID sorts last. Null and empty texts
    are treated as equal. Repeated rows all count towards `group_size`, and are all `kept` if their
    ID is `keep_id`. A final column, `text_hash`, distinguishes different texts with the same ID.
    Other columns of `docs_df` are ignored, and empty input gives an empty result.

    Each task's trie is limited to about `trie_bytes`, and about `copies_per_shard` copies per text.
    """
    doc_id = F.col("doc_id").cast("bigint")
    claims = docs_df.select(
        F.coalesce(sanitize_text() if key is None else key, F.lit(""))
        .cast("binary")
        .alias("key"),
        F.lit(None).cast("int").alias("shard"),
        F.zeroifnull(F.lit(0) if priority is None else priority)
        .cast("bigint")
        .alias("priority"),
        doc_id.alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.array(
            F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"))
        ),
    ).toDF(*arrow_schema(_CLAIM).names)
    combined_df = _combine_within_batches(_salt_hot_keys(claims, copies_per_shard))
    groups_df = _settled(
        combined_df, get_shuffle_partition_count(docs_df.sparkSession), trie_bytes
    )
    return groups_df.select("*", F.inline("members")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _salt_hot_keys(claims: DataFrame, copies_per_shard: int) -> DataFrame:
    """Sample to find keys too frequent for one task, and assign their rows a `shard` as a salt."""
    fraction = min(1.0, _SAMPLED_COPIES_PER_SHARD / copies_per_shard)
    key_hash = F.xxhash64("key").alias("content")
    n_shards = F.ceil(F.count("*") / fraction / copies_per_shard).alias("shards")
    sizes_df = (
        claims.select("key").sample(fraction, seed=0).groupBy(key_hash).agg(n_shards)
    )
    top_keys_df = (
        sizes_df.filter("shards > 1").orderBy(F.desc("shards")).limit(_MAX_SALTED_TEXTS)
    )
    if not len(hot_keys := top_keys_df.toArrow()):
        return claims
    hot_keys = F.broadcast(claims.sparkSession.createDataFrame(hot_keys))
    shard = F.pmod(F.xxhash64("members", F.spark_partition_id()), "shards").cast("int")
    joined_df = claims.select("*", key_hash).join(hot_keys, "content", "left")
    return joined_df.withColumn("shard", shard).select(claims.columns)


def _combine_within_batches(claims: DataFrame) -> DataFrame:
    """Pre-aggregate claims by key and shard within each batch, before the shuffle."""
    schema = arrow_schema(_CLAIM)
    sort_keys = [
        ("text", "ascending"),
        ("priority", "descending"),
        ("keep_id", "ascending"),
    ]

    def combine_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        group_ids = batch["key"].dictionary_encode().indices.to_numpy().astype(np.int64)
        group_ids = group_ids << 32 | batch["shard"].fill_null(0).to_numpy()
        order = pc.sort_indices(
            batch.append_column("text", pa.array(group_ids)), sort_keys
        ).to_numpy()
        offsets = ragged.run_offsets(group_ids[order])
        members = pa.ListArray.from_arrays(
            offsets, batch["members"].flatten().take(order)
        )
        survivor_columns = batch.take(order[offsets[:-1]]).columns[:-2]
        return to_record_batch(schema, [*survivor_columns, np.diff(offsets), members])

    return map_batches(claims, lambda batches: map(combine_batch, batches), _CLAIM)


@dataclass(slots=True)
class _Claim:
    """Partial aggregate of a duplicate group: the members seen so far and the one to keep."""

    shard: int | None
    priority: int
    keep_id: int | None
    group_size: int
    members: list

    def absorb(self, other: "_Claim") -> None:
        if other._rank() < self._rank():
            self.priority, self.keep_id = other.priority, other.keep_id
        self.group_size += other.group_size
        self.members += other.members

    def _rank(self) -> tuple:
        return -self.priority, self.keep_id is None, self.keep_id or 0


def _merge_with_trie(
    claims: Iterable[tuple[bytes, _Claim]], trie_bytes: int
) -> Iterator[tuple[bytes, _Claim, bool]]:
    """Merge claims by key, yielding each with a flag for whether it covers its entire group."""
    trie = RadixTrie()
    for key, claim in claims:
        if (path := trie.path_to(key)) is None:
            yield key, claim, False
            continue
        terminal = path[-1]
        added_bytes = _MEMBER_BYTES * len(claim.members)
        if terminal.value is None:
            terminal.value = claim
            added_bytes += _NODE_BYTES + len(key)
        else:
            terminal.value.absorb(claim)
        for node in path:
            node.weight += added_bytes
        while trie.root.weight > trie_bytes and (spilled := trie.spill()):
            yield from ((*item, False) for item in spilled)
    yield from ((key, claim, claim.shard is None) for key, claim in trie.items())


def _settled(
    claims: DataFrame, partitions: int, trie_bytes: int, passes: int = 0
) -> DataFrame:
    """Merge claims recursively into `members` with the final `keep_id`, `group_size` and digest."""
    ddl = f"key binary, text_sha256 string, {_COPIES}"
    schema = arrow_schema(ddl)

    def to_row(key: bytes, claim: _Claim, is_final: bool) -> tuple:
        key_fields = (
            (None, hashlib.sha256(key).hexdigest()) if is_final else (key, None)
        )
        return (
            *key_fields,
            claim.priority,
            claim.keep_id,
            claim.group_size,
            claim.members,
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed_claims = (
            (key, _Claim(*fields)) for key, *fields in batches_to_rows(batches)
        )
        return rows_to_batches(
            schema,
            (to_row(*item) for item in _merge_with_trie(keyed_claims, trie_bytes)),
        )

    key_hash = F.xxhash64("key", F.lit(passes))
    partitioned_df = claims.repartition(partitions, F.length("key"), key_hash, "shard")
    row_id = F.monotonically_increasing_id()
    merged_df = written(
        map_batches(partitioned_df, merge_partition, ddl).withColumn("ticket", row_id)
    )
    result_columns = ("keep_id", "group_size", "text_sha256")
    final_df = merged_df.filter(F.isnull("key")).select(*result_columns, "members")
    pending_df = merged_df.filter(F.isnotnull("key"))
    pending_bytes = pending_df.agg(
        F.sum(F.length("key") + _NODE_BYTES + _MEMBER_BYTES)
    ).first()[0]
    if not pending_bytes:
        return final_df

    # Replace the members with a surrogate key (`ticket`) for the next pass, then join them back.
    placeholder = F.expr("array(struct(ticket AS doc_id, ticket AS text_hash))")
    next_pass_df = pending_df.withColumns(
        {"shard": F.lit(None).cast("int"), "members": placeholder}
    )
    partitions = max(partitions, math.ceil(2 * pending_bytes / trie_bytes))
    resolved_df = _settled(
        next_pass_df.select(claims.columns), partitions, trie_bytes, passes + 1
    )
    lookup_df = resolved_df.select(
        F.explode("members.doc_id").alias("ticket"), *result_columns
    )
    joined_df = pending_df.select("ticket", "members").join(lookup_df, "ticket")
    return final_df.union(joined_df.select(final_df.columns))
