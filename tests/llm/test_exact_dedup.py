"""Tests for exact deduplication against a dict-based reference, with and without spills and salting."""

import hashlib
import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from airshed.llm import exact_dedup, queries, queries_sql
from airshed.llm.exact_dedup import find_exact_duplicates
from airshed.llm.radix_trie import RadixTrie
from airshed.llm.selection import remove_duplicates
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    create_edge_case_documents_df,
    generate_prose,
)


def reference_exact_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    return [
        (doc_id, keep_id, len(ids), doc_id == keep_id, digest)
        for digest, ids in ids_by_digest.items()
        for keep_id in [min(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]


@pytest.mark.parametrize("seed", range(10))
def test_trie_retains_or_spills_every_key_exactly_once(seed):
    rng = random.Random(seed)
    trie = RadixTrie()
    keys = set()
    spilled_keys = set()
    for _ in range(300):
        key = bytes(rng.choices(b"ab\x00", k=rng.randrange(7)))
        keys.add(key)
        if (path := trie.path_to(key)) is None:
            spilled_keys.add(key)
        elif path[-1].value is None:
            path[-1].value = key
            for node in path:
                node.weight += 1
        if trie.root.weight > 20:
            spilled_keys.update(key for key, value in trie.spill() if key == value)
    retained_keys = [key for key, value in trie.items() if key == value]
    assert 0 < len(retained_keys) == trie.root.weight <= 20
    assert sorted([*retained_keys, *spilled_keys]) == sorted(keys)


def test_common_prefix_is_stored_once():
    trie = RadixTrie()
    paths = [trie.path_to(b"shared start, " + suffix) for suffix in (b"one", b"other")]
    assert [node.label for node in paths[1]] == [b"", b"shared start, o", b"ther"]


def test_sample_documents_match_sql_reference(spark, sample_dir):
    result_df = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATES, sample_dir)


def test_keeps_longest_original_and_breaks_ties_by_smallest_id(spark):
    texts = ["ab", "a \tb", "\na\x0bb", "a\xa0b", None, "\r", "Ab"]
    result_df = queries.find_duplicates_ignoring_whitespace(documents(spark, texts))
    expected = [
        (0, 1, 3),
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 5, 2),
        (5, 5, 2),
        (6, 6, 1),
    ]
    assert_rows_equal(result_df.select("doc_id", "keep_id", "group_size"), expected)


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents_df(spark)
    result_df = find_exact_duplicates(docs_df)
    assert_rows_equal(
        result_df.drop("text_hash"), reference_exact_dedup(EDGE_CASE_ROWS)
    )
    deduplicated_df = remove_duplicates(docs_df, result_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[2:10], *EDGE_CASE_ROWS[-2:]],
    )
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "limits",
    [
        {"trie_bytes": 20_000},
        {"copies_per_shard": 40},
        {"trie_bytes": 9000, "copies_per_shard": 99},
    ],
)
def test_spills_and_salting_add_passes_without_changing_results(
    spark, as_if_large, limits
):
    texts = [
        "hot" if n % 3 == 1 else "the same start " + generate_prose(n % 250, 5)
        for n in range(900)
    ]
    with patch.object(exact_dedup, "_settled", wraps=exact_dedup._settled) as pass_spy:
        result_df = find_exact_duplicates(documents(spark, texts), **limits)
    assert pass_spy.call_count > 1
    assert_rows_equal(
        result_df.drop("text_hash"), reference_exact_dedup(enumerate(texts))
    )


def test_hot_key_duplicates_are_distributed_across_tasks(spark, as_if_large):
    docs_df = documents(
        spark, ["hot" if doc_id % 3 == 0 else str(doc_id) for doc_id in range(30_000)]
    )
    with patch.object(exact_dedup, "written", wraps=exact_dedup.written) as write_spy:
        find_exact_duplicates(docs_df, copies_per_shard=200)
    first_pass_df = write_spy.call_args_list[0].args[0]
    group_sizes_df = first_pass_df.selectExpr(
        "spark_partition_id() AS task", "size(members) AS n"
    )
    assert (
        max(total for _, total in group_sizes_df.groupBy("task").sum("n").collect())
        < 6000
    )
