"""Tests for near-duplicate connected components against a brute-force all-pairs reference."""

import math
import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm import near_dedup, queries
from airshed.llm.minhash import (
    HASHES_PER_ROUND,
    SimilarityConfig,
    filter_candidate_pairs,
)
from airshed.llm.near_dedup import find_near_duplicates
from airshed.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    create_edge_case_documents_df,
    split_words,
)
from tests.work import collect_job_metrics


def get_shingles(text: str | None, shingle_size: int) -> set:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_near_dedup(rows, shingle_size: int) -> list[tuple]:
    shingles_by_id = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        min_size, max_size = sorted((len(left_shingles), len(right_shingles)))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and right_id not in components[left_id]
        ):
            intersection_size = len(left_shingles & right_shingles)
            if 5 * intersection_size >= 4 * (min_size + max_size - intersection_size):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def numbered_words(*word_ids: int) -> str:
    return " ".join(f"w{word_id}" for word_id in word_ids)


def generate_variants(
    rng: random.Random, first_word_id: int, count: int, edit_counts: range
) -> list[str]:
    def generate_variant() -> str:
        word_ids = list(range(first_word_id, first_word_id + 100))
        for position in rng.sample(range(100), rng.choice(edit_counts)):
            word_ids[position] = rng.randrange(10**6, 10**9)
        return numbered_words(*word_ids)

    return [generate_variant() for _ in range(count)]


def test_false_negative_rate_at_threshold_is_within_configured_bound():
    config = SimilarityConfig(miss_probability=1e-3)
    p, unpruned_probs = 0.8 + 0.2 / 256, np.ones(1)
    round_pmf = [
        math.comb(32, m) * p**m * (1 - p) ** (32 - m)
        for m in range(HASHES_PER_ROUND + 1)
    ]
    for min_matches in config.least_matches():
        unpruned_probs = np.convolve(unpruned_probs, round_pmf)
        unpruned_probs[:min_matches] = 0
    lsh_miss_prob = (1 - 0.8**config.hashes_per_band) ** config.bands
    assert 0 < 1 - unpruned_probs.sum() + lsh_miss_prob <= 1e-3


@pytest.mark.parametrize(("shared", "passes"), [(40, False), (80, True)])
def test_signatures_estimate_similarity_and_prune_only_dissimilar_pairs(shared, passes):
    num_unshared = (100 - shared) // 2
    config = SimilarityConfig(shingle_words=1)
    starts = [
        pair * 100 + side * num_unshared for pair in range(500) for side in (0, 1)
    ]
    texts = [
        numbered_words(*range(start, start + num_unshared + shared)) for start in starts
    ]
    _, _, signatures = config.sketch(Texts.of(pa.array(texts)))
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert (
        match_rates.std()
        < 1.15 * math.sqrt(shared * (100 - shared) / signatures.shape[1]) / 100
    )
    left_indices = np.arange(0, 1000, 2)
    candidates, _ = filter_candidate_pairs(
        signatures, left_indices, left_indices + 1, config.least_matches()
    )
    assert len(candidates) == 500 * passes


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    assert_rows_equal(
        queries.near_copies(spark, sample_dir), reference_near_dedup(sample_rows, 2)
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    texts = [numbered_words(*range(size)) for size in (64, 100, 80)]
    texts += [numbered_words(*range(1000, 1000 + size)) for size in (100, 79)] + [
        "É Ab",
        "é aB",
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"),
        list(enumerate([0, 0, 0, 3, 4, 5, 6])),
    )


def test_handles_edge_case_rows(spark):
    duplicate_of = {4: 3, 10: 9}
    expected = [
        (
            doc_id,
            len(get_shingles(text, 5)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        find_near_duplicates(create_edge_case_documents_df(spark)).drop("text_hash"),
        expected,
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_large_buckets_of_borderline_pairs_match_reference(spark, as_if_large):
    rng = random.Random(0)
    texts = (
        generate_variants(rng, 0, 250, range(2, 12))
        + generate_variants(rng, 15, 3, range(1, 2)) * 20
    )
    rng.shuffle(texts)
    expected = reference_near_dedup(enumerate(texts), 2)
    assert 20 < len({row[2] for row in expected}) < 200
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(2), block_bytes=100_000
    )
    assert_rows_equal(result_df.drop("text_hash"), expected)


def test_large_component_is_verified_in_small_tiles_with_linear_work(
    spark, as_if_large
):
    texts = generate_variants(random.Random(1), 0, 1000, range(3))
    texts += [
        numbered_words(*range(start, start + 9)) for start in range(1000, 21_000, 10)
    ]
    with patch.object(
        near_dedup, "verified_links", wraps=near_dedup.verified_links
    ) as verify_spy:
        result_df = find_near_duplicates(
            documents(spark, texts), SimilarityConfig(2), block_bytes=250_000
        )
    assert result_df.filter("kept").count() == 2001
    tile_count_dfs = (
        call.args[0].groupBy("tile").count() for call in verify_spy.call_args_list
    )
    tile_sizes = [
        row["count"] for counts_df in tile_count_dfs for row in counts_df.collect()
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 10_000


def test_finds_hot_bucket_members_without_shuffle_skew(spark, as_if_large):
    sketches_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id AS doc_id", "1 AS n_shingles", "array(if(id % 3 = 0, 0, id)) AS buckets"
    )
    collision_dfs = []
    metrics = collect_job_metrics(
        spark,
        lambda: collision_dfs.extend(near_dedup._find_bucket_collisions(sketches_df)),
    )
    assert [df.count() for df in collision_dfs] == [0, 10_000]
    assert metrics.most_rows_shuffled_to_a_task < 3000
