"""Tests for sequence packing against reference token IDs, and its bounds against the exact optimum."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from airshed.llm import queries
from airshed.llm.bins import best_fit_decreasing, lower_bound
from airshed.llm.packing import tokenize_and_split, pack
from airshed.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    create_edge_case_documents_df,
    with_conflicting_columns,
)


def optimal_bin_count(
    lengths: list[int], capacity: int, free_by_bin: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_by_bin)
    length, *rest = lengths
    next_states = {tuple(sorted((*free_by_bin, capacity - length)))} | {
        tuple(sorted((*free_by_bin[:i], free_space - length, *free_by_bin[i + 1 :])))
        for i, free_space in enumerate(free_by_bin)
        if free_space >= length
    }
    return min(optimal_bin_count(rest, capacity, state) for state in next_states)


def reference_pieces(rows, bpe_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(bpe_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, stop - capacity)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return pieces


def validate_and_count_sequences(placements_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    placements_pdf = (
        placements_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    for _, sequence in placements_pdf.groupby("sequence_id"):
        *offsets, total = accumulate(sequence["length"], initial=0)
        assert sequence["offset"].tolist() == offsets and total <= capacity
    return placements_pdf["sequence_id"].nunique()


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, piece int, length bigint"
    )


@pytest.mark.parametrize("seed", range(150))
def test_optimum_is_between_lower_bound_and_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 12, 30, 5001])
    lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randrange(1, 9))])
    bin_ids, _ = best_fit_decreasing(lengths, capacity)
    assert np.bincount(bin_ids, lengths).max() <= capacity
    bound = lower_bound(*np.unique(lengths, return_counts=True), capacity)
    optimum = optimal_bin_count(sorted(lengths.tolist(), reverse=True), capacity)
    assert lengths.sum() / capacity <= bound <= optimum <= len(set(bin_ids))


@pytest.mark.parametrize(("lengths", "bound"), [([34], 30), ([26], 20), ([60, 45], 90)])
def test_dual_feasible_functions_give_tighter_bound_than_total_length(lengths, bound):
    assert lower_bound(np.array(lengths), np.full(len(lengths), 60), 100) == bound


def test_assigns_item_to_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 12, 10, 9]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [19, 0, 0, 10])


def test_sample_documents_match_reference(spark, sample_dir, sample_rows, bpe_path):
    plan_df = queries.packing_plan(spark, sample_dir)
    pieces = reference_pieces(sample_rows, bpe_path, 2048)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in pieces
    ]
    assert_rows_equal(plan_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(plan_df, 2048)
        <= 1.005 * sum(piece[3] for piece in pieces) / 2048 + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, bpe_path):
    packing = pack(
        tokenize_and_split(
            create_edge_case_documents_df(spark), bpe_path, 0, capacity=100
        ),
        capacity=100,
    )
    expected = reference_pieces(EDGE_CASE_ROWS, bpe_path, 100)
    assert_rows_equal(packing.placements.drop("sequence_id", "offset"), expected)
    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}
    assert len(sequences) == validate_and_count_sequences(packing.placements, 100)
    for row in packing.placements.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_splits_only_documents_exceeding_capacity(spark, bpe_path):
    docs_df = documents(spark, [" a" * num_tokens for num_tokens in (3, 4, 7)])
    pieces_df = tokenize_and_split(docs_df, bpe_path, 0, capacity=4)
    expected = [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)]
    assert_rows_equal(pieces_df.drop("ids"), expected)


def test_repacking_across_partitions_reduces_sequence_count(spark, as_if_large):
    lengths = np.random.default_rng(0).integers(50, 500, 3000).tolist()
    pieces_df = with_conflicting_columns(create_pieces_df(spark, lengths))
    packing = pack(pieces_df, capacity=1000, pieces_per_partition=300)
    certificates_pdf = packing.certificates.toPandas()
    initial_pdf, repacked_pdf = (
        certificates_pdf.query(f"exchange {op} 0") for op in ("==", ">")
    )
    assert (
        len(initial_pdf) == 10
        and (certificates_pdf["lower_bound"] <= certificates_pdf["sequences"]).all()
    )
    num_sequences = validate_and_count_sequences(packing.placements, 1000)
    assert (
        packing.fewest_possible()
        <= num_sequences
        == initial_pdf["sequences"].sum() - repacked_pdf["saved"].sum()
    )
    assert repacked_pdf["saved"].sum() > 0
    expected = [(*row, "theirs") for row in enumerate(lengths)]
    assert_rows_equal(packing.placements.select("doc_id", "length", "row"), expected)


def test_provably_optimal_partitions_are_not_repacked(spark):
    packing = pack(
        create_pieces_df(spark, [60] * 40), capacity=100, pieces_per_partition=10
    )
    assert packing.certificates.where(
        "exchange > 0 OR sequences > lower_bound"
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="1 to 100 tokens"):
        pack(create_pieces_df(spark, [5, length]), capacity=100)


def test_empty_input_produces_empty_packing(spark, bpe_path):
    packing = pack(tokenize_and_split(documents(spark, []), bpe_path, 0))
    assert packing.placements.isEmpty() and packing.fewest_possible() == 0
