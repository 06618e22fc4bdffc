"""Per-text statistics, grouped into scans that share computation."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from airshed.llm import ragged
from airshed.llm.shingles import in_repeated_shingle
from airshed.llm.texts import (
    Texts,
    is_code_point_start,
    code_points,
    is_between,
    is_whitespace,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3


@dataclass(frozen=True)
class Scan:
    """A single pass over a batch of texts that returns per-text counts for each of `measures`."""

    measures: tuple[str, ...]
    run: Callable[[Texts], tuple[np.ndarray, ...]]


def _count_words(texts: Texts) -> tuple[np.ndarray, ...]:
    """Count words and the code points they contain."""
    in_word = ~is_whitespace(texts.data)
    char_counts = texts.count_bytes(in_word & is_code_point_start(texts.data))
    return np.diff(texts.runs_of(in_word).offsets), char_counts


def _symbols(texts: Texts) -> tuple[np.ndarray, ...]:
    """Count occurrences of the characters in `SYMBOLS`."""
    return (
        texts.count_bytes(
            np.logical_or.reduce([texts.data == byte for byte in SYMBOLS])
        ),
    )


def _count_letters(texts: Texts) -> tuple[np.ndarray, ...]:
    """Count letters and uppercase letters in any script."""
    data = texts.data
    is_upper = is_between(data, "A", "Z")
    is_letter = is_upper | is_between(data, "a", "z")
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    lead_byte_idx = non_ascii_idx[is_code_point_start(data[non_ascii_idx])]
    unique_code_points, inverse = np.unique(
        code_points(data[non_ascii_idx]), return_inverse=True
    )
    characters = unique_code_points.view("<U1")
    is_letter[lead_byte_idx] = np.strings.isalpha(characters)[inverse]
    is_upper[lead_byte_idx] = np.strings.isupper(characters)[inverse]
    return texts.count_bytes(is_letter), texts.count_bytes(is_upper)


def _count_lines(texts: Texts) -> tuple[np.ndarray, ...]:
    """Count non-blank lines and how many of them duplicate an earlier line."""
    lines = texts.runs_of(texts.data != ord("\n"))
    has_word = np.logical_or.reduceat(~is_whitespace(texts.data), lines.starts)
    counts = ragged.segment_sums(has_word, lines.offsets)
    _, distinct_offsets = ragged.distinct(
        lines.numbers()[has_word], ragged.lengths_to_offsets(counts)
    )
    return counts, counts - np.diff(distinct_offsets)


def _count_repeated_ngram_words(texts: Texts) -> tuple[np.ndarray, ...]:
    """Count words in repeated n-grams of size `REPEAT_WIDTH`, including the first occurrence."""
    words = texts.words()
    is_repeated = in_repeated_shingle(words.numbers(), words.offsets, REPEAT_WIDTH)
    return (ragged.segment_sums(is_repeated, words.offsets),)


SCANS = (
    Scan(("n_words", "word_chars"), _count_words),
    Scan(("n_symbols",), _symbols),
    Scan(("n_letters", "n_capitals"), _count_letters),
    Scan(("n_lines", "n_dup_lines"), _count_lines),
    Scan(("n_repeat_words",), _count_repeated_ngram_words),
)
