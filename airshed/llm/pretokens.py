"""Vectorised byte-level BPE pre-tokenization for batches of texts."""

import codecs
import re
import sys
from itertools import count

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from airshed.llm.texts import Spans, Texts, is_code_point_start, code_points

# Contraction suffixes that the byte-level split pattern attaches to a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}


class ByteLevelBpe:
    """A tokenizer from a `tokenizers` file, with separate pre-tokenization and encoding steps.

    A pre-token is an added token or a run of letters, numbers, symbols or whitespace. Each
    character is classified by probing the library on first use, so the results match the library
    even if it uses a different Unicode version.
    """

    def __init__(self, path: str):
        tokenizer = _load_byte_level_bpe(path)
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._alphabet = _byte_alphabet()
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)
        added = tokenizer.get_added_tokens_decoder()
        self._added_ids = {
            token.content.encode(): token_id for token_id, token in added.items()
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def ids_of(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token as token ids."""
        if pretoken in self._added_ids:
            return [self._added_ids[pretoken]]
        mapped_text, _ = codecs.charmap_decode(pretoken, "strict", self._alphabet)
        return [token.id for token in self._model.tokenize(mapped_text)]

    def split(self, texts: Texts) -> Spans:
        """Split the texts into pre-token spans that cover them without gaps."""
        data, raw = texts.data, texts.data.tobytes()
        added_spans = self._added_tokens(raw, texts.offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.offsets] = True
        is_hard_boundary[added_spans.ravel()] = True

        classes = self._byte_kinds(data, raw)
        is_start = np.zeros_like(is_hard_boundary)
        is_start[1:-1] = classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; a plain space joins that word.
        before_word = (
            (classes[:-1] == _SPACE) & is_start[1:-1] & ~is_hard_boundary[1:-1]
        )
        is_start[1:-1] &= ~(before_word & (data[:-1] == ord(" ")))
        is_start[:-2] |= before_word & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(before_word & (data[:-1] >= 0x80))
        is_start[multibyte_ends - 2 + is_code_point_start(data[multibyte_ends - 1])] = (
            True
        )
        is_start |= is_hard_boundary

        _join_contractions(data, is_start, is_hard_boundary)
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False
        bounds = np.flatnonzero(is_start)
        return Spans(
            data, bounds[:-1], np.diff(bounds), np.searchsorted(bounds, texts.offsets)
        )

    def _added_tokens(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        ranges = zip(offsets[:-1], offsets[1:]) if self._added.search(raw) else ()
        spans = [
            match.span()
            for bounds in ranges
            for match in self._added.finditer(raw, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, data: np.ndarray, raw: bytes) -> np.ndarray:
        classes = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii]
        char_indices = np.cumsum(is_code_point_start(encoded)) - 1
        classes[non_ascii] = self._kinds_of(code_points(encoded))[char_indices]
        return classes

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        split = self._pre_tokenizer.pre_tokenize_str
        for point in np.unique(points[self._kinds[points] == _UNSEEN]):
            matches = (
                kind
                for kind, text in _CHAR_CLASS_EXAMPLES.items()
                if len(split(text + chr(point))) == 1
            )
            self._kinds[point] = next(matches, _SPACE)
        return self._kinds[points]


def _load_byte_level_bpe(path: str) -> Tokenizer:
    """Load a `tokenizers` file, rejecting configurations that `ByteLevelBpe` cannot reproduce."""
    tokenizer = Tokenizer.from_file(path)
    pretok = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not (isinstance(tokenizer.model, BPE) and not tokenizer.model.dropout)
        or not (
            isinstance(pretok, ByteLevel)
            and pretok.use_regex
            and not pretok.add_prefix_space
        )
        or any(token.lstrip or token.rstrip or token.single_word for token in added)
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    return tokenizer


def _byte_alphabet() -> str:
    """Build the byte-to-character table: visible bytes map to themselves, others to U+0100 up."""
    extra = count(256)
    codes = (
        byte if byte != 32 and chr(byte).isprintable() else next(extra)
        for byte in range(256)
    )
    return "".join(map(chr, codes))


def _join_contractions(
    data: np.ndarray, is_start: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
