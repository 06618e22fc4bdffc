"""Test token counts and IDs against the `tokenizers` library."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm import queries
from airshed.llm.pretokens import ByteLevelBpe
from airshed.llm.texts import Texts
from airshed.llm.token_counts import (
    PretokenTable,
    TwoTierEncoder,
    broadcast_encoder,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    create_edge_case_documents_df,
    get_physical_plan,
)

FRAGMENTS = [*"aést1²'!\n\t\x00\x1c\x85\xa0 ́😀中 ", "  ", "'re", "'ll", "abcdefgh"]
FRAGMENTS += ["<|endoftext|>", "<|end", "oftext|>"]


@pytest.fixture(scope="module")
def ids_of(bpe_path):
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("table_entries", "cache_bytes"), [(0, 10**6), (500, 1000), (10**6, 0)]
)
def test_results_are_independent_of_table_and_cache_size(
    bpe_path, ids_of, table_entries, cache_bytes
):
    rng = random.Random(table_entries)
    bpe = ByteLevelBpe(bpe_path)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    batch = Texts.of(pa.array(texts))
    short_pretokens = [
        pretoken
        for pretoken in bpe.split(batch).to_arrow().unique().to_pylist()
        if len(pretoken) < 16
    ]
    ids = [
        np.array(bpe.ids_of(pretoken), "<u4").tobytes()
        for pretoken in short_pretokens[:table_entries]
    ]
    table = PretokenTable(
        pa.array(short_pretokens[:table_entries], pa.binary()),
        pa.array(ids, pa.binary()),
    )
    encoder = TwoTierEncoder(bpe, table, cache_bytes)
    flat_ids, offsets = encoder.encode(batch)
    assert [part.tolist() for part in np.split(flat_ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )
    assert encoder.count(batch).tolist() == np.diff(offsets).tolist()


def test_rare_pretoken_is_cached_after_first_miss(spark, bpe_path):
    docs_df = documents(spark, [" often often often seldom"])
    encoder = broadcast_encoder(docs_df, bpe_path, table_entries=1).value
    with patch.object(encoder.bpe, "ids_of", wraps=encoder.bpe.ids_of) as tokenizer_spy:
        for _ in range(2):
            encoder.count(Texts.of(pa.array([" often seldom seldom"])))
    assert [call.args for call in tokenizer_spy.call_args_list] == [(b" seldom",)]


def test_sample_documents_match_reference(spark, sample_dir, sample_rows, ids_of):
    counts = [
        (doc_id, len(text.encode()), len(ids_of(text))) for doc_id, text in sample_rows
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 1024) for row in counts],
    )


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, bpe_path, ids_of):
    counts_df = count_tokens(create_edge_case_documents_df(spark), bpe_path, limit=1)
    expected = [
        (n, len(ids_of(text)), len(ids_of(text)) > 1, "theirs")
        for n, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens", "over_limit", "`a.b`"), expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_bytes_count_as_replacement_characters(spark, bpe_path, ids_of):
    # Deliberately invalid UTF-8.
    docs_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert count_tokens(docs_df, bpe_path).select("n_tokens").first()[0] == len(
        ids_of("a�b")
    )


def test_empty_input_returns_no_rows(spark, bpe_path):
    assert count_tokens(documents(spark, []), bpe_path).isEmpty()


def test_rejects_unsupported_pretokenizer():
    with pytest.raises(ValueError, match="no plain byte-level"):
        ByteLevelBpe(queries.get_tokenizer_path("word_bpe_49k.json"))
