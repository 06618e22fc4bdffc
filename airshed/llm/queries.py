"""Run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality), `pages` (page_id, url, html)
and `conversations` (conv_id, turn, role, text). Tokenizer files are read from `tokenizer_dir`,
which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import packing, sentence_pieces
from airshed.llm.attention import GatedAttention
from airshed.llm.chat import expand_prefix_targets
from airshed.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from airshed.llm.html_extraction import extract_main_text
from airshed.llm.minhash import SimilarityConfig
from airshed.llm.near_dedup import find_near_duplicates
from airshed.llm.quality_classifier import fit_classifier, score_documents
from airshed.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from airshed.llm.tasks import sanitize_text
from airshed.llm.token_counts import count_tokens
from airshed.sources.inputs import repartition_if_underparallelized

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 0


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a Parquet table from `data_dir`, repartitioning small tables to use all cores."""
    path = f"{data_dir}/{table_name}.parquet"
    return repartition_if_underparallelized(spark.read.parquet(path), path)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The file only needs to exist on the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = load_table(spark, data_dir, "documents")
    encoded = sentence_pieces.encode(
        docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "ids", "n_pieces", "round_trip")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as one line, removing site templates and other boilerplate."""
    return extract_main_text(load_table(spark, data_dir, "pages"), block_separator=" ")


def train_quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    """Train the classifier on the quality labels, excluding the held-out documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_held_out())
    examples = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_classifier(load_table(spark, data_dir, "documents"), examples)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The 20% `held_out` split is excluded from training."""
    docs = load_table(spark, data_dir, "documents")
    scored = score_documents(docs, train_quality_model(spark, data_dir))
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", "n_passages", "top_passage"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than 1024 tokens."""
    docs = load_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(BYTE_BPE, tokenizer_dir), limit=1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, `base_failed` (too short or repetitive) and `kept`."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_rules(load_table(spark, data_dir, "documents"), report=report)
    counts = {name: F.col(name) for name in report}
    base_failed = TOO_SHORT.apply(counts) | REPETITIVE.apply(counts)
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def find_duplicates_ignoring_whitespace(docs: DataFrame) -> DataFrame:
    """Find exact duplicates ignoring whitespace, marking the longest original text as kept."""
    return find_exact_duplicates(
        docs, remove_whitespace(sanitize_text()), priority=F.length(sanitize_text())
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document and size of each document's exact-duplicate group."""
    return find_duplicates_ignoring_whitespace(
        load_table(spark, data_dir, "documents")
    ).drop("text_hash")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with the reply's span in the example text."""
    return expand_prefix_targets(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% similarity threshold on word bigrams."""
    docs = load_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=2, percent=80)
    ).drop("text_hash")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of up to 2048 token ids and add a CRC-32 of each piece's ids."""
    path = get_tokenizer_path(BYTE_BPE, tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, path, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in the 2048-token training sequences."""
    pieces = checksummed_pieces(load_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(pieces.drop("ids")).placements


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
