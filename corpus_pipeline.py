"""From raw documents to packed training sequences: filter, deduplicate, pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage processes the full output of the previous one. Results are materialized as Parquet in the
shared directory and read back, so losing an executor recomputes at most part of one stage.
Null, empty and very long texts, duplicate rows and empty tables are handled as documented by each
stage's operator. All stages except the last preserve their input columns, regardless of name.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import packing, queries
from airshed.llm.minhash import SimilarityConfig
from airshed.llm.near_dedup import find_near_duplicates
from airshed.llm.quality_classifier import score_documents
from airshed.llm.quality_rules import apply_rules
from airshed.llm.selection import remove_duplicates
from airshed.session import build_session, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    model = queries.train_quality_model(spark, sf_dir)
    return _filter_documents(
        docs, lambda df: score_documents(df, model).filter("predicted = 1")
    )


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return _filter_documents(docs, lambda df: apply_rules(df).filter("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace. Keep the longest, breaking ties by smallest ID."""
    return remove_duplicates(docs, queries.find_duplicates_ignoring_whitespace(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% similarity of 5-word shingles and keep the smallest ID in each."""
    return remove_duplicates(
        docs, find_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and its position in a 2048-token sequence."""
    return packing.pack(queries.checksummed_pieces(docs)).placements


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_rule_breakers),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = queries.load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` with the input columns nested in a struct so it cannot overwrite them."""
    return filter_fn(docs.select("text", F.struct("*").alias("doc"))).select("doc.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
