"""Tests for each stage of the corpus pipeline. All injected documents are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airshed.session import written
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents_df,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def labelled_texts(sample_dir, sample_rows):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    texts_by_id = dict(sample_rows)
    return [(texts_by_id[label["doc_id"]], label["quality"]) for label in labels]


def test_each_stage_drops_the_expected_injected_document(
    spark, sample_dir, labelled_texts
):
    high_quality_texts = sorted(
        {text for text, quality in labelled_texts if quality}, key=len
    )
    median_text = high_quality_texts[len(high_quality_texts) // 2]
    longest_text = high_quality_texts[-1]
    texts = [
        median_text,
        longest_text,
        median_text.replace(" ", "$$$ "),
        " ".join(split_words(median_text)[:40]),
        median_text.replace(" ", "", 1),
        longest_text + " And one more line.",
    ]
    docs_df, ids_per_stage = documents(spark, texts), []
    for stage in STAGES.values():
        docs_df = written(stage(spark, docs_df, sample_dir))
        ids_per_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    assert ids_per_stage == [{0, 1, 3, 4, 5}, {0, 1, 4, 5}, {0, 1, 5}, {0, 1}, {0, 1}]


def test_run_packs_most_high_quality_and_no_low_quality_documents(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir).where("piece = 0")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    joined_pdf = labels_df.join(
        packed_df.select("doc_id", "sequence_id"), "doc_id", "left"
    ).toPandas()
    low_quality_retention, high_quality_retention = (
        joined_pdf["sequence_id"].notna().groupby(joined_pdf["quality"]).mean()
    )
    assert low_quality_retention == 0 and high_quality_retention > 0.75


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_dir, name):
    docs_df = create_edge_case_documents_df(spark)
    result_df = STAGES[name](spark, docs_df, tiny_dir)
    if name == "packing":
        assert result_df.where("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.exceptAll(docs_df).isEmpty()
        assert result_df.where("doc_id = 9").count() == (1 if "dedup" in name else 2)
        assert result_df.where("doc_id = 7").count() == 1
    assert STAGES[name](spark, docs_df.limit(0), tiny_dir).isEmpty()
