"""Tests for the attention classifier on held-out documents, injected spam and edge-case rows."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airshed.llm import queries
from airshed.llm.attention import GatedAttention
from airshed.llm.passages import PASSAGE_WORDS, extract_passage_features
from airshed.llm.quality_classifier import fit_classifier, score_documents
from airshed.llm.texts import Texts
from airshed.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    documents,
    create_edge_case_documents_df,
    get_physical_plan,
    generate_prose,
    split_words,
)


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.integers(0, 256, (9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])
    model = GatedAttention.untrained(instances.mean(axis=0))
    for weights in model.weights.values():
        weights += rng.normal(0, 0.5, weights.shape)

    def compute_perturbed_loss(weights, delta):
        weights += delta
        scores, _ = model.score(instances, offsets)
        weights -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(instances, offsets, labels).items():
        weights, delta = model.weights[name], rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_perturbed_loss(weights, delta)
            - compute_perturbed_loss(weights, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name


def test_passage_features_cover_full_text_and_are_independent_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    features, offsets = extract_passage_features(Texts.of(pa.array(texts)))
    for text, doc_features in zip(
        texts, np.split(features, offsets[1:-1]), strict=True
    ):
        assert len(doc_features) == max(1, -(-len(split_words(text)) // PASSAGE_WORDS))
        assert (
            doc_features == extract_passage_features(Texts.of(pa.array([text])))[0]
        ).all()


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_pdf = (
        queries.quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert scored_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf["doc_id"]
    ]
    assert (
        scored_pdf["score"].between(0, 1).all()
        and ((scored_pdf["score"] >= 0.3) == scored_pdf["predicted"]).all()
    )
    held_out_pdf = scored_pdf[scored_pdf["held_out"]].dropna(subset="quality")
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).groupby(
        held_out_pdf["quality"]
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = spark.read.parquet(f"{tiny_dir}/labels.parquet").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_model, flipped_model = (
        queries.train_quality_model(spark, str(data_dir))
        for data_dir in (tiny_dir, tmp_path)
    )
    assert all(
        (weights == flipped_model.weights[name]).all()
        for name, weights in baseline_model.weights.items()
    )


def test_attention_locates_spam_passage_using_only_document_labels(spark):
    def generate_document(doc_id: int) -> str:
        passages = [
            generate_prose(doc_id * 20 + position, PASSAGE_WORDS)
            for position in range(15)
        ]
        if doc_id % 2:
            # Inject synthetic spam into one passage.
            passages[doc_id % 15] = passages[doc_id % 15].replace(" ", "$$ ")
        return " ".join(passages)

    docs_df = documents(spark, [generate_document(doc_id) for doc_id in range(300)])
    model = fit_classifier(
        docs_df,
        create_labels_df(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]),
    )
    held_out_rows = score_documents(docs_df.where("doc_id >= 200"), model).collect()
    assert all(row.predicted == 1 - row.doc_id % 2 for row in held_out_rows)
    assert all(
        row.top_passage == row.doc_id % 15 for row in held_out_rows if row.doc_id % 2
    )


def test_handles_edge_case_rows_and_labels(spark):
    labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (6, 0),
        (6, 0),
        (7, 1),
        (9, 1),
        (10, 1),
        (99, 0),
    ]
    docs_df = create_edge_case_documents_df(spark)
    scored_df = score_documents(
        docs_df, fit_classifier(docs_df, create_labels_df(spark, labels))
    )
    rows = scored_df.select("doc_id", "text", "score", "predicted", "label").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.label for row in rows} == {
        "theirs"
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert {(row.doc_id, row.predicted) for row in rows} >= {
        (0, 0),
        (1, 0),
        (6, 0),
        (7, 1),
        (9, 1),
    }
    assert np.ptp([row.score for row in rows if row.text == EDGE_CASE_TEXTS[9]]) < 1e-6
    assert "Exchange" not in get_physical_plan(scored_df)


def test_documents_exceeding_passage_budget_are_fully_excluded(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    labels = [(6, 0), (9, 1)]
    capped_model = fit_classifier(
        docs_df, create_labels_df(spark, [*labels, (7, 0)]), max_passages=100, steps=5
    )
    baseline_model = fit_classifier(docs_df, create_labels_df(spark, labels), steps=5)
    assert (capped_model.weights["encoder"] == baseline_model.weights["encoder"]).all()


def test_accepts_all_documents_when_training_set_is_empty(spark):
    model = fit_classifier(documents(spark, []), create_labels_df(spark, [(1, 0)]))
    scored_df = score_documents(documents(spark, ["a", None]), model)
    assert_rows_equal(scored_df.select("score", "predicted"), [(0.5, 1)] * 2)
    assert score_documents(documents(spark, []), model).isEmpty()
