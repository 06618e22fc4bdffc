"""A document quality classifier using attention-based multiple-instance learning.

Labels apply to whole documents, but quality problems are often confined to a few passages. Each
passage is encoded, gated attention learns passage weights from the document labels, and the
weighted sum is scored. The model is fitted on a bounded sample and then scores the corpus without
a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm import ragged
from airshed.llm.attention import GatedAttention
from airshed.llm.passages import NUM_FEATURES, extract_passage_features
from airshed.llm.tasks import Columns, sanitize_text, with_text_results
from airshed.llm.texts import Texts
from airshed.session import create_local_dataframe, written

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_PASSAGES = 80_000
TRAINING_STEPS = 800


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    steps: int = TRAINING_STEPS,
) -> GatedAttention:
    """Fit a classifier to `labels` (`doc_id`, `label` 0 or 1) using only the text of `docs`.

    Whole documents are sampled by a hash of `doc_id`, up to `max_documents` and `max_passages`.
    Each passage takes about 400 bytes of memory. Null and unmatched labels are ignored, multiple
    labels for one id are averaged, and duplicate rows in `docs` count once. With no training
    examples, the model scores every text 0.5.
    """
    sampled = (
        labels.select("doc_id", F.col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    encoded = with_text_results(examples, "bag binary", _encode_bags)
    bags = written(
        encoded.groupBy("draw", "label")
        .agg(F.max("bag").alias("bag"))
        .withColumn("passages", F.length("bag") / NUM_FEATURES)
    )

    bag_sizes = bags.select("draw", "passages").toArrow().sort_by("draw")
    remaining_passages = max_passages
    excluded_keys = []
    for key, n_passages in zip(
        bag_sizes["draw"].to_pylist(), bag_sizes["passages"].to_pylist()
    ):
        if n_passages <= remaining_passages:
            remaining_passages -= n_passages
        else:
            excluded_keys.append((key,))
    if excluded_keys:
        excluded = create_local_dataframe(
            docs.sparkSession, excluded_keys, "draw bigint"
        )
        bags = bags.join(F.broadcast(excluded), "draw", "left_anti")

    instances, offsets, targets = _to_ordered_training_arrays(bags.toArrow())
    pa.default_memory_pool().release_unused()
    return GatedAttention.fit(instances, offsets, targets, steps)


def score_documents(
    docs: DataFrame, model: GatedAttention, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, `predicted` (1 if `score >= threshold`), `n_passages` and `top_passage`.

    `top_passage` is the zero-based index of the first passage with the highest attention weight.
    Null or empty text is scored as one blank passage. Rows are scored independently, including
    duplicates. Other columns are preserved unless an output column has the same name. Empty input
    produces an empty result.
    """

    def score_batch(texts: Texts) -> Columns:
        features, offsets = extract_passage_features(texts)
        scores, attention = model.score(features, offsets)
        starts, counts = offsets[:-1], np.diff(offsets)
        is_top = attention == np.repeat(np.maximum.reduceat(attention, starts), counts)
        top_indices = np.flatnonzero(is_top)
        return (
            scores,
            counts,
            top_indices[np.searchsorted(top_indices, starts)] - starts,
        )

    scored = with_text_results(
        docs, "score double, n_passages int, top_passage int", score_batch
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _encode_bags(texts: Texts) -> Columns:
    features, offsets = extract_passage_features(texts)
    return [Texts(features.ravel(), offsets * NUM_FEATURES).to_arrow()]


def _to_ordered_training_arrays(
    sample: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage features, bag offsets and labels, independent of Spark's row order."""
    order = np.argsort(sample["draw"].to_numpy())
    packed = b"".join(sample["bag"][row].as_buffer() for row in order)
    offsets = ragged.lengths_to_offsets(
        sample["passages"].to_numpy()[order].astype(np.int64)
    )
    instances = np.frombuffer(packed, np.uint8).reshape(-1, NUM_FEATURES)
    return instances, offsets, sample["label"].to_numpy()[order]
