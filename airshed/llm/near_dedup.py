"""Near-duplicate detection by MinHash with sequential Bayesian verification.

Documents that share an LSH bucket in any band are candidates. Their signatures are compared in
batches, and a pair is pruned as soon as the posterior rules out reaching the threshold. The
remaining pairs are verified on their full shingle sets, so there are no false positives.

A bucket is never expanded into all its pairs. Its members are first compared with a pivot, the most
central member, which connects a duplicate cluster of any size in linear time. Only buckets that
still span several components are searched exhaustively: in bounded tiles, and only across components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.minhash import SimilarityConfig
from airshed.llm.selection import broadcast_if_small
from airshed.llm.tasks import Columns, sanitize_text, with_text_results
from airshed.llm.texts import Texts
from airshed.llm.tiles import BOTH, LEFT, RIGHT, verified_links
from airshed.operators.graph import connected_components
from airshed.operators.lookup import skew_aware_join
from airshed.session import written

BLOCK_BYTES = 2**21

_DOCUMENT_BYTES = 4096
_MEETING = ("pivot", "pivot_component", "doc_id", "component", "load")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in a connected component of similar documents, and that
    document is `kept`. A null or wordless text has no shingles and is never matched. Neither is a
    row with a null id, whose component is null. Rows with the same id share a component, derived
    from one of their texts; a final column, `text_hash`, distinguishes them. Other columns of `docs`
    are ignored, and an empty input gives an empty result.

    Each task compares two blocks of documents at a time, each with about `block_bytes` of text.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    hashed_docs = docs.select(doc_id, "text", F.xxhash64("text").alias("text_hash"))
    sketches = written(_with_sketch(hashed_docs, similarity).drop("text", "signature"))
    pairs, members = _find_bucket_collisions(sketches)

    paired_ids = pairs.select(F.explode(F.array("pivot", "doc_id")))
    candidate_ids = written(members.select("doc_id").union(paired_ids).distinct())
    id_lookup = broadcast_if_small(candidate_ids)
    texts = docs.select(doc_id, sanitize_text().alias("text")).join(
        id_lookup, "doc_id", "left_semi"
    )
    if sketches.join(id_lookup, "doc_id", "left_semi").count() > candidate_ids.count():
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    load = F.least((F.octet_length("text") + _DOCUMENT_BYTES) / block_bytes, F.lit(1.0))
    candidates = written(_with_sketch(texts, similarity).withColumn("load", load))

    components = _find_duplicate_components(pairs, members, candidates, similarity)
    min_ids = written(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    canonical_ids = written(
        skew_aware_join(components, min_ids, ["component"]).select("node", "smallest")
    )
    assignments = sketches.join(
        broadcast_if_small(canonical_ids), F.col("doc_id") == F.col("node"), "left"
    )
    component_id = F.coalesce("smallest", "doc_id")
    return assignments.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def _with_sketch(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_sketch(texts: Texts) -> Columns:
        sizes, buckets, signatures = similarity.sketch(texts)
        row_offsets = np.arange(len(texts) + 1)
        return (
            sizes,
            pa.ListArray.from_arrays(row_offsets * buckets.shape[1], buckets.ravel()),
            Texts(signatures.ravel(), row_offsets * signatures.shape[1]).to_arrow(),
        )

    ddl = "n_shingles bigint, buckets array<bigint>, signature binary"
    return with_text_results(docs, ddl, compute_sketch)


def _find_bucket_collisions(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pairs from two-member buckets, and the members of larger buckets."""
    valid_sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    members = valid_sketches.select(
        "doc_id", F.posexplode("buckets").alias("band", "bucket")
    )
    id_bounds = (F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    buckets = members.groupBy("bucket").agg(*id_bounds, F.count("*").alias("size"))
    collisions = written(buckets.filter(F.col("pivot") < F.col("last")))
    pairs = collisions.filter(F.col("size") == 2).select(
        "pivot", F.col("last").alias("doc_id")
    )
    large_buckets = collisions.filter(F.col("size") > 2).select("bucket", "size")
    sizes = large_buckets.withColumnRenamed("size", "count")
    return written(pairs.distinct()), written(
        skew_aware_join(members, large_buckets, ["bucket"], sizes=sizes)
    )


def _find_duplicate_components(
    pairs: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the `component` of every `node` that has at least one edge.

    New pivots are chosen from the outliers (members outside their bucket's largest component) as
    long as this substantially reduces the outliers in oversized buckets. Pivots are only an
    optimisation: the final step compares everything that is still unconnected.
    """
    loads = candidates.select("doc_id", "load")
    singleton_cols = {"component": F.col("doc_id")}
    members = _with_centrality(members).join(loads, "doc_id")
    members = written(members.withColumns({**singleton_cols, "is_stray": F.lit(True)}))
    direct_pairs = pairs.join(loads, "doc_id").withColumns(
        {**singleton_cols, "pivot_component": F.col("pivot")}
    )
    pivot_pairs = _build_pivot_pairs(members).union(direct_pairs.select(*_MEETING))
    edges, prev_outlier_count = None, float("inf")
    while True:
        new_edges = written(
            verified_links(_build_pivot_tiles(pivot_pairs), candidates, similarity)
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        components = connected_components(edges)
        # A document with the same shingle set as its pivot has no edges that the pivot lacks.
        exact_duplicates = new_edges.filter("same").select(
            F.greatest("a", "b").alias("doc_id")
        )
        members = _find_unresolved_buckets(
            members.join(broadcast_if_small(exact_duplicates), "doc_id", "left_anti"),
            components,
        )
        oversized_buckets = members.filter(F.col("stray_blocks") > 1)
        outlier_count = oversized_buckets.filter("is_stray").count()
        if not 0 < outlier_count < 0.75 * prev_outlier_count:
            break
        pivot_pairs = _build_pivot_pairs(oversized_buckets)
        prev_outlier_count = outlier_count
    if members.isEmpty():
        return components
    new_edges = written(
        verified_links(_build_block_tiles(members), candidates, similarity)
    )
    return connected_components(edges.union(new_edges))


def _with_centrality(members: DataFrame) -> DataFrame:
    """Deduplicate members and add `centrality`, the total size of a document's buckets.

    The closer a text is to its cluster's original, the larger its buckets.
    """
    memberships = F.collect_set(F.struct("bucket", "band")).alias("places")
    per_document = members.groupBy("doc_id").agg(
        F.sum("size").alias("centrality"), memberships
    )
    return per_document.select("doc_id", "centrality", F.inline("places"))


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket's most central outlier with every member in a different component."""
    rank = F.struct(-F.col("centrality"), "doc_id", "component")
    top_ranked = (
        members.filter("is_stray").groupBy("bucket").agg(F.min(rank).alias("best"))
    )
    pivots = top_ranked.select("bucket", "best.doc_id", "best.component").toDF(
        "bucket", *_MEETING[:2]
    )
    pivot_pairs = skew_aware_join(members, written(pivots), ["bucket"])
    return pivot_pairs.filter(F.col("component") != F.col("pivot_component")).select(
        *_MEETING
    )


def _build_pivot_tiles(pivot_pairs: DataFrame) -> DataFrame:
    """Build tiles that compare each pivot with its paired documents, one block per tile."""
    pivot_pairs = written(pivot_pairs.distinct())
    block_counts = pivot_pairs.groupBy("pivot").agg(
        F.ceil(F.sum("load")).alias("blocks")
    )
    sized_pairs = skew_aware_join(
        pivot_pairs,
        written(block_counts.filter(F.col("blocks") > 1)),
        ["pivot"],
        "left",
    )
    tile = F.xxhash64("pivot", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("tile")
    member_rows = sized_pairs.select(
        tile, F.lit(RIGHT).alias("side"), "doc_id", "component"
    )
    pivot_rows = sized_pairs.select(
        tile, F.lit(LEFT), "pivot", "pivot_component"
    ).distinct()
    return member_rows.union(pivot_rows).withColumn("band", F.lit(0))


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with per-bucket block counts.

    `is_stray` flags outliers: members outside the largest component of their bucket.
    """
    doc_components = components.withColumnRenamed("node", "doc_id")
    assignments = written(
        members.select("bucket", "band", "doc_id", "load", "centrality")
        .join(broadcast_if_small(doc_components), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    component_loads = assignments.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        F.ceil(F.max("load")).alias("other_blocks"),
    )
    unresolved = skew_aware_join(
        assignments, written(buckets.filter(F.col("components") > 1)), ["bucket"]
    )
    is_outlier = F.col("component") != F.col("largest")
    return written(
        unresolved.withColumn("is_stray", is_outlier).drop("components", "largest")
    )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each outlier block with itself and every other block in its bucket."""
    doc_hash = F.xxhash64("doc_id")
    outlier_blocks = F.col("stray_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(F.col("is_stray"), F.pmod(doc_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(doc_hash, other_blocks)
    )
    paired_blocks = F.when(F.col("is_stray"), outlier_blocks + other_blocks).otherwise(
        outlier_blocks
    )
    block_pairs = members.withColumn("own", block).withColumn(
        "met", F.explode(F.sequence(F.lit(0), paired_blocks - 1))
    )
    own_block = F.col("own")
    paired_blocks = F.col("met")
    return block_pairs.select(
        F.xxhash64(
            "bucket",
            F.least(own_block, paired_blocks),
            F.greatest(own_block, paired_blocks),
        ).alias("tile"),
        F.when(own_block < paired_blocks, LEFT)
        .when(own_block == paired_blocks, BOTH)
        .otherwise(RIGHT)
        .alias("side"),
        "doc_id",
        "component",
        "band",
    )
