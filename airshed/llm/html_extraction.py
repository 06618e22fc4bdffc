"""Extract the main text of web pages by removing each site's template.

Each block element's subtree is hashed, and Spark counts how many of a host's pages contain each
hash. Frequent subtrees make up the site's template and are removed from all its pages. The count
shuffles only hashes, at the cost of parsing the pages a second time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from airshed.llm.html_page import Page
from airshed.llm.main_text import get_content_text, extract_article_blocks
from airshed.llm.tasks import (
    arrow_schema,
    rows_to_batches,
    flat_map,
    map_batches,
    batches_to_rows,
    sanitize_text,
)
from airshed.operators.lookup import skew_aware_join
from airshed.session import written

MAX_BROADCAST_BYTES = 32 * 2**20
PAGES_PER_SALT = 10_000

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_ALL_PAGES = -1
_PAGE_COLUMNS = ("page_id", "url", "html")
_TEMPLATE_COLUMNS = ("recurring", "pervasive", "quotable")


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site's template.

    The subtree must occur on at least `min_pages` distinct pages of a host, and on at least
    `min_share` of them. Inside a marked article, the required share is `min_share_in_article`.

    If it occurs on at most `max_quoting_pages` pages and under half of the host's pages, it may be
    a quote or part of a story with several versions, so it is classified by its position instead.
    """

    min_pages: int = 4
    min_share: float = 0.01
    min_share_in_article: float = 0.75
    max_quoting_pages: int = 8


def extract_main_text(
    pages_df: DataFrame,
    block_separator: str = "\n",
    thresholds: TemplateThresholds = TemplateThresholds(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    pages_per_salt: int = PAGES_PER_SALT,
) -> DataFrame:
    """Extract the article text from rows of `page_id`, `url` and `html`.

    Returns one row per input row with `page_id`, `url`, `text`, `n_chars` and `template_chars`.
    `text` holds the article's blocks in page order, with character references decoded and
    whitespace collapsed to single spaces. `template_chars` counts the template characters removed.

    Null or empty HTML gives empty text, and a page without a host has no template. Duplicate pages
    count once towards a template. Other columns are ignored, and empty input gives an empty result.
    """
    pages_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        "url",
        _extract_host().alias("host"),
        sanitize_text("html").alias("html"),
    )
    templates_df = written(detect_site_templates(pages_df, thresholds))
    ddl = (
        "page_id bigint, url string, text string, n_chars bigint, template_chars bigint"
    )
    schema = arrow_schema(ddl)

    def extract_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Process pages grouped by host, so each template is deserialised once per batch."""
        hosts = pa.table({"host": batch["host"], "row": np.arange(len(batch))})
        for indices in (
            hosts.group_by("host").aggregate([("row", "list")])["row_list"].to_pylist()
        ):
            template = [
                set(batch[name][indices[0]].as_py() or ()) for name in _TEMPLATE_COLUMNS
            ]
            for page_id, url, html in batches_to_rows(
                [batch.select(_PAGE_COLUMNS).take(indices)]
            ):
                blocks, template_chars = extract_article_blocks(Page(html), *template)
                text = block_separator.join(blocks)
                yield page_id, url, text, len(text), template_chars

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            schema, (row for batch in batches for row in extract_batch(batch))
        )

    joined_df = _join_templates(
        pages_df, templates_df, max_broadcast_bytes, pages_per_salt
    )
    return map_batches(joined_df, extract_partition, ddl)


def detect_site_templates(
    pages_df: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the `recurring`, `pervasive` and `quotable` hashes of each host with a template.

    The length of each list is bounded by the host's average blocks per page divided by `min_share`.
    """

    def hash_page(host: str, html: str) -> Iterator[tuple]:
        page = Page(html)
        subtrees = {element.subtree for element in page.elements if element.is_block}
        if subtrees:
            yield host, xxh3_64_intdigest(get_content_text(page).encode()) >> 1, [
                _ALL_PAGES,
                *subtrees,
            ]

    host_pages_df = pages_df.select(
        _extract_host().alias("host"), sanitize_text("html")
    ).filter(F.isnotnull("host"))
    hashes_df = flat_map(
        host_pages_df, "host string, content bigint, subtrees array<bigint>", hash_page
    )
    deduplicated_df = hashes_df.groupBy("host", "content").agg(
        F.min("subtrees").alias("subtrees")
    )
    counts_df = written(
        deduplicated_df.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .filter(F.col("count") >= thresholds.min_pages)
    )
    is_total = F.col("subtree") == _ALL_PAGES
    totals_df = counts_df.filter(is_total).select("host", F.col("count").alias("total"))
    share = F.col("count") / F.col("total")
    pervasive_subtree = F.when(
        share >= thresholds.min_share_in_article, F.col("subtree")
    )
    is_rare = (F.col("count") <= thresholds.max_quoting_pages) & (share < 0.5)
    return (
        skew_aware_join(counts_df.filter(~is_total), totals_df, ["host"])
        .filter(share >= thresholds.min_share)
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("recurring"),
            F.collect_list(pervasive_subtree).alias("pervasive"),
            F.collect_list(F.when(is_rare, F.col("subtree"))).alias("quotable"),
        )
    )


def _join_templates(
    pages_df: DataFrame,
    templates_df: DataFrame,
    max_broadcast_bytes: int,
    pages_per_salt: int,
) -> DataFrame:
    """Left-join templates to pages: broadcast if small, otherwise salt each host by page count."""
    row_bytes = 64 + F.octet_length("host") + 8 * sum(map(F.size, _TEMPLATE_COLUMNS))
    if (
        templates_df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
        <= max_broadcast_bytes
    ):
        return pages_df.join(F.broadcast(templates_df), "host", "left")
    pages_df = pages_df.fillna({"host": ""})
    sizes_df = pages_df.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_salt).alias("salts")
    )
    hot_hosts_df = written(sizes_df.filter(F.col("salts") > 1))
    n_salts = F.coalesce("salts", F.lit(1))
    salted_df = skew_aware_join(pages_df, hot_hosts_df, ["host"], "left")
    salted_df = salted_df.withColumn(
        "salt", F.pmod(F.xxhash64("page_id", "url"), n_salts)
    )
    replicated_df = skew_aware_join(templates_df, hot_hosts_df, ["host"], "left")
    replicated_df = replicated_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.drop("salts").join(
        replicated_df.drop("salts"), ["host", "salt"], "left"
    )


def _extract_host() -> Column:
    return F.nullif(
        F.regexp_extract(F.lower(sanitize_text("url")), _HOST, 1), F.lit("")
    )
