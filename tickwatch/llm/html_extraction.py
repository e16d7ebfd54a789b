"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are hashed into cohorts of a few dozen, and a wrapper is induced per cohort. Every
page therefore contributes to induction, and very large hosts do not cause partition skew. Pages are
parsed before the shuffle so their scripts and markup are not shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm import dom
from tickwatch.llm.documents import map_texts, sanitize_text
from tickwatch.llm.urls import extract_host
from tickwatch.llm.wrappers import Wrapper
from tickwatch.operators.joins import broadcast_if_small
from tickwatch.session import materialize_scratch_table

_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [dom.to_bytes(dom.parse(html.as_py())) for html in batch["html"]]
        yield batch.drop_columns("html").append_column(
            "tree", pa.array(trees, pa.binary())
        )


def _extract_article_batches(
    max_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for _, cohort in groupby(pages, itemgetter("host", "cohort")):
        for chunk in batched(cohort, max_pages):
            trees = [dom.from_bytes(page["tree"]) for page in chunk]
            wrapper = Wrapper(trees)
            texts = (
                "\n\n".join(block.text for block in wrapper.content(tree))
                for tree in trees
            )
            rows = [{**page, "text": text} for page, text in zip(chunk, texts)]
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def extract_articles(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Extract the article text from each row of `page_id`, `url` and `html`.

    Returns `page_id`, `url`, `text` and its length `n_chars`. The text excludes boilerplate: the
    site template, menus, headers, footers, sidebars, notices, ads, forms, scripts and reader
    comments. Whitespace within a block is collapsed, and blocks are joined by two newlines.

    Null or empty HTML and pages without an article produce an empty string. A host's only page has
    nothing to be compared with, so all its text is treated as page-specific. Pages without a host
    are treated as one site. Duplicate pages count once in wrapper induction. Every input row
    produces an output row, even if it is a duplicate or has a null id. If two articles are the same
    size, the first is used. Pages are never truncated, other columns are ignored, and empty input
    produces an empty result.
    """
    url = F.col("url").cast("string")
    page_id = F.col("page_id").cast("long").alias("page_id")
    pages = pages.select(
        page_id,
        url.alias("url"),
        extract_host(url).alias("host"),
        sanitize_text("html"),
    )
    cohort_counts = pages.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = broadcast_if_small(
        materialize_scratch_table(cohort_counts.filter("cohorts > 1"))
    )
    return (
        map_texts(
            pages,
            _parse_html_batches,
            "page_id long, url string, host string, tree binary",
        )
        .join(large_hosts, "host", "left")
        .withColumn("cohort", F.pmod(F.xxhash64("page_id", "url", "tree"), "cohorts"))
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "page_id", "url", "tree")
        .mapInArrow(
            partial(_extract_article_batches, 2 * cohort_pages),
            "page_id long, url string, text string",
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )
