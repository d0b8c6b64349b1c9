"""Extract article text from web pages using wrapper induction.

A single shuffle groups pages by host in a deterministic pseudo-random order. Each task streams its pages in batches
(cohorts) of a few dozen and induces a separate `wrapper` per batch. Every page is therefore parsed once and used in
an induction, and memory is bounded by the batch size. Large hosts are salted (the `lane` column) to spread them
across tasks.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from tickerpulse.llm import dom
from tickerpulse.llm.row_streams import map_rows
from tickerpulse.llm.skew import BROADCAST_ROWS
from tickerpulse.llm.wrapper import extract_articles

_ARTICLE_SCHEMA = "page_id long, url string, text string"
_PAGES_PER_TASK = 1024
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_text(
    pages: DataFrame, cohort_pages: int = 32, lane_pages: int = 128
) -> DataFrame:
    """Return `page_id`, `url`, article `text` and `n_chars` for each input row of `page_id`, `url` and `html`.

    Removes the site template, variable slots other than the main content, and anything marked up as a menu, header,
    footer, sidebar, notice, advert, form, script or comment. Character references are decoded, whitespace in each
    block is collapsed to single spaces, and blocks are joined with newlines in document order.

    Null or empty HTML yields an empty string; malformed, truncated and very long HTML is parsed in full. Pages
    without a parseable host are treated as one site. A single-page host has no template, so extraction relies on
    its markup and text distribution. Duplicate rows count once towards a template, but each produces an output row.
    Empty input returns no rows.
    """
    host = coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", "html", host.alias("host")
    )
    num_pages = pages.count()
    num_partitions = max(
        int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_pages // _PAGES_PER_TASK,
    )
    # This minimum size ensures that fewer than BROADCAST_ROWS hosts need salting.
    lane_pages = max(lane_pages, math.ceil(num_pages / BROADCAST_ROWS))
    large_hosts = (
        pages_with_host.groupBy("host")
        .agg(ceil(count("*") / lane_pages).alias("lanes"))
        .filter("lanes > 1")
    )
    page_hash = xxhash64("page_id", "url", "html")
    partitioned = (
        pages_with_host.join(broadcast(large_hosts), "host", "left")
        .withColumns(
            {"draw": page_hash, "lane": pmod(page_hash, coalesce("lanes", lit(1)))}
        )
        .repartition(num_partitions, "host", "lane")
        .sortWithinPartitions("host", "lane", "draw")
    )
    extracted = map_rows(
        partitioned,
        lambda rows: _extract_article_rows(rows, cohort_pages),
        _ARTICLE_SCHEMA,
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_article_rows(rows: Iterable[dict], cohort_pages: int) -> Iterator[dict]:
    for _, group in groupby(rows, itemgetter("host", "lane")):
        for batch in _batch_rows(group, cohort_pages):
            articles = extract_articles([dom.parse(row["html"] or "") for row in batch])
            yield from (row | {"text": text} for row, text in zip(batch, articles))


def _batch_rows(rows: Iterator[dict], batch_size: int) -> Iterator[list[dict]]:
    """Yield batches of `batch_size` rows, merging the remainder into the last one to avoid an undersized batch."""
    batch = list(islice(rows, batch_size))
    while len(next_batch := list(islice(rows, batch_size))) == batch_size:
        yield batch
        batch = next_batch
    yield batch + next_batch
