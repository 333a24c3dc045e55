"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages on the same site."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishledger.llm.frames import get_shuffle_partitions
from dishledger.llm.html_lines import Zone, parse_page_lines
from dishledger.llm.workers import split_batches, ship_library

# Skips the scheme and user info, then captures the host and everything after the port.
_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)(?::\d*)?(.*)"
)
_PARSED_SCHEMA = (
    "range int, place struct<host: string, path: string, page_id: long>, variant long, "
    "page_id long, url string, hashes array<long>, zones array<byte>, containers array<int>, text string"
)
_EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, n_lines int, n_shared_lines int"
)

# A neighbour that would leave less than this fraction of a page's text may be a duplicate, so more pages are compared.
_MIN_UNIQUE_SHARE = 0.1


def extract_main_text(
    pages_df: DataFrame, pages_per_task: int = 50_000, use_markup: bool = True
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (one block per line), `n_lines` and `n_shared_lines`.

    Each host's pages are sorted by path, and each page is aligned line by line with the previous and
    next page. Lines in a longest common subsequence are treated as the site's template and removed;
    `n_shared_lines` counts them. Markup handles the cases that comparison cannot: adverts and comments,
    which vary between pages, are removed if they are marked as such or lie outside a marked article, and
    a marked article keeps headings and paragraphs that happen to appear in another article. Disable
    `use_markup` for sites with misleading markup.

    Exact duplicates and empty pages are skipped as neighbours. If removing the shared lines would leave almost
    nothing, more distant pages are compared, up to the nearest ones beyond the run of similar pages, regardless
    of its length. If they all contain the shared lines too, the page is a short article in a large template;
    otherwise it is a near duplicate. As a result, if a host consists solely of three or more near duplicates
    of an unmarked page, only their differences are kept.

    Null or empty HTML produces empty text. A page with no host, or whose host has no other pages except exact
    duplicates, is extracted using its markup alone. Duplicate rows are preserved.

    Pages are parsed once and shuffled once into range partitions, so a large host is spread over
    many tasks. Each partition is read twice: first to collect the few boundary pages that other partitions
    need, and then to extract the text, during which a task holds its pages for one host in memory.
    """
    spark = pages_df.sparkSession
    ship_library(spark)
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    page_id = F.col("page_id").cast("long")
    sort_key = F.struct(
        F.lower(host).alias("host"),
        path.alias("path"),
        F.coalesce(page_id, F.lit(0)).alias("page_id"),
    )
    num_partitions = max(
        get_shuffle_partitions(spark), pages_df.count() // pages_per_task
    )
    by_partition = (
        pages_df.select(sort_key.alias("place"))
        .repartitionByRange(num_partitions, "place")
        .groupBy(F.spark_partition_id())
    )
    min_max_rows = by_partition.agg(F.min("place"), F.max("place")).collect()
    range_bounds = sorted(
        (tuple(min_key), tuple(max_key)) for _, min_key, max_key in min_max_rows
    )
    bounds_broadcast = spark.sparkContext.broadcast(range_bounds)
    parsed_schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            rows = [
                _parse_and_assign_range(page, bounds_broadcast.value, use_markup)
                for page in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, parsed_schema)

    keyed_df = pages_df.select(
        sort_key.alias("place"),
        F.xxhash64("html").alias("variant"),
        page_id,
        "url",
        "html",
    )
    partitioned_df = keyed_df.mapInArrow(parse_batches, _PARSED_SCHEMA).repartitionById(
        max(len(range_bounds), 1), "range"
    )
    # Use an RDD so that both jobs reuse one shuffle. With a DataFrame, each job would parse the pages.
    sorted_rdd = (
        partitioned_df.sortWithinPartitions("place", "variant")
        .withColumn("host", F.col("place.host"))
        .drop("place")
        .rdd
    )
    boundaries = sorted_rdd.mapPartitions(_summarize_range_boundaries).collect()
    before = _propagate_range_context(forward for forward, _ in boundaries)
    after = _propagate_range_context(backward for _, backward in boundaries[::-1])[::-1]
    context_broadcast = spark.sparkContext.broadcast(list(zip(before, after)))
    extracted_rdd = sorted_rdd.mapPartitionsWithIndex(
        lambda index, rows: _extract_range(rows, *context_broadcast.value[index])
    )
    return spark.createDataFrame(extracted_rdd, _EXTRACTED_SCHEMA, verifySchema=False)


def _parse_and_assign_range(
    page: dict, range_bounds: list[tuple[tuple, tuple]], use_markup: bool
) -> dict:
    """Parse a page and assign its range partition. Lines excluded by markup are shuffled as hashes, without text."""
    lines = [
        line if use_markup else line._replace(zone=Zone.UNMARKED)
        for line in parse_page_lines(page["html"])
    ]
    content_zone = (
        Zone.ARTICLE
        if any(line.zone == Zone.ARTICLE for line in lines)
        else Zone.UNMARKED
    )
    parsed = page | {
        "hashes": [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines],
        "zones": [
            content_zone if line.zone == content_zone else Zone.FURNITURE
            for line in lines
        ],
        "containers": [line.container for line in lines],
        "text": "\n".join(
            line.text if line.zone == content_zone else "" for line in lines
        ),
    }
    sort_key = tuple(page["place"].values())
    range_index = bisect_left(range_bounds, sort_key, key=lambda bounds: bounds[1])
    return parsed | {"range": range_index}


class _Page(NamedTuple):
    host: str
    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "_Page":
        line_lengths = list(map(len, row.text.split("\n")[: len(row.hashes)]))
        return cls(
            row.host, np.array(row.hashes, np.int64), np.array(line_lengths, np.int32)
        )

    def keeps_enough(self, is_shared: np.ndarray) -> bool:
        return self.sizes[~is_shared].sum() >= _MIN_UNIQUE_SHARE * self.sizes.sum()

    def differs_from(self, other: "_Page") -> bool:
        return all(
            left.keeps_enough(np.isin(left.hashes, right.hashes))
            for left, right in ((self, other), (other, self))
        )


class _Side(NamedTuple):
    """A page's neighbour context in one direction.

    `nearest` holds up to two closest pages, skipping exact duplicates. `beyond` holds the first page
    outside the current run of similar pages.
    """

    page: _Page | None = None
    nearest: tuple[_Page, ...] = ()
    beyond: tuple[_Page, ...] = ()

    def step(self, page: _Page) -> "_Side":
        """Return the context for the next page in the scan."""
        if not len(page.hashes):
            return self
        if not (self.page and page.host and page.host == self.page.host):
            return _Side(page)
        if np.array_equal(page.hashes, self.page.hashes):
            return self._replace(page=page)
        beyond = (self.page,) if page.differs_from(self.page) else self.beyond
        return _Side(page, (self.page, *self.nearest[:1]), beyond)


def _summarize_range_boundaries(
    rows: Iterable[Row],
) -> Iterator[list[tuple[_Page, _Side] | None]]:
    """Yield a partition's first page and its last page's partition-local context, for each scan direction."""
    pages = [_Page.of(row) for row in rows if row.hashes]
    yield [
        (scan[0], reduce(_Side.step, scan, _Side())) if scan else None
        for scan in (pages, pages[::-1])
    ]


def _propagate_range_context(
    boundaries: Iterable[tuple[_Page, _Side] | None],
) -> list[_Side]:
    """Return the context preceding each partition. A run of similar pages may span any number of partitions."""
    contexts, context = [], _Side()
    for boundary in boundaries:
        contexts.append(context)
        if boundary:
            start = context.step(boundary[0])
            context = boundary[1]
            if start.page.host == context.page.host:
                context = _Side(
                    context.page,
                    (context.nearest + start.nearest)[:2],
                    context.beyond or start.beyond,
                )
    return contexts


def _extract_range(rows: Iterable[Row], before: _Side, after: _Side) -> Iterator[tuple]:
    for _, group in groupby(rows, lambda row: row.host):
        host_rows = list(group)
        pages = list(map(_Page.of, host_rows))
        _, *contexts_before = accumulate(pages, _Side.step, initial=before)
        _, *contexts_after = accumulate(pages[::-1], _Side.step, initial=after)
        yield from map(
            _extract_page, host_rows, pages, contexts_before, contexts_after[::-1]
        )


def _find_template_lines(
    page: _Page, before: _Side, after: _Side, has_article: bool
) -> np.ndarray:
    """Return a mask of the page's template lines, found by aligning it with neighbouring pages."""
    inconclusive_masks = {}
    fallback_neighbours = (
        before.nearest[1:] + after.nearest[1:] + before.beyond + after.beyond
    )
    for neighbours in (before.nearest[:1] + after.nearest[:1], fallback_neighbours):
        masks = {
            other.hashes.tobytes(): lcs_mask(page.hashes, other.hashes)
            for other in neighbours
        }
        if conclusive_masks := list(filter(page.keeps_enough, masks.values())):
            return np.any(conclusive_masks, axis=0)
        inconclusive_masks |= masks
    if len(inconclusive_masks) > 1 and not has_article:
        shared_by_all = np.all(list(inconclusive_masks.values()), axis=0)
        if page.sizes[~shared_by_all].any():
            return shared_by_all
    return np.zeros(len(page.hashes), bool)


def _extract_page(row: Row, page: _Page, before: _Side, after: _Side) -> tuple:
    lines = row.text.split("\n")[: len(page.hashes)]
    zones = np.array(row.zones)
    containers = row.containers
    in_article = zones == Zone.ARTICLE
    is_shared = _find_template_lines(page, before, after, in_article.any())
    content_containers = set(compress(containers, in_article & ~is_shared)) - {
        0
    } or set(containers)
    is_shared &= ~(in_article & np.isin(containers, [0, *content_containers]))
    text = "\n".join(compress(lines, ~is_shared & (zones != Zone.FURNITURE)))
    return row.page_id, row.url, text, len(lines), int(is_shared.sum())


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the items of `left` that are in a longest common subsequence (LCS) with `right`.

    Uses Hirschberg's algorithm, which needs only linear memory.
    """
    mask = np.zeros(len(left), bool)
    pending = [(np.arange(len(left)), right)]
    while pending:
        left_indices, right_items = pending.pop()
        common = set(left[left_indices].tolist()).intersection(right_items.tolist())
        if not common:
            continue
        left_indices = left_indices[
            [item in common for item in left[left_indices].tolist()]
        ]
        right_items = right_items[[item in common for item in right_items.tolist()]]
        length = min(len(left_indices), len(right_items))
        if (left[left_indices[:length]] == right_items[:length]).all():
            mask[left_indices[:length]] = True
            continue
        head, tail = np.array_split(left_indices, 2)
        split = np.argmax(
            _lcs_prefix_lengths(left[head], right_items)
            + _lcs_prefix_lengths(left[tail][::-1], right_items[::-1])[::-1]
        )
        pending += [(head, right_items[:split]), (tail, right_items[split:])]
    return mask


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.where(right == item, lengths[:-1] + 1, lengths[1:])
        )
    return lengths
