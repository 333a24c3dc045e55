"""Extract all records from a sorted, paginated API.

The functions that run on executors are closures that use only the standard library and Arrow,
so executors do not need this package installed.
"""

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import literal
from dishledger.functions.times import SECOND
from dishledger.storage.scratch import materialize

# Takes query parameters and returns the page's records as JSON strings. Must raise if the request fails.
FetchPage = Callable[[Mapping[str, str | int]], Sequence[str]]

_RECORDS_PER_POLL = 10**9


class IncompleteListing(RuntimeError):
    """Raised when there are gaps between the pages returned by the service."""


@dataclass(frozen=True)
class Listing:
    """Filter, sort order and page size for a paginated query."""

    sort_field: str = "_id"
    sort_direction: Literal["asc", "desc"] = "asc"
    page_size: int = 50
    since: datetime | None = None

    def parameters(self) -> dict[str, str | int]:
        """Return the query parameters shared by all page requests."""
        base_params = {
            "sort_field": self.sort_field,
            "sort_direction": self.sort_direction,
            "limit": self.page_size,
        }
        return (
            {**base_params, "from": self.since.isoformat(" ", "seconds")}
            if self.since
            else base_params
        )


def http_pages(
    url: str, headers: Mapping[str, str] | None = None, timeout_seconds: float = 30
) -> FetchPage:
    """Build an HTTP GET page fetcher that raises on an error status, a timeout or a body that is not a JSON array."""

    def fetch_page(params: Mapping[str, str | int]) -> list[str]:
        request = urllib.request.Request(
            f"{url}?{urllib.parse.urlencode(params)}", headers=dict(headers or {})
        )
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            body = response.read().decode().strip()
        page = json.loads(body)
        if not isinstance(page, list):
            raise ValueError(f"{url} did not answer with a list of records")
        # Slice records from the raw body: re-serializing would pass amounts through floats and lose precision.
        records, remaining = [], body
        for _ in page:
            remaining = remaining.lstrip()[1:].lstrip()
            _, end = json.JSONDecoder().raw_decode(remaining)
            records.append(remaining[:end])
            remaining = remaining[end:]
        return records

    return fetch_page


def read_pages(
    spark: SparkSession,
    fetch_page: FetchPage,
    listing: Listing,
    connections: int = 8,
    pages_per_turn: int = 100,
) -> DataFrame:
    """Fetch all records of a listing as `payload`, with their `page_offset` and 1-based `page_position`.

    The total count is not known in advance. Chunks of `pages_per_turn` pages are assigned
    round-robin to one task per connection, and each task stops at its first empty page. The result
    is materialized to shared storage, so reusing the DataFrame does not call the service again.

    Raises:
        IncompleteListing: If records follow a partial page, meaning some were skipped.
    """
    base_params = listing.parameters()
    page_size = listing.page_size
    schema = pa.schema(
        [
            ("page_offset", pa.int64()),
            ("page_position", pa.int32()),
            ("payload", pa.string()),
        ]
    )

    def fetch_chunks(connection_index: int) -> Iterator[pa.RecordBatch]:
        chunk_size = pages_per_turn * page_size
        for start_offset in count(
            connection_index * chunk_size, connections * chunk_size
        ):
            rows = []
            for offset in range(start_offset, start_offset + chunk_size, page_size):
                page = fetch_page({**base_params, "offset": offset})
                if not page:
                    break
                rows += [
                    (offset, position, record)
                    for position, record in enumerate(page, 1)
                ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
            if not page:
                return

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for connection_index in batch.column("id").to_pylist():
                yield from fetch_chunks(connection_index)

    tasks_df = spark.range(connections, numPartitions=connections)
    pages_df = materialize(
        tasks_df.mapInArrow(
            read_partition, "page_offset bigint, page_position int, payload string"
        )
    )
    actual_count, expected_count = pages_df.selectExpr(
        "count(*)", "coalesce(max(page_offset + page_position), 0)"
    ).first()
    if actual_count != expected_count:
        raise IncompleteListing(
            f"got {actual_count} of {expected_count} records: the service does not fill pages of {page_size}"
        )
    return pages_df


def pages_to_feed(pages_df: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert one poll to the courier service feed schema. Ids increase by poll second, then by record position."""
    base_id = (fetched_at - datetime(1970, 1, 1)) // SECOND * _RECORDS_PER_POLL
    return pages_df.selectExpr(
        f"{base_id} + page_offset + page_position AS record_id",
        f"{literal(fetched_at)} AS fetched_ts",
        "payload",
    )
