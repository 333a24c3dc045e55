"""Incremental extraction of feeds from live source systems, starting from each feed's saved cursor."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from typing import Any, Literal, Self

from pyspark.sql import DataFrame

from dishledger.sources.connector import Connector
from dishledger.sources.courier_service import get_resume_timestamp
from dishledger.sources.database import Database, read_past_id
from dishledger.sources.documents import FieldNames
from dishledger.sources.exports import read_schemaless_export
from dishledger.sources.feeds import SCHEMAS, Feeds, LazyFeeds
from dishledger.sources.paged import (
    FetchPage,
    Listing,
    pages_to_feed,
    http_pages,
    read_pages,
)
from dishledger.storage.scratch import materialize
from dishledger.warehouse import staging
from dishledger.warehouse.layers import Layer, Warehouse

# The source system type of each feed. Any feed can also be read from files.
_SYSTEM_KINDS = {
    **{load.feed: "database" for load in staging.BONUS_SYSTEM},
    **{load.feed: "document_store" for load in staging.ORDER_SYSTEM},
    **{load.feed: "paged_service" for load in staging.COURIER_SYSTEM},
}


@dataclass(frozen=True)
class Source:
    """Source configuration for a single feed.

    Attributes:
        kind: The source system type. Files are read as JSON Lines for document feeds, otherwise using `format`.
        location: A JDBC URL, a path, or a service URL. A page-fetching function can replace the service URL.
        fields: Mapping from feed field names to source field names. Services use only `sort_field`.
        table: The database table name.
        format: The Spark data source format for a document store or files.
        options: Reader options, such as credentials or the collection, or a service's request headers.
    """

    kind: Literal["database", "document_store", "files", "paged_service"]
    location: str | FetchPage | None = None
    fields: FieldNames = field(default_factory=dict)
    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    sort_field: str = "_id"
    page_size: int = 50

    def read(
        self, warehouse: Warehouse, load: staging.StagingLoad, polled_at: datetime
    ) -> DataFrame:
        """Read the source rows that the load has not staged yet."""
        spark = warehouse.spark
        watermark = load.saved_mark(warehouse)
        field_names = {name: self.fields.get(name, name) for name in SCHEMAS[load.feed]}
        if self.kind == "paged_service":
            fetch_page = (
                self.location
                if callable(self.location)
                else http_pages(self.location, self.options)
            )
            resume_ts = (
                None if load is staging.COURIERS else get_resume_timestamp(watermark)
            )
            return pages_to_feed(
                read_pages(
                    spark,
                    fetch_page,
                    Listing(self.sort_field, "asc", self.page_size, resume_ts),
                ),
                polled_at,
            )
        if self.kind == "document_store":
            connector = Connector(
                self.format,
                {**self.options, **({"path": self.location} if self.location else {})},
            )
            return materialize(
                connector.read_changed(
                    spark, field_names["object_id"], field_names["update_ts"], watermark
                )
            )
        if isinstance(load, staging.DocumentLoad):
            bad_records_path = (
                f"{warehouse.folder}/{Layer.STAGING}/unreadable_lines/{load.feed}"
            )
            return read_schemaless_export(
                spark,
                self.location,
                field_names["object_id"],
                field_names["update_ts"],
                watermark,
                bad_records_path,
            )
        if self.kind == "files":
            return (
                spark.read.load(self.location, self.format, **self.options)
                .select(*field_names.values())
                .toDF(*field_names)
            )
        column_types = {
            field_names[name]: data_type
            for name, data_type in SCHEMAS[load.feed].items()
        }
        source_df = read_past_id(
            spark,
            Database(self.location, self.options),
            self.table,
            column_types,
            field_names["id"],
            watermark,
        )
        return materialize(source_df.toDF(*field_names))


@dataclass(frozen=True)
class LiveSources:
    """Sources for some or all feeds, keyed by feed name. Documents are staged in full with their source field names."""

    sources: Mapping[str, Source]

    def __post_init__(self) -> None:
        for feed, source in self.sources.items():
            if feed not in SCHEMAS or source.kind not in ("files", _SYSTEM_KINDS[feed]):
                raise ValueError(
                    f"there is no feed {feed} that can come from a source of kind {source.kind}"
                )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Mapping[str, Any]]) -> Self:
        """Build sources from a mapping of feed names to `Source` attributes, such as a parsed JSON config."""
        return cls(
            {feed: Source(**attributes) for feed, attributes in settings.items()}
        )

    def loads(self) -> list[staging.StagingLoad]:
        """Return the staging loads for the configured feeds."""
        return [
            (
                replace(load, field_names=self.sources[load.feed].fields)
                if load in staging.ORDER_SYSTEM
                else load
            )
            for load in staging.ALL_LOADS
            if load.feed in self.sources
        ]

    def feeds(self, warehouse: Warehouse, now: datetime | None = None) -> Feeds:
        """Return the feeds for the warehouse's next run, using `now` as the courier service poll timestamp.

        Each source is read lazily when its load starts, so an unavailable source fails only that load.
        """
        loads_by_feed = {load.feed: load for load in self.loads()}
        polled_at = now or datetime.now(UTC).replace(tzinfo=None)
        return LazyFeeds(
            lambda feed: self.sources[feed].read(
                warehouse, loads_by_feed[feed], polled_at
            )
        )
