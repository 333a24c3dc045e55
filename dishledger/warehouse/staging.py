"""Staging layer: incrementally load each feed into a keyed table.

Each load reads its watermark, upserts the rows after it, and commits the cursor last. If it fails
in between, the next run upserts the same rows under the same keys, so retries are idempotent.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.functions.canonical import with_row_json
from dishledger.functions.sql import as_columns, literal
from dishledger.operators.conform import conform_columns
from dishledger.operators.constraints import IS_FLAGGED, REASON_COLUMN, flag_violations
from dishledger.operators.incremental import Watermark, compute_increment
from dishledger.operators.merge import latest_per_key, filter_newer_rows
from dishledger.operators.snapshots import detect_snapshot_changes
from dishledger.session import run_concurrently
from dishledger.sources.courier_service import (
    COURIER_RECORD_RULES,
    DELIVERY_RECORD_RULES,
    INITIAL_DELIVERY_WATERMARK,
    courier_records,
    delivery_records,
    get_resume_timestamp,
)
from dishledger.sources.documents import INITIAL_DOCUMENT_WATERMARK, FieldNames
from dishledger.sources.feeds import SCHEMAS, Feeds
from dishledger.sources.payments import INITIAL_ID_WATERMARK
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import LoadResult
from dishledger.warehouse import tables
from dishledger.warehouse.layers import Layer, Warehouse

logger = logging.getLogger(__name__)

# Name of the watermark that tracks the last processed courier service record.
LAST_RECORD_ID = "last_record_id"


@dataclass(frozen=True)
class StagingResult:
    """Result of one staging run: rows read (including duplicates), keys upserted, and final watermarks."""

    rows_read: int
    keys: int
    mark: Watermark | None
    further_marks: Mapping[str, Watermark] = field(default_factory=dict, compare=False)


@dataclass(frozen=True)
class StagingLoad(ABC):
    """Loads one feed into a staging table, resuming from watermark `mark_name` of the cursor `workflow_key`."""

    feed: str
    table: TableSpec
    workflow_key: str
    mark_name: ClassVar[str]
    first_mark: ClassVar[Watermark | None]

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        """All tables that the load writes."""
        return (self.table,)

    def saved_mark(self, warehouse: Warehouse) -> Watermark | None:
        """Return the watermark the next run resumes from. Readers can use it to fetch only newer source rows."""
        return warehouse.cursors(Layer.STAGING).mark(
            self.workflow_key, self.mark_name, self.first_mark
        )

    def run(
        self, warehouse: Warehouse, feeds: Feeds, *, by_arrival: bool = False
    ) -> StagingResult:
        """Stage the feed's new rows. The cursor is unchanged if no rows are read.

        With `by_arrival`, the feed contains only newly arrived rows, possibly out of order, as in a
        stream. Rows behind the watermark are then still processed, but never overwrite newer ones.
        """
        for spec in self.tables:
            warehouse.table(spec).create()
        saved_watermark = self.saved_mark(warehouse)
        source_df = conform_columns(feeds[self.feed], self._feed_columns())
        result = self._store(
            warehouse,
            source_df,
            self.first_mark if by_arrival else saved_watermark,
            by_arrival,
        )
        if result.rows_read and (
            saved_watermark is None or result.mark > saved_watermark
        ):
            watermarks = {self.mark_name: result.mark, **result.further_marks}
            warehouse.cursors(Layer.STAGING).save(self.workflow_key, watermarks)
        logger.info(
            "%s: %d rows read, up to %s", self.feed, result.rows_read, result.mark
        )
        return result

    def _feed_columns(self) -> Mapping[str, str]:
        return SCHEMAS[self.feed]

    @abstractmethod
    def _store(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        watermark: Watermark | None,
        by_arrival: bool,
    ) -> StagingResult:
        """Upsert the source rows after the watermark."""


class RowLoad(StagingLoad):
    """Loads a relational table incrementally by increasing id. Updates to already loaded rows are not captured."""

    mark_name = "last_loaded_id"
    first_mark = INITIAL_ID_WATERMARK

    def _store(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        watermark: Watermark | None,
        by_arrival: bool,
    ) -> StagingResult:
        increment = compute_increment(source_df, "id", watermark)
        if increment.count:
            table = warehouse.table(self.table)
            cursors = warehouse.cursors(Layer.STAGING)
            cursor_update = (
                None
                if by_arrival
                else cursors.prepare(
                    self.workflow_key, {self.mark_name: increment.next_mark}
                )
            )
            commit_metadata = cursor_update and {
                "move": cursor_update,
                "rows": increment.count,
            }
            # Matching metadata means an earlier run wrote all these rows but stopped before this cursor update.
            if not commit_metadata or commit_metadata != table.last_receipt():
                table.upsert(increment.rows, receipt=commit_metadata)
        return StagingResult(increment.count, increment.count, increment.next_mark)


@dataclass(frozen=True)
class DocumentLoad(StagingLoad):
    """Stages the latest version of each changed document as canonical JSON, and every version in `version_table`.

    If `field_names` is set, even if empty, the feed already contains whole documents in `object_value`, along
    with their id and timestamp. The mapping is stored with them so that the model can resolve its fields.
    """

    version_table: TableSpec | None = None
    field_names: FieldNames | None = field(default=None, compare=False)
    mark_name = "last_loaded_ts"
    first_mark = INITIAL_DOCUMENT_WATERMARK

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        return (self.table, self.version_table) if self.version_table else (self.table,)

    def stored_field_names(self, warehouse: Warehouse) -> FieldNames:
        """Return the field name mapping of the most recently staged documents."""
        return warehouse.table(self.table).last_receipt() or {}

    def _feed_columns(self) -> Mapping[str, str]:
        return SCHEMAS[self.feed] if self.field_names is None else self.table.columns

    def _store(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        watermark: Watermark | None,
        by_arrival: bool,
    ) -> StagingResult:
        increment = compute_increment(source_df, "update_ts", watermark)
        if not increment.count:
            return StagingResult(0, 0, watermark)

        def upsert_documents(spec: TableSpec) -> LoadResult:
            latest_df = latest_per_key(increment.rows, spec.key, spec.version)
            documents_df = (
                with_row_json(latest_df, "object_value")
                if self.field_names is None
                else latest_df
            )
            field_names = dict(self.field_names or {})
            return warehouse.table(spec).upsert(
                documents_df,
                check_key=False,
                only_newer=by_arrival,
                receipt=field_names,
            )

        results = run_concurrently(
            warehouse.spark,
            {spec.name: partial(upsert_documents, spec) for spec in self.tables},
        )
        return StagingResult(
            increment.count, results[self.table.name].accepted, increment.next_mark
        )


class DeliveryLoad(StagingLoad):
    """Stages the latest record of each delivery dated after the watermark, at second precision.

    The timestamp is inside the JSON, so its filter cannot be pushed down to the scan. The cursor therefore
    also tracks the last record id: processed records are behind the timestamp watermark and are not parsed again.
    """

    mark_name = "last_delivery_ts"
    first_mark = INITIAL_DELIVERY_WATERMARK

    def _store(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        watermark: Watermark | None,
        by_arrival: bool,
    ) -> StagingResult:
        last_record_id = (
            None
            if by_arrival
            else warehouse.cursors(Layer.STAGING).mark(
                self.workflow_key, LAST_RECORD_ID
            )
        )
        increment = compute_increment(source_df, "record_id", last_record_id)
        if not increment.count:
            return StagingResult(0, 0, watermark)
        records_df = flag_violations(
            delivery_records(increment.rows, with_content=True), DELIVERY_RECORD_RULES
        )
        pending_df = records_df.filter(
            f"delivery_ts IS NULL OR delivery_ts >= {literal(get_resume_timestamp(watermark))}"
        )
        # Deduplicate and compute metrics over all pending records in a single pass. Each invalid record
        # gets its own group so that it is rejected individually.
        record_struct = f"struct(coalesce(content, payload) AS object_value, delivery_ts, record_id, {REASON_COLUMN})"
        aggregations = {
            "winner": f"max_by({record_struct}, record_id)",
            "records": "count(*)",
            "newest": "max(delivery_ts)",
        }
        deliveries_df = (
            pending_df.groupBy(
                "delivery_id", F.expr(f"IF({IS_FLAGGED}, record_id, NULL) AS apart")
            )
            .agg(*as_columns(aggregations))
            .selectExpr("delivery_id AS object_id", "winner.*", "records", "newest")
        )
        metrics = {
            "records": f"sum(IF({IS_FLAGGED}, 0, records))",
            "newest": f"max(IF({IS_FLAGGED}, NULL, newest))",
        }
        result = warehouse.table(self.table).upsert(
            deliveries_df, check_key=False, only_newer=by_arrival, metrics=metrics
        )
        rows_read = result.metrics["records"] or 0
        next_watermark = result.metrics["newest"] or watermark
        return StagingResult(
            rows_read,
            result.accepted,
            next_watermark,
            {LAST_RECORD_ID: increment.next_mark},
        )


class CourierLoad(StagingLoad):
    """Applies each full courier snapshot once. Only couriers whose content changed are upserted and timestamped."""

    mark_name = LAST_RECORD_ID
    first_mark = None

    def _store(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        watermark: Watermark | None,
        by_arrival: bool,
    ) -> StagingResult:
        increment = compute_increment(source_df, "record_id", watermark)
        if not increment.count:
            return StagingResult(0, 0, watermark)
        records_df = flag_violations(
            courier_records(increment.rows, with_content=True), COURIER_RECORD_RULES
        )
        incoming_df = records_df.selectExpr(
            "courier_id AS object_id",
            "coalesce(content, payload) AS object_value",
            "fetched_ts AS processed_ts",
            "record_id",
            REASON_COLUMN,
        )
        table = warehouse.table(self.table)
        valid_df = incoming_df.filter(f"NOT {IS_FLAGGED}").drop(REASON_COLUMN)
        if by_arrival:
            last_seen_table = warehouse.table(tables.COURIER_LAST_SEEN).create()
            valid_df = materialize(
                filter_newer_rows(
                    last_seen_table.read(), valid_df, ["object_id"], ["record_id"]
                )
            )
        # A snapshot contains every courier, so the table scan cannot be pruned.
        changes_df = detect_snapshot_changes(
            table.read(), valid_df, ["object_id"], "record_id", tracked=["object_value"]
        )
        latest_df = changes_df.filter("following IS NULL").drop("previous", "following")
        result = table.upsert(
            latest_df.unionByName(
                incoming_df.filter(IS_FLAGGED), allowMissingColumns=True
            ),
            check_key=False,
        )
        if by_arrival:
            last_seen_table.upsert(
                valid_df.groupBy("object_id").agg(
                    F.expr("max(record_id) AS record_id")
                ),
                check_key=False,
            )
        return StagingResult(increment.count, result.accepted, increment.next_mark)


EVENTS = RowLoad("bonus_outbox", tables.STAGED_EVENTS, "bonus_system_events")
RANKS = RowLoad("bonus_ranks", tables.STAGED_RANKS, "bonus_system_ranks")
ACCOUNTS = RowLoad("bonus_users", tables.STAGED_ACCOUNTS, "bonus_system_users")
USERS = DocumentLoad("user_docs", tables.STAGED_USERS, "order_system_users")
RESTAURANTS = DocumentLoad(
    "restaurant_docs",
    tables.STAGED_RESTAURANTS,
    "order_system_restaurants",
    tables.STAGED_RESTAURANT_VERSIONS,
)
ORDERS = DocumentLoad("order_docs", tables.STAGED_ORDERS, "order_system_orders")
COURIERS = CourierLoad(
    "courier_feed", tables.STAGED_COURIERS, "courier_system_couriers"
)
DELIVERIES = DeliveryLoad(
    "delivery_feed", tables.STAGED_DELIVERIES, "courier_system_deliveries"
)

BONUS_SYSTEM = (EVENTS, RANKS, ACCOUNTS)
ORDER_SYSTEM = (USERS, RESTAURANTS, ORDERS)
COURIER_SYSTEM = (COURIERS, DELIVERIES)
SYSTEMS = {"bonus": BONUS_SYSTEM, "order": ORDER_SYSTEM, "courier": COURIER_SYSTEM}
ALL_LOADS = (*BONUS_SYSTEM, *ORDER_SYSTEM, *COURIER_SYSTEM)


def refresh_staging(
    warehouse: Warehouse,
    feeds: Feeds,
    loads: Sequence[StagingLoad] = ALL_LOADS,
    *,
    by_arrival: bool = False,
) -> dict[str, StagingResult]:
    """Run staging loads concurrently and return their results, keyed by feed.

    A failed load leaves its own table and cursor unchanged and does not stop the others.
    The error is raised afterwards, and the model refresh is blocked until that system's refresh succeeds.
    """
    systems = [
        name
        for name, system_loads in SYSTEMS.items()
        if any(load in system_loads for load in loads)
    ]
    with warehouse.refreshing(Layer.STAGING, systems):
        warehouse.cursors(Layer.STAGING).create()
        tasks = {
            load.feed: partial(load.run, warehouse, feeds, by_arrival=by_arrival)
            for load in loads
        }
        return run_concurrently(warehouse.spark, tasks)


def stage_bonus_system(warehouse: Warehouse, feeds: Feeds) -> dict[str, StagingResult]:
    """Stage the bonus system's outbox, ranks and accounts."""
    return refresh_staging(warehouse, feeds, BONUS_SYSTEM)


def stage_order_system(warehouse: Warehouse, feeds: Feeds) -> dict[str, StagingResult]:
    """Stage the order system's users, restaurants and orders."""
    return refresh_staging(warehouse, feeds, ORDER_SYSTEM)


def stage_courier_system(
    warehouse: Warehouse, feeds: Feeds
) -> dict[str, StagingResult]:
    """Stage the courier service's couriers and deliveries."""
    return refresh_staging(warehouse, feeds, COURIER_SYSTEM)
