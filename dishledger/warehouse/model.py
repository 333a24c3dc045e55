"""Model layer jobs that merge newly staged rows into the dimensions and the sales fact table.

Each job upserts the staged rows past its cursor, along with rows held from the previous run.
The target table stores valid rows, quarantines rows that violate a constraint, and holds rows
with a missing parent for retry. The cursor is saved last.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishledger.operators.constraints import build_validity_condition
from dishledger.operators.history import history_changes, refitted_history
from dishledger.operators.incremental import Increment, Watermark, compute_increment
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import get_rows_to_insert
from dishledger.session import run_concurrently
from dishledger.sources.courier_service import courier_records, delivery_records
from dishledger.sources.documents import menu_entries
from dishledger.sources.feeds import Feeds
from dishledger.sources.payments import LINE_KEY, LINE_VERSION, parse_payment_lines
from dishledger.storage.scratch import materialize, scratch_scope
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import LOAD_NO, LoadResult, Table
from dishledger.warehouse import rows, staging, tables
from dishledger.warehouse.layers import Layer, Warehouse


@dataclass(frozen=True)
class StagedInput:
    """A staging table read incrementally from the timestamp watermark stored as `mark_name` in the job's cursor.

    Set `added_after` for an input added to an existing job. Its table may not exist yet, and
    `added_after` is the default watermark for cursors saved before the input was added.
    """

    table: TableSpec
    mark_name: str
    added_after: datetime | None = None


@dataclass(frozen=True)
class ModelJob:
    """A job that loads one model table. `batch` transforms the new rows of each input into the rows to upsert.

    If `batch` requires rows in event-time order, streaming runs use `batch_by_arrival` instead.
    """

    workflow_key: str
    table: TableSpec
    inputs: tuple[StagedInput, ...]
    batch: Callable[..., DataFrame]
    batch_by_arrival: Callable[..., DataFrame] | None = None

    def pending(
        self, warehouse: Warehouse, *, by_arrival: bool = False
    ) -> dict[str, Increment]:
        """Return the unprocessed staged rows of each input, keyed by watermark name.

        Late rows with a change timestamp behind the watermark are skipped permanently. With
        `by_arrival`, the watermark is the staging load number instead, so late rows are included.
        """
        watermarks = warehouse.cursors(Layer.MODEL).marks(self.workflow_key)
        increments = {}
        for source in self.inputs:
            staging_table = warehouse.table(source.table)
            if source.added_after and not staging_table.exists():
                continue
            if by_arrival:
                watermark_name = f"last_{source.table.short_name}_load_no"
                watermark = (watermarks or {}).get(watermark_name)
                increments[watermark_name] = compute_increment(
                    staging_table.loaded_after(watermark or 0), LOAD_NO, watermark
                )
            else:
                watermark = (
                    None
                    if watermarks is None
                    else watermarks.get(source.mark_name, source.added_after)
                )
                changed_df = (
                    staging_table.changed_after(watermark)
                    if watermark
                    else staging_table.read()
                )
                increments[source.mark_name] = compute_increment(
                    changed_df, source.table.changed_at, watermark
                )
        return increments

    def advance(
        self, warehouse: Warehouse, increments: Mapping[str, Increment]
    ) -> None:
        """Save the watermarks of all inputs in a single cursor for the job."""
        warehouse.cursors(Layer.MODEL).save(
            self.workflow_key, _get_next_watermarks(increments)
        )

    def load(
        self,
        warehouse: Warehouse,
        increments: Mapping[str, Increment],
        *,
        by_arrival: bool = False,
    ) -> LoadResult:
        """Upsert pending rows and advance the cursor. Skip the write if there are no pending or held rows."""
        table = warehouse.table(self.table).create()
        if not _get_next_watermarks(increments) and not table.held_count():
            return LoadResult()
        commit_metadata = {
            "move": warehouse.cursors(Layer.MODEL).prepare(
                self.workflow_key, _get_next_watermarks(increments)
            )
        }
        if "order_sk" in self.table.parents:
            commit_metadata["orders_load_no"] = warehouse.table(
                tables.DIM_ORDERS
            ).last_load_no()
        with scratch_scope():
            build_batch = (
                self.batch_by_arrival
                if by_arrival and self.batch_by_arrival
                else self.batch
            )
            batch_df = build_batch(
                warehouse, *(increment.rows for increment in increments.values())
            )
            if table.last_load_no() and (
                by_arrival or self.table in tables.REASSIGNMENT_TABLES
            ):
                batch_df = materialize(batch_df)
                _record_batch_effects(warehouse, table, batch_df, by_arrival)
            only_newer = by_arrival and bool(self.table.version)
            result = table.upsert(
                batch_df,
                only_newer=only_newer,
                is_materialized=by_arrival,
                receipt=commit_metadata,
            )
        self.advance(warehouse, increments)
        return result

    def run(self, warehouse: Warehouse, *, by_arrival: bool = False) -> LoadResult:
        """Load all pending rows.

        If the previous run committed its rows but not its cursor, the cursor is advanced first.
        Reloading those rows is not idempotent: it would duplicate sales under newer product versions.
        """
        if commit_metadata := warehouse.table(self.table).create().last_receipt():
            warehouse.cursors(Layer.MODEL).complete(commit_metadata["move"])
        return self.load(
            warehouse,
            self.pending(warehouse, by_arrival=by_arrival),
            by_arrival=by_arrival,
        )


def _get_next_watermarks(increments: Mapping[str, Increment]) -> dict[str, Watermark]:
    return {
        name: increment.next_mark
        for name, increment in increments.items()
        if increment.count
    }


def _record_batch_effects(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, by_arrival: bool
) -> None:
    """Record which existing rows a batch reassigns or makes stale. This runs before the upsert and is idempotent."""
    spec = table.spec
    if spec not in tables.STALE_KEY_TABLES:
        return
    existing_df = table.read_matching(batch_df, spec.key)
    if reassignment_spec := tables.REASSIGNMENT_TABLES.get(spec):
        reassigned_df = existing_df.join(
            batch_df, list(reassignment_spec.key), "left_anti"
        )
        warehouse.table(reassignment_spec).upsert(reassigned_df, check_key=False)
    if by_arrival:
        stale_key_table = warehouse.table(tables.STALE_KEY_TABLES[spec]).create()
        key_columns = list(spec.key)
        new_flags_df = batch_df.selectExpr(
            *key_columns,
            f"NOT {build_validity_condition(spec.row_rules + spec.parent_rules)} AS is_outdated",
        )
        previous_flags_df = stale_key_table.read_candidates(
            batch_df, key_columns
        ).withColumnRenamed("is_outdated", "was_outdated")
        comparison_df = new_flags_df.join(existing_df, key_columns, "left_semi").join(
            previous_flags_df, key_columns, "left"
        )
        stale_key_table.upsert(
            comparison_df.filter("is_outdated != coalesce(was_outdated, false)"),
            check_key=False,
        )


def _parse_staged_documents(
    warehouse: Warehouse, load: staging.DocumentLoad, staged_df: DataFrame, *fields: str
) -> DataFrame:
    return rows.parse_staged_documents(
        staged_df, load.feed, fields, load.stored_field_names(warehouse)
    )


def _build_user_batch(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    return rows.build_user_rows(
        _parse_staged_documents(warehouse, staging.USERS, staged_df, "name", "login")
    )


def _build_courier_batch(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    return rows.build_courier_rows(
        courier_records(staged_df.selectExpr("object_value AS payload"))
    )


def _build_restaurant_batch(
    warehouse: Warehouse,
    staged_df: DataFrame,
    merge_fn: Callable[..., DataFrame] = history_changes,
) -> DataFrame:
    table = warehouse.table(tables.DIM_RESTAURANTS)
    is_valid = build_validity_condition(tables.DIM_RESTAURANTS.rules)
    versions_df = _materialize_if_incremental(
        table,
        rows.build_restaurant_versions(
            _parse_staged_documents(warehouse, staging.RESTAURANTS, staged_df, "name")
        ),
    )
    history_df = table.read_candidates(versions_df, ["restaurant_id"])
    changes_df = merge_fn(
        history_df,
        versions_df.filter(is_valid),
        ["restaurant_id"],
        rows.RESTAURANT_TRACKED_COLUMNS,
    )
    return changes_df.unionByName(
        versions_df.filter(f"NOT {is_valid}"), allowMissingColumns=True
    )


def _rebuild_restaurant_history(
    warehouse: Warehouse, staged_df: DataFrame
) -> DataFrame:
    all_versions_df = warehouse.table(tables.STAGED_RESTAURANT_VERSIONS).read_matching(
        staged_df, ["object_id"]
    )
    return _build_restaurant_batch(warehouse, all_versions_df, refitted_history)


def _parse_menu_entries(
    warehouse: Warehouse, staged_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse staged menus once and return their valid and invalid entries."""
    documents_df = materialize(
        _parse_staged_documents(
            warehouse, staging.RESTAURANTS, staged_df, "name", "menu"
        )
    )
    restaurant_ids_df = documents_df.selectExpr("object_id AS restaurant_id")
    restaurants_df = warehouse.table(tables.DIM_RESTAURANTS).read_candidates(
        restaurant_ids_df, ["restaurant_id"]
    )
    entries_df = menu_entries(rows.select_named_restaurant_menus(documents_df))
    is_valid = build_validity_condition(tables.DIM_PRODUCTS.rules)
    valid_df = rows.build_menu_observations(documents_df, restaurants_df).filter(
        is_valid
    )
    return _materialize_if_incremental(
        warehouse.table(tables.DIM_PRODUCTS), valid_df
    ), entries_df.filter(f"NOT {is_valid}")


def _build_product_batch(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    valid_df, invalid_df = _parse_menu_entries(warehouse, staged_df)
    history_df = warehouse.table(tables.DIM_PRODUCTS).read_candidates(
        valid_df, ["product_id"]
    )
    changes_df = rows.merge_product_history(
        history_changes, history_df, rows.build_product_versions(valid_df)
    )
    return changes_df.unionByName(invalid_df, allowMissingColumns=True)


def _rebuild_product_history(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    # A late-arriving rename changes the restaurant version of all later menus. Earlier menus are unaffected.
    earliest_updates_df = staged_df.groupBy("object_id").agg(
        F.expr("min(update_ts) AS earliest_ts")
    )
    restaurant_versions_df = warehouse.table(
        tables.STAGED_RESTAURANT_VERSIONS
    ).read_candidates(staged_df, ["object_id"])
    affected_df = lookup(
        restaurant_versions_df, earliest_updates_df, ["object_id"], "inner"
    ).filter("update_ts >= earliest_ts")
    valid_df, invalid_df = _parse_menu_entries(warehouse, affected_df)
    observations_table = warehouse.table(tables.MENU_OBSERVATIONS)
    observations_table.upsert(valid_df, check_key=False)
    versions_df = materialize(
        rows.build_product_versions(
            observations_table.read_matching(valid_df, ["product_id"])
        )
    )
    history_df = warehouse.table(tables.DIM_PRODUCTS).read_candidates(
        valid_df, ["product_id"]
    )
    changes_df = rows.merge_product_history(refitted_history, history_df, versions_df)
    return changes_df.unionByName(invalid_df, allowMissingColumns=True)


def extract_timestamps(
    warehouse: Warehouse,
    staged_orders_df: DataFrame,
    staged_deliveries_df: DataFrame | None = None,
) -> DataFrame:
    """Return the timestamp `ts` of each staged order and delivery, with an `is_order` flag marking its source."""
    orders_df = _parse_staged_documents(
        warehouse, staging.ORDERS, staged_orders_df, "order_date"
    )
    timestamps_df = orders_df.selectExpr("order_date AS ts", "true AS is_order")
    if staged_deliveries_df is None:
        return timestamps_df
    return timestamps_df.unionByName(
        staged_deliveries_df.selectExpr("delivery_ts AS ts", "false AS is_order")
    )


def _build_timestamp_batch(warehouse: Warehouse, *staged_dfs: DataFrame) -> DataFrame:
    timestamps_df = rows.build_timestamp_rows(
        extract_timestamps(warehouse, *staged_dfs).select("ts").distinct()
    )
    valid_df = timestamps_df.filter(
        build_validity_condition(tables.DIM_TIMESTAMPS.rules)
    )
    existing_df = warehouse.table(tables.DIM_TIMESTAMPS).read_candidates(
        valid_df, ["timestamp_sk"]
    )
    return get_rows_to_insert(existing_df, timestamps_df, ["timestamp_sk"])


def _build_order_batch(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    table = warehouse.table(tables.DIM_ORDERS)
    fields = ("order_date", "final_status", "user_ref", "restaurant_ref")
    incoming_df = _materialize_if_incremental(
        table,
        rows.build_order_rows(
            _parse_staged_documents(warehouse, staging.ORDERS, staged_df, *fields)
        ),
    )
    orders_df = _union_held_rows(incoming_df, table, staged_df)
    parent_dfs = (
        _read_parent_rows(warehouse, table, orders_df, parent_spec)
        for parent_spec in (tables.DIM_USERS, tables.DIM_RESTAURANTS)
    )
    return rows.resolve_order_keys(orders_df, *parent_dfs)


def _build_delivery_batch(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    table = warehouse.table(tables.DIM_DELIVERIES)
    records_df = delivery_records(
        staged_df.selectExpr("object_value AS payload"), *rows.DELIVERY_VALUE_COLUMNS
    )
    incoming_df = _materialize_if_incremental(
        table, records_df.drop("payload", "is_readable")
    )
    deliveries_df = _union_held_rows(incoming_df, table, staged_df)
    couriers_df = _read_parent_rows(
        warehouse, table, deliveries_df, tables.DIM_COURIERS
    )
    order_keys_df = _read_candidate_order_keys(warehouse, table, incoming_df)
    return rows.resolve_delivery_keys(
        deliveries_df,
        order_keys_df.distinct() if table.held_count() else order_keys_df,
        couriers_df,
    )


def _build_sales_batch(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    table = warehouse.table(tables.FACT_SALES)
    incoming_df = _materialize_if_incremental(
        table, rows.build_sale_rows(parse_payment_lines(staged_df, flag_broken=True))
    )
    held_df = table.held().select(*LINE_KEY, *LINE_VERSION, *tables.SALE_MEASURES)
    lines_df = incoming_df.unionByName(held_df, allowMissingColumns=True)
    is_invalid = f"NOT {build_validity_condition(tables.FACT_SALES.rules)}"
    products_df = _read_parent_rows(warehouse, table, lines_df, tables.DIM_PRODUCTS)
    return rows.resolve_sale_keys(
        lines_df,
        _read_candidate_order_keys(warehouse, table, incoming_df),
        products_df,
        exempt=is_invalid,
    )


def _materialize_if_incremental(
    child_table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Materialize rows on incremental loads, which reuse them for key lookups. Initial loads read parents in full."""
    return materialize(incoming_df) if child_table.last_load_no() else incoming_df


def _read_parent_rows(
    warehouse: Warehouse,
    child_table: Table,
    batch_df: DataFrame,
    parent_spec: TableSpec,
) -> DataFrame:
    parent_table = warehouse.table(parent_spec)
    return (
        parent_table.read_candidates(batch_df, parent_spec.key[:1])
        if child_table.last_load_no()
        else parent_table.read()
    )


def _read_candidate_order_keys(
    warehouse: Warehouse, child_table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Return candidate order keys for incoming and held rows. Keys may be duplicated when there are held rows.

    Held rows can be arbitrarily old, but an order missing from the previous load can only appear in later loads.
    """
    order_keys_df = _read_parent_rows(
        warehouse, child_table, incoming_df, tables.DIM_ORDERS
    ).select("order_key")
    if not child_table.held_count():
        return order_keys_df
    new_orders_df = warehouse.table(tables.DIM_ORDERS).loaded_after(
        child_table.last_receipt()["orders_load_no"]
    )
    previously_matched_df = child_table.held().filter("order_sk IS NOT NULL")
    return order_keys_df.union(new_orders_df.select("order_key")).union(
        previously_matched_df.select("order_key")
    )


def _union_held_rows(
    incoming_df: DataFrame, table: Table, staged_df: DataFrame
) -> DataFrame:
    """Union incoming rows with the table's held rows, excluding those superseded by a newly staged record."""
    if not table.held_count():
        return incoming_df
    (key_column,) = table.spec.key
    held_df = table.held().join(
        staged_df.selectExpr(f"object_id AS {key_column}"), key_column, "left_anti"
    )
    return incoming_df.unionByName(held_df.select(*incoming_df.columns))


_USER_INPUT = StagedInput(tables.STAGED_USERS, "last_update_ts")
_RESTAURANT_INPUT = StagedInput(tables.STAGED_RESTAURANT_VERSIONS, "last_update_ts")
_ORDER_INPUT = StagedInput(tables.STAGED_ORDERS, "last_update_ts")
_EVENT_INPUT = StagedInput(tables.STAGED_EVENTS, "last_update_ts")
_COURIER_INPUT = StagedInput(tables.STAGED_COURIERS, "last_processed_ts")
_DELIVERY_INPUT = StagedInput(tables.STAGED_DELIVERIES, "last_delivery_ts")
_DELIVERY_TIME_INPUT = StagedInput(
    tables.STAGED_DELIVERIES, "last_delivery_ts", datetime(2023, 11, 30)
)

USERS_JOB = ModelJob("users", tables.DIM_USERS, (_USER_INPUT,), _build_user_batch)
COURIERS_JOB = ModelJob(
    "couriers", tables.DIM_COURIERS, (_COURIER_INPUT,), _build_courier_batch
)
RESTAURANTS_JOB = ModelJob(
    "restaurants",
    tables.DIM_RESTAURANTS,
    (_RESTAURANT_INPUT,),
    _build_restaurant_batch,
    _rebuild_restaurant_history,
)
PRODUCTS_JOB = ModelJob(
    "products",
    tables.DIM_PRODUCTS,
    (_RESTAURANT_INPUT,),
    _build_product_batch,
    _rebuild_product_history,
)
TIMESTAMPS_JOB = ModelJob(
    "timestamps",
    tables.DIM_TIMESTAMPS,
    (_ORDER_INPUT, _DELIVERY_TIME_INPUT),
    _build_timestamp_batch,
)
ORDERS_JOB = ModelJob("orders", tables.DIM_ORDERS, (_ORDER_INPUT,), _build_order_batch)
DELIVERIES_JOB = ModelJob(
    "deliveries", tables.DIM_DELIVERIES, (_DELIVERY_INPUT,), _build_delivery_batch
)
SALES_JOB = ModelJob(
    "fct_product_sales", tables.FACT_SALES, (_EVENT_INPUT,), _build_sales_batch
)

# Listed in dependency order: each job follows the jobs that load its parent tables.
ALL_JOBS = (
    USERS_JOB,
    COURIERS_JOB,
    RESTAURANTS_JOB,
    PRODUCTS_JOB,
    TIMESTAMPS_JOB,
    ORDERS_JOB,
    DELIVERIES_JOB,
    SALES_JOB,
)


def refresh_model(
    warehouse: Warehouse,
    jobs: Sequence[ModelJob] = ALL_JOBS,
    *,
    by_arrival: bool = False,
) -> dict[str, LoadResult]:
    """Run each model job as soon as its parent tables are loaded, and return the load results by table name."""
    steps = {
        job.table.name: partial(job.run, warehouse, by_arrival=by_arrival)
        for job in ALL_JOBS
        if job in jobs
    }
    with warehouse.refreshing(Layer.MODEL, after=Layer.STAGING):
        warehouse.cursors(Layer.MODEL).create()
        return run_concurrently(
            warehouse.spark,
            steps,
            after={job.table.name: job.table.parents.values() for job in jobs},
        )


def load_tables(
    warehouse: Warehouse, feeds: Feeds, wanted: Sequence[ModelJob] = ALL_JOBS
) -> None:
    """Run the requested model jobs along with their upstream model jobs and required staging loads."""
    jobs = list(wanted)
    for job in reversed(ALL_JOBS):
        if job not in jobs and any(
            job.table.name in child_job.table.parents.values() for child_job in jobs
        ):
            jobs.append(job)
    input_tables = {
        source.table
        for job in jobs
        for source in job.inputs
        if job in wanted or not source.added_after
    }
    staging.refresh_staging(
        warehouse,
        feeds,
        [load for load in staging.ALL_LOADS if input_tables.intersection(load.tables)],
    )
    refresh_model(warehouse, jobs)
