"""Incremental refresh of the warehouse's report layer.

A refresh computes and writes only the rows that may be affected by model loads since the last
refresh. Setting `recompute` forces a full refresh, which produces the same stored report.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from dishledger.functions.sql import literal
from dishledger.functions.times import in_months, month_start, next_month
from dishledger.operators.constraints import REASON_COLUMN, build_validity_condition
from dishledger.reports.changes import LEDGER_INPUTS, SETTLEMENT_INPUTS, ModelChanges
from dishledger.reports.ledger import Grain, monthly_ledger, get_payout_months
from dishledger.reports.settlement import daily_settlement
from dishledger.reports.tiers import TIERS, Tier
from dishledger.session import run_concurrently
from dishledger.storage.scratch import materialize, scratch_scope
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import WITHDRAWN, LoadResult, Table
from dishledger.warehouse.layers import Layer, Warehouse
from dishledger.warehouse.star import StoredStarSchema, VersionScope
from dishledger.warehouse.tables import DIM_ORDERS, LEDGER, SETTLEMENT


@dataclass(frozen=True)
class PayoutPolicy:
    """Configuration for the settlement and ledger reports.

    With `versions="current"`, sales under superseded product and restaurant versions are excluded from
    their day. With `"all"` they are retained, and a line resent after such a change counts once. In both
    cases, a stored report row keeps its values if its recomputed row is missing or fails validation.

    `"latest"` is for streaming ingestion. The reports always match a single batch load of all data
    received so far: sales are valued at current menu prices, and missing or invalid rows are withdrawn.
    """

    versions: VersionScope = "current"
    grain: Grain = "line"
    tiers: Sequence[Tier] = TIERS


DEFAULT_POLICY = PayoutPolicy()


def refresh_settlement(
    warehouse: Warehouse,
    policy: PayoutPolicy = DEFAULT_POLICY,
    *,
    recompute: bool = False,
) -> LoadResult:
    """Refresh the settlement report across all history."""
    report = warehouse.table(SETTLEMENT).create()
    with _changes_since_last_refresh(
        warehouse, SETTLEMENT, SETTLEMENT_INPUTS, [policy.versions]
    ) as (changes, matched_count):
        days, orders = (
            changes.changed_days(policy.versions)
            if matched_count and not recompute
            else (None, None)
        )
        updates = daily_settlement(
            StoredStarSchema(warehouse, orders, policy.versions), policy.versions
        )
        if policy.versions == "latest":
            existing = (
                report.read()
                if days is None
                else report.read_matching(days, SETTLEMENT.key)
            )
            updates = _with_withdrawals(existing, updates, report)
        return report.upsert(updates, check_key=False)


def refresh_ledger(
    warehouse: Warehouse,
    run_dates: Sequence[date],
    policy: PayoutPolicy = DEFAULT_POLICY,
    *,
    recompute: bool = False,
    before_write: Callable[[], object] = lambda: None,
) -> LoadResult:
    """Refresh the ledger for the month before each run date in a single upsert. Other months are unchanged."""
    report = warehouse.table(LEDGER).create()
    months = get_payout_months(run_dates)

    def build_updates(
        target_months: Sequence[date],
        changed_keys: DataFrame | None = None,
        orders: DataFrame | None = None,
    ) -> DataFrame:
        star = StoredStarSchema(warehouse, orders, policy.versions)
        updates = monthly_ledger(
            star, map(next_month, target_months), policy.grain, policy.tiers
        )
        existing = report.read().filter(
            in_months("make_date(settlement_year, settlement_month, 1)", target_months)
        )
        if changed_keys is not None:
            # Other couriers may share some of these orders, and their monthly totals would be incomplete.
            ledger_keys = changed_keys.selectExpr(
                "courier_id", "year(month_start)", "month(month_start)"
            ).toDF(*LEDGER.key)
            updates, existing = (
                df.join(ledger_keys, list(LEDGER.key), "left_semi")
                for df in (updates, existing)
            )
        return (
            _with_withdrawals(existing, updates, report)
            if policy.versions == "latest"
            else materialize(updates)
        )

    refresh_params = [(month, policy) for month in months]
    with _changes_since_last_refresh(
        warehouse, LEDGER, LEDGER_INPUTS, refresh_params
    ) as (changes, matched_count):
        incremental_months, full_months = (
            ([], months)
            if recompute
            else (months[:matched_count], months[matched_count:])
        )
        steps = (
            {
                "changed": lambda: build_updates(
                    incremental_months,
                    *changes.changed_courier_months(incremental_months),
                )
            }
            if incremental_months
            else {}
        )
        update_dfs = run_concurrently(
            warehouse.spark,
            steps
            | ({"new": partial(build_updates, full_months)} if full_months else {}),
        ).values()
        before_write()
        return (
            report.upsert(reduce(DataFrame.unionByName, update_dfs), check_key=False)
            if update_dfs
            else LoadResult()
        )


def refresh_reports(
    warehouse: Warehouse,
    run_dates: Sequence[date],
    policy: PayoutPolicy = DEFAULT_POLICY,
    *,
    recompute: bool = False,
) -> dict[str, LoadResult]:
    """Compute both reports concurrently. The ledger is written only after the settlement write succeeds."""
    settlement_future: Future[LoadResult] = Future()

    def run_settlement() -> LoadResult:
        try:
            settlement_future.set_result(
                refresh_settlement(warehouse, policy, recompute=recompute)
            )
        except BaseException as error:
            settlement_future.set_exception(error)
        return settlement_future.result()

    run_ledger = partial(
        refresh_ledger,
        warehouse,
        run_dates,
        policy,
        recompute=recompute,
        before_write=settlement_future.result,
    )
    with warehouse.refreshing(Layer.REPORTS, after=Layer.MODEL):
        for spec in {*SETTLEMENT_INPUTS, *LEDGER_INPUTS}:
            warehouse.table(spec).create()
        return run_concurrently(
            warehouse.spark, {SETTLEMENT.name: run_settlement, LEDGER.name: run_ledger}
        )


def backfill_run_dates(warehouse: Warehouse) -> list[date]:
    """Return a run date for every month that has orders. The valid year range bounds the number of rows collected."""
    months = (
        warehouse.read(DIM_ORDERS)
        .selectExpr(month_start("order_ts"))
        .distinct()
        .collect()
    )
    return sorted(next_month(month) for (month,) in months)


def _with_withdrawals(
    existing: DataFrame, updates: DataFrame, report: Table
) -> DataFrame:
    """Return `updates` plus a withdrawal marker for each existing row that has no valid replacement."""
    updates = materialize(updates)
    stale_rows = existing.join(
        updates.filter(build_validity_condition(report.spec.row_rules)),
        list(report.spec.key),
        "left_anti",
    )
    return updates.unionByName(
        stale_rows.selectExpr("*", f"{literal(WITHDRAWN)} AS {REASON_COLUMN}"),
        allowMissingColumns=True,
    )


@contextmanager
def _changes_since_last_refresh(
    warehouse: Warehouse,
    report_spec: TableSpec,
    input_specs: Iterable[TableSpec],
    refresh_params: list[object],
) -> Iterator[tuple[ModelChanges, int]]:
    """Yield the model changes since the report's last refresh, and how many of `refresh_params` that refresh covered.

    The count is 0 unless the previous parameters are a prefix of `refresh_params`. The cursor advances only on success.
    """

    def checksum(values: list[object]) -> int:
        return zlib.crc32(repr(values).encode())

    cursors = warehouse.cursors(Layer.REPORTS)
    previous_state = cursors.marks(report_spec.short_name) or {}
    watermarks = {
        spec.short_name: warehouse.table(spec).create().last_load_no()
        for spec in input_specs
    }
    previous_count = previous_state.get("term_count", 0)
    with scratch_scope():
        yield ModelChanges(warehouse, previous_state), (
            previous_count
            if checksum(refresh_params[:previous_count]) == previous_state.get("terms")
            else 0
        )
    cursors.save(
        report_spec.short_name,
        {
            **watermarks,
            "terms": checksum(refresh_params),
            "term_count": len(refresh_params),
        },
    )
