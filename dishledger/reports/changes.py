"""Change detection for incremental report refreshes: find the report rows affected by new model loads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from dishledger.functions.times import day_of, in_months, month_start
from dishledger.operators.history import IS_OPEN
from dishledger.operators.lookup import lookup
from dishledger.operators.pruning import build_day_pruning_predicate
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.star import VersionScope
from dishledger.warehouse.tables import (
    DELIVERY_REASSIGNMENTS,
    DIM_COURIERS,
    DIM_DELIVERIES,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_RESTAURANTS,
    DIM_USERS,
    FACT_SALES,
    ORDER_COLUMNS,
    ORDER_REASSIGNMENTS,
    STALE_KEY_TABLES,
    SETTLEMENT,
)

_ORDER_INPUTS = (
    DIM_ORDERS,
    ORDER_REASSIGNMENTS,
    FACT_SALES,
    STALE_KEY_TABLES[DIM_ORDERS],
    STALE_KEY_TABLES[DIM_USERS],
)
_DELIVERY_INPUTS = (
    DIM_DELIVERIES,
    DELIVERY_REASSIGNMENTS,
    DIM_COURIERS,
    STALE_KEY_TABLES[DIM_DELIVERIES],
    STALE_KEY_TABLES[DIM_COURIERS],
)
SETTLEMENT_INPUTS = (*_ORDER_INPUTS, DIM_PRODUCTS, DIM_RESTAURANTS)
LEDGER_INPUTS = (*_ORDER_INPUTS, *_DELIVERY_INPUTS)
COURIER_MONTH = ("courier_id", "month_start")
# Order columns the reports need. The three hash columns do not compress and would double the size of every copy.
_ORDER_FIELDS = (*ORDER_COLUMNS, "timestamp_sk")

# Per version scope, the filter for newly loaded product versions that change the value of earlier sales.
_REPRICE_CONDITIONS: Mapping[VersionScope, str] = {
    "current": f"NOT {IS_OPEN}",
    "all": "false",
    "latest": IS_OPEN,
}


@dataclass(frozen=True)
class ModelChanges:
    """Model changes after the watermarks in `since`, which maps each table's short name to a load number."""

    warehouse: Warehouse
    since: Mapping[str, int]

    def changed_days(self, versions: VersionScope) -> tuple[DataFrame, DataFrame]:
        """Return the restaurant-days whose settlement may have changed, and all their orders.

        A day is affected when it gains or loses an order, when one of its orders or lines is written,
        or when the product version of one of its lines or the name of its restaurant is superseded.
        """
        repriced_lines = self._matching(
            FACT_SALES, DIM_PRODUCTS, "product_id", _REPRICE_CONDITIONS[versions]
        )
        rename_condition = IS_OPEN if versions == "latest" else f"NOT {IS_OPEN}"
        renamed_restaurant_orders = self._matching(
            DIM_ORDERS, DIM_RESTAURANTS, "restaurant_id", rename_condition
        )
        days = _union_distinct(
            SETTLEMENT.key,
            *map(
                _with_report_dates,
                [*self._touched_orders(repriced_lines), renamed_restaurant_orders],
            ),
        )
        candidate_orders = self.warehouse.table(DIM_ORDERS).read_where(
            build_day_pruning_predicate(days, "settlement_date", "timestamp_sk")
        )
        return days, materialize(
            lookup(
                _with_report_dates(candidate_orders.select(*_ORDER_FIELDS)),
                days,
                SETTLEMENT.key,
                "left_semi",
            )
        )

    def changed_courier_months(
        self, months: Sequence[date]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the courier-months within `months` whose pay may have changed, and all their orders.

        Pay is affected when a courier gains or loses a delivery, when one of their orders or its
        lines is written, or when the courier is renamed.
        """
        orders, deliveries = map(self.warehouse.table, (DIM_ORDERS, DIM_DELIVERIES))
        period_filter = in_months("order_ts", months)
        dated_order_dfs = (
            _with_report_dates(df.filter(period_filter))
            for df in self._touched_orders()
        )
        changed_order_months = _union_distinct(
            ["order_key", "month_start"], *dated_order_dfs
        )
        affected_assignments = _union_distinct(
            ["order_key", "courier_id"],
            self._written(DIM_DELIVERIES),
            self._written(DELIVERY_REASSIGNMENTS),
            self._matching(DIM_DELIVERIES, DIM_COURIERS, "courier_id"),
            self._matching(
                DIM_DELIVERIES, STALE_KEY_TABLES[DIM_COURIERS], "courier_id"
            ),
            self._matching(
                DIM_DELIVERIES, STALE_KEY_TABLES[DIM_DELIVERIES], "delivery_id"
            ),
            deliveries.read_matching(changed_order_months, ["order_key"]),
        )
        order_months = _with_report_dates(
            orders.read_candidates(affected_assignments, ["order_key"]).filter(
                period_filter
            )
        ).select(*changed_order_months.columns)
        changed_keys = _union_distinct(
            COURIER_MONTH,
            affected_assignments.join(
                order_months.union(changed_order_months), "order_key"
            ),
        )

        affected_months = [
            month
            for (month,) in changed_keys.select("month_start").distinct().collect()
        ]
        orders_in_months = orders.read_where(
            in_months("order_ts", affected_months, "timestamp_sk")
        )
        candidate_orders = materialize(
            _with_report_dates(orders_in_months.select(*_ORDER_FIELDS))
        )
        candidate_deliveries = deliveries.read_candidates(
            candidate_orders, ["order_key"]
        ).select("order_key", "courier_id")
        affected_deliveries = candidate_deliveries.join(
            candidate_orders, "order_key"
        ).join(changed_keys, list(COURIER_MONTH), "left_semi")
        return changed_keys, materialize(
            candidate_orders.join(
                affected_deliveries.select("order_key").distinct(),
                "order_key",
                "left_semi",
            )
        )

    def _touched_orders(self, *extra_lines: DataFrame) -> list[DataFrame]:
        """Return added, updated or removed orders and those with changed lines, under current and previous assignments."""
        keys = _union_distinct(
            ["order_key"],
            self._written(FACT_SALES),
            self._written(STALE_KEY_TABLES[DIM_ORDERS]),
            *extra_lines,
        )
        return [
            self._written(DIM_ORDERS),
            self._written(ORDER_REASSIGNMENTS),
            self._matching(DIM_ORDERS, STALE_KEY_TABLES[DIM_USERS], "user_id"),
            self.warehouse.table(DIM_ORDERS).read_matching(keys, ["order_key"]),
        ]

    def _written(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).loaded_after(self.since[spec.short_name])

    def _matching(
        self,
        spec: TableSpec,
        changed_spec: TableSpec,
        join_key: str,
        condition: str = "true",
    ) -> DataFrame:
        """Return the rows of `spec` that match newly loaded rows of `changed_spec` on `join_key`."""
        return self.warehouse.table(spec).read_matching(
            self._written(changed_spec).filter(condition), [join_key]
        )


def _with_report_dates(orders: DataFrame) -> DataFrame:
    day = day_of("order_ts")
    month = month_start("order_ts")
    return orders.selectExpr(
        "*", f"{day} AS settlement_date", f"{month} AS month_start"
    )


def _union_distinct(columns: Sequence[str], *dfs: DataFrame) -> DataFrame:
    return materialize(
        reduce(DataFrame.union, (df.select(*columns) for df in dfs)).distinct()
    )
