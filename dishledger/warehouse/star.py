"""Star schema views for reports and analyses: orders, sales lines and deliveries joined to their dimensions.

`StoredStarSchema` reads from a warehouse. `FeedStarSchema` computes the result of an initial load
directly from the feeds, so ad hoc queries do not need to build a warehouse first.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame

from dishledger.functions.times import in_months
from dishledger.operators.constraints import build_validity_condition
from dishledger.operators.history import IS_OPEN, build_history, get_current_versions
from dishledger.operators.incremental import filter_after_watermark
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import latest_per_key
from dishledger.sources.courier_service import (
    INITIAL_DELIVERY_WATERMARK,
    current_couriers,
    current_deliveries,
    get_resume_timestamp,
)
from dishledger.sources.documents import (
    latest_versions,
    loadable_versions,
    menu_entries,
)
from dishledger.sources.feeds import Feeds
from dishledger.sources.payments import (
    INITIAL_ID_WATERMARK,
    LINE_KEY,
    LINE_VERSION,
    current_lines,
)
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.warehouse import rows, tables
from dishledger.warehouse.layers import Warehouse

VersionScope = Literal["current", "all", "latest"]


class Star(ABC):
    """Read interface for orders and their sales lines and deliveries.

    A line or delivery counts only if its `order_key` is in `orders`. That join is left to the
    caller, so that lines can be pre-aggregated per order.
    """

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return orders with `order_key`, `order_ts`, `order_status`, `user_id` and `restaurant_id`."""

    @abstractmethod
    def named_orders(self) -> DataFrame:
        """Return orders with the current `restaurant_name`, and `restaurant_is_open` for the version they reference."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return sales lines with `order_key`, `product_id` and the sales fact's measures."""

    @abstractmethod
    def priced_lines(self) -> DataFrame:
        """Return lines with `product_name`, `product_price` and `product_is_open` of the version they reference."""

    @abstractmethod
    def deliveries(self) -> DataFrame:
        """Return `delivery_id`, `order_key`, `delivery_ts`, `rate`, `tip_sum`, `courier_id` and `courier_name`."""

    @abstractmethod
    def users(self) -> DataFrame:
        """Return the user dimension."""

    @abstractmethod
    def restaurant_history(self) -> DataFrame:
        """Return the SCD Type 2 restaurant dimension."""

    @abstractmethod
    def product_history(self) -> DataFrame:
        """Return the SCD Type 2 product dimension."""

    @abstractmethod
    def of_months(self, months: Sequence[date]) -> "Star":
        """Return a view limited to the given months' orders, materialized once, and their lines and deliveries."""

    def sales(self) -> DataFrame:
        """Inner join `priced_lines` to `named_orders` on `order_key`."""
        return lookup(self.priced_lines(), self.named_orders(), ["order_key"], "inner")


class StoredStarSchema(Star):
    """Star schema read from a warehouse. Rows reference the dimension versions that were current at load time.

    Args:
        order_subset_df: A materialized subset of the order dimension to restrict the view to.
        versions: With `"all"`, lines resent under a newer product version are deduplicated.
            `"latest"` also joins all lines to the current product version and excludes rows that a
            streaming load has marked stale. This matches the result of a single full load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        order_subset_df: DataFrame | None = None,
        versions: VersionScope = "current",
    ):
        self._warehouse = warehouse
        self._some_orders = order_subset_df
        self._versions = versions

    def of_months(self, months: Sequence[date]) -> Star:
        month_filter = in_months("order_ts", months, "timestamp_sk")
        table = self._warehouse.table(tables.DIM_ORDERS)
        orders_df = (
            materialize(table.read_where(month_filter))
            if self._some_orders is None
            else self._some_orders
        )
        return StoredStarSchema(
            self._warehouse, orders_df.filter(month_filter), self._versions
        )

    def orders(self) -> DataFrame:
        orders_df = (
            self._warehouse.read(tables.DIM_ORDERS)
            if self._some_orders is None
            else self._some_orders
        )
        return self._up_to_date(orders_df, tables.DIM_ORDERS, tables.DIM_USERS).select(
            *tables.ORDER_COLUMNS
        )

    def named_orders(self) -> DataFrame:
        history_df = self._related(
            tables.DIM_RESTAURANTS, self._some_orders, "restaurant_id"
        )
        restaurants_df = get_current_versions(history_df).select(
            "restaurant_id", "restaurant_name", "active_from"
        )
        joined_df = lookup(self.orders(), restaurants_df, ["restaurant_id"], "inner")
        return joined_df.selectExpr(
            "* EXCEPT (active_from)",
            "restaurant_active_from = active_from AS restaurant_is_open",
        )

    def lines(self) -> DataFrame:
        return self._counted(
            self._related(tables.FACT_SALES, self._some_orders, "order_key")
        )

    def priced_lines(self) -> DataFrame:
        sales_df = self._related(tables.FACT_SALES, self._some_orders, "order_key")
        lines_df = self._counted(sales_df)
        columns = ("product_name", "product_price", f"{IS_OPEN} AS product_is_open")
        products_df = self._related(tables.DIM_PRODUCTS, sales_df, "product_id")
        if self._versions == "latest":
            return lookup(
                lines_df,
                get_current_versions(products_df).selectExpr("product_id", *columns),
                ["product_id"],
                "inner",
            )
        return lookup(
            lines_df,
            products_df.selectExpr("product_sk", *columns),
            ["product_sk"],
            "inner",
        )

    def deliveries(self) -> DataFrame:
        couriers_df = self._up_to_date(
            self._warehouse.read(tables.DIM_COURIERS), tables.DIM_COURIERS
        )
        stored_df = _filter_by_orders(
            self._related(tables.DIM_DELIVERIES, self._some_orders, "order_key"),
            self._some_orders,
        )
        deliveries_df = self._up_to_date(stored_df, tables.DIM_DELIVERIES)
        return lookup(
            deliveries_df,
            couriers_df.select("courier_id", "courier_name"),
            ["courier_id"],
            "inner",
        )

    def users(self) -> DataFrame:
        return self._warehouse.read(tables.DIM_USERS)

    def restaurant_history(self) -> DataFrame:
        return self._warehouse.read(tables.DIM_RESTAURANTS)

    def product_history(self) -> DataFrame:
        return self._warehouse.read(tables.DIM_PRODUCTS)

    def _counted(self, sales_df: DataFrame) -> DataFrame:
        lines_df = _filter_by_orders(sales_df, self._some_orders)
        return (
            lines_df
            if self._versions == "current"
            else latest_per_key(lines_df, LINE_KEY, LINE_VERSION)
        )

    def _related(
        self, spec: TableSpec, wanted: DataFrame | None, join_key: str
    ) -> DataFrame:
        """Read the full table or, for a subset of orders, only the candidate rows for a join with `wanted`."""
        table = self._warehouse.table(spec)
        return (
            table.read()
            if self._some_orders is None
            else table.read_candidates(wanted, [join_key])
        )

    def _up_to_date(self, df: DataFrame, *dimensions: TableSpec) -> DataFrame:
        for spec in dimensions if self._versions == "latest" else ():
            stale_keys_df = (
                self._warehouse.table(tables.STALE_KEY_TABLES[spec])
                .create()
                .read()
                .filter("is_outdated")
            )
            df = lookup(df, stale_keys_df, spec.key, "left_anti")
        return df


class FeedStarSchema(Star):
    """Star schema equivalent to one full load of the feeds. Every row references the current dimension versions.

    The current version of a restaurant or product comes from its latest valid document, so the
    SCD histories are built only on demand. The inner joins that drop orphan rows also add the
    parent's name and price.
    """

    def __init__(self, feeds: Feeds, order_subset_df: DataFrame | None = None):
        self._feeds = feeds
        self._some_orders = order_subset_df

    def of_months(self, months: Sequence[date]) -> Star:
        return FeedStarSchema(
            self._feeds,
            materialize(self.named_orders().filter(in_months("order_ts", months))),
        )

    def orders(self) -> DataFrame:
        return self.named_orders().drop("restaurant_name", "restaurant_is_open")

    def named_orders(self) -> DataFrame:
        if self._some_orders is not None:
            return self._some_orders
        valid_df = rows.build_order_rows(
            latest_versions(self._versions("order_docs"))
        ).filter(build_validity_condition(tables.DIM_ORDERS.rules))
        latest_df = latest_per_key(
            self._restaurant_versions(), ["restaurant_id"], ["active_from"]
        )
        restaurants_df = latest_df.selectExpr(
            "restaurant_id", "restaurant_name", "true AS restaurant_is_open"
        )
        matched_orders_df = lookup(
            valid_df, self.users().select("user_id"), ["user_id"], "inner"
        )
        return lookup(matched_orders_df, restaurants_df, ["restaurant_id"], "inner")

    def lines(self) -> DataFrame:
        return self.priced_lines().drop(
            "product_name", "product_price", "product_is_open"
        )

    def open_products(self) -> DataFrame:
        """Return the current version of each product, with the columns that it adds to `priced_lines`."""
        entries_df = menu_entries(
            rows.select_named_restaurant_menus(self._versions("restaurant_docs"))
        )
        valid_df = entries_df.filter(
            build_validity_condition(tables.DIM_PRODUCTS.rules)
        )
        latest_df = latest_per_key(
            valid_df, ["product_id"], ["active_from", *rows.MENU_PRECEDENCE]
        )
        return latest_df.selectExpr(
            "product_id", "product_name", "product_price", "true AS product_is_open"
        )

    def priced_lines(self) -> DataFrame:
        sales_df = rows.build_sale_rows(
            current_lines(
                filter_after_watermark(
                    self._feeds["bonus_outbox"], "id", INITIAL_ID_WATERMARK
                )
            )
        )
        return lookup(
            _filter_by_orders(sales_df, self._some_orders),
            self.open_products(),
            ["product_id"],
            "inner",
        )

    def deliveries(self) -> DataFrame:
        feed_df = self._feeds["delivery_feed"]
        resume_ts = get_resume_timestamp(INITIAL_DELIVERY_WATERMARK)
        valid_df = current_deliveries(
            feed_df, *rows.DELIVERY_VALUE_COLUMNS, since=resume_ts
        ).filter(build_validity_condition(tables.DIM_DELIVERIES.rules))
        couriers_df = current_couriers(self._feeds["courier_feed"]).filter(
            build_validity_condition(tables.DIM_COURIERS.rules)
        )
        courier_names_df = couriers_df.select("courier_id", "courier_name")
        return lookup(
            _filter_by_orders(valid_df, self._some_orders),
            courier_names_df,
            ["courier_id"],
            "inner",
        )

    def users(self) -> DataFrame:
        return rows.build_user_rows(
            latest_versions(self._versions("user_docs"))
        ).filter(build_validity_condition(tables.DIM_USERS.rules))

    def restaurant_history(self) -> DataFrame:
        return self._restaurant_history

    def product_history(self) -> DataFrame:
        observations_df = rows.build_menu_observations(
            self._versions("restaurant_docs").distinct(), self.restaurant_history()
        )
        versions_df = rows.build_product_versions(
            observations_df.filter(build_validity_condition(tables.DIM_PRODUCTS.rules))
        )
        return build_history(versions_df, ["product_id"], rows.PRODUCT_TRACKED_COLUMNS)

    @cached_property
    def _restaurant_history(self) -> DataFrame:
        versions_df = self._restaurant_versions().distinct()
        return materialize(
            build_history(
                versions_df, ["restaurant_id"], rows.RESTAURANT_TRACKED_COLUMNS
            )
        )

    def _restaurant_versions(self) -> DataFrame:
        return rows.build_restaurant_versions(self._versions("restaurant_docs")).filter(
            build_validity_condition(tables.DIM_RESTAURANTS.rules)
        )

    def _versions(self, feed_name: str) -> DataFrame:
        return loadable_versions(self._feeds[feed_name])


def _filter_by_orders(df: DataFrame, orders_df: DataFrame | None) -> DataFrame:
    return (
        df
        if orders_df is None
        else df.join(orders_df.select("order_key"), "order_key", "left_semi")
    )
