"""Transformations from source records to model rows. These functions perform no I/O."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dishledger.functions.sql import to_ddl, literal, as_select_exprs
from dishledger.functions.times import calendar_parts, epoch_micros, truncate_to_seconds
from dishledger.operators.history import as_of_join, get_current_versions
from dishledger.operators.keys import hash_key_expr
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import latest_per_key
from dishledger.sources.documents import (
    FieldNames,
    menu_entries,
    order_versions,
    source_schema,
)
from dishledger.sources.feeds import SCHEMAS
from dishledger.sources.payments import LINE_VERSION

# A change in these columns creates a new SCD Type 2 version, so renaming a restaurant versions its whole menu.
RESTAURANT_TRACKED_COLUMNS = ("restaurant_name",)
PRODUCT_TRACKED_COLUMNS = (
    "product_name",
    "product_price",
    "restaurant_id",
    "restaurant_active_from",
)
# Tie-breakers for menu entries with the same product and timestamp. The entry with the highest values is kept.
MENU_PRECEDENCE = ("restaurant_id", "menu_position")
# Delivery columns stored in the model in addition to the ID and timestamp.
DELIVERY_VALUE_COLUMNS = ("order_key", "courier_id", "address", "rate", "tip_sum")


def parse_staged_documents(
    staged_df: DataFrame, feed: str, fields: Sequence[str], field_names: FieldNames
) -> DataFrame:
    """Parse the requested fields from staged JSON using the feed's schema. Values of the wrong type become null."""
    column_types = {name: SCHEMAS[feed][name] for name in fields}
    parse_expr = (
        f"from_json(object_value, {literal(source_schema(column_types, field_names))})"
    )
    return staged_df.selectExpr(
        "object_id",
        "update_ts",
        f"inline(array(CAST({parse_expr} AS struct<{to_ddl(column_types)}>)))",
    )


def build_user_rows(user_docs_df: DataFrame) -> DataFrame:
    """Convert user documents to user dimension rows."""
    return user_docs_df.selectExpr(
        f"{hash_key_expr('object_id')} AS user_sk",
        "object_id AS user_id",
        "name AS user_name",
        "login AS user_login",
    )


def build_courier_rows(couriers_df: DataFrame) -> DataFrame:
    """Convert typed courier records to courier dimension rows."""
    return couriers_df.selectExpr(
        f"{hash_key_expr('courier_id')} AS courier_sk", "courier_id", "courier_name"
    )


def build_restaurant_versions(restaurant_docs_df: DataFrame) -> DataFrame:
    """Convert restaurant documents to versions for the restaurant history."""
    return restaurant_docs_df.selectExpr(
        f"{hash_key_expr('object_id', 'update_ts')} AS restaurant_sk",
        "object_id AS restaurant_id",
        "update_ts AS active_from",
        "name AS restaurant_name",
    )


def select_named_restaurant_menus(restaurant_docs_df: DataFrame) -> DataFrame:
    """Select menus from documents with a non-null name. Other documents are excluded from the restaurant history."""
    named_docs_df = restaurant_docs_df.filter("name IS NOT NULL")
    return named_docs_df.selectExpr(
        "object_id AS restaurant_id", "update_ts AS active_from", "menu"
    )


def build_menu_observations(
    restaurant_docs_df: DataFrame, restaurant_history_df: DataFrame
) -> DataFrame:
    """Return the menu entries of named restaurants, each joined to the restaurant version active at the time."""
    menus_df = select_named_restaurant_menus(restaurant_docs_df)
    joined_df = as_of_join(
        menus_df,
        restaurant_history_df,
        ["restaurant_id"],
        "active_from",
        "owner",
        ["restaurant_sk"],
    )
    return menu_entries(
        joined_df.selectExpr(
            "* EXCEPT (owner)",
            "owner.restaurant_sk",
            "owner.active_from AS restaurant_active_from",
        )
    )


def build_product_versions(observations_df: DataFrame) -> DataFrame:
    """Deduplicate valid menu observations to one version per product and timestamp."""
    deduplicated_df = latest_per_key(
        observations_df, ["product_id", "active_from"], MENU_PRECEDENCE
    )
    return deduplicated_df.selectExpr(
        f"{hash_key_expr('product_id', 'active_from')} AS product_sk",
        "* EXCEPT (menu_position)",
    )


def merge_product_history(
    merge_fn: Callable[..., DataFrame], history_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Return product history changes from `merge_fn`. Hash keys do not compress, so they are added after shuffling."""
    surrogate_keys = {
        "product_sk": hash_key_expr("product_id", "active_from"),
        "restaurant_sk": hash_key_expr("restaurant_id", "restaurant_active_from"),
    }
    return merge_fn(
        history_df.drop(*surrogate_keys),
        versions_df.drop(*surrogate_keys),
        ["product_id"],
        PRODUCT_TRACKED_COLUMNS,
    ).selectExpr("*", *as_select_exprs(surrogate_keys))


def build_timestamp_rows(timestamps_df: DataFrame) -> DataFrame:
    """Convert the timestamps in column `ts` to time dimension rows.

    The surrogate key is microseconds since the Unix epoch. Other tables compute it directly,
    avoiding a join to a dimension that grows as fast as they do.
    """
    return timestamps_df.selectExpr(
        f"{epoch_micros('ts')} AS timestamp_sk",
        "ts",
        *as_select_exprs(calendar_parts("ts")),
    )


def build_order_rows(order_docs_df: DataFrame) -> DataFrame:
    """Convert order documents to order dimension rows without surrogate keys."""
    return order_versions(order_docs_df).selectExpr(
        "order_key",
        "user_id",
        "restaurant_id",
        f"{truncate_to_seconds('order_date')} AS order_ts",
        "order_status",
    )


def resolve_order_keys(
    orders_df: DataFrame, users_df: DataFrame, restaurant_history_df: DataFrame
) -> DataFrame:
    """Add surrogate keys for the order, timestamp, user and current restaurant version."""
    current_restaurants_df = get_current_versions(restaurant_history_df).selectExpr(
        "restaurant_id", "active_from AS restaurant_active_from"
    )
    joined_df = lookup(
        orders_df, users_df.selectExpr("user_id", "true AS has_user"), ["user_id"]
    )
    surrogate_keys = {
        "user_sk": _parent_key_expr("has_user", "user_id"),
        "restaurant_sk": hash_key_expr("restaurant_id", "restaurant_active_from"),
        "order_sk": hash_key_expr("order_key"),
        "timestamp_sk": epoch_micros("order_ts"),
    }
    return lookup(joined_df, current_restaurants_df, ["restaurant_id"]).selectExpr(
        "* EXCEPT (has_user)", *as_select_exprs(surrogate_keys)
    )


def resolve_delivery_keys(
    deliveries_df: DataFrame, orders_df: DataFrame, couriers_df: DataFrame
) -> DataFrame:
    """Add surrogate keys for the delivery, timestamp, order and courier."""
    joined_df = lookup(
        deliveries_df,
        couriers_df.selectExpr("courier_id", "true AS has_courier"),
        ["courier_id"],
    )
    surrogate_keys = {
        "courier_sk": _parent_key_expr("has_courier", "courier_id"),
        "order_sk": _parent_key_expr("has_order", "order_key"),
        "delivery_sk": hash_key_expr("delivery_id"),
        "timestamp_sk": epoch_micros("delivery_ts"),
    }
    joined_df = lookup(
        joined_df, orders_df.selectExpr("order_key", "true AS has_order"), ["order_key"]
    )
    return joined_df.selectExpr(
        "* EXCEPT (has_courier, has_order)", *as_select_exprs(surrogate_keys)
    )


def build_sale_rows(lines_df: DataFrame) -> DataFrame:
    """Convert payment lines to sales fact rows without surrogate keys."""
    return lines_df.drop("event_ts").withColumnsRenamed(
        {"quantity": "count", "product_cost": "total_sum"}
    )


def resolve_sale_keys(
    lines_df: DataFrame,
    orders_df: DataFrame,
    product_history_df: DataFrame,
    exempt: str,
) -> DataFrame:
    """Keep the latest line per order and product, plus all `exempt` lines, and add order and product surrogate keys.

    Lines use the current product version regardless of event time. `orders_df` may contain duplicate keys.
    Deduplication and the join to orders share a single shuffle on the order key.
    """
    current_products_df = get_current_versions(product_history_df).selectExpr(
        "product_id", "active_from AS product_active_from"
    )
    # Partition lines with a null order key by event ID to avoid skew.
    keyed_df = lookup(lines_df, current_products_df, ["product_id"]).selectExpr(
        "* EXCEPT (order_key)",
        "coalesce(order_key, string(event_id)) AS place",
        "order_key IS NULL AS is_orphan",
    )
    partitioned_df = keyed_df.repartition("place").selectExpr(
        "*", "IF(is_orphan, NULL, place) AS order_key"
    )
    latest_df = latest_per_key(
        partitioned_df, ["place", "is_orphan", "product_id"], LINE_VERSION, exempt
    )
    order_keys_df = (
        orders_df.selectExpr("order_key AS place")
        .distinct()
        .selectExpr("place", "true AS has_order")
    )
    surrogate_keys = {
        "product_sk": hash_key_expr("product_id", "product_active_from"),
        "order_sk": _parent_key_expr("has_order", "order_key"),
    }
    return latest_df.join(order_keys_df, "place", "left").selectExpr(
        "* EXCEPT (place, is_orphan, has_order)", *as_select_exprs(surrogate_keys)
    )


def _parent_key_expr(match_flag_column: str, key_column: str) -> str:
    """Return SQL for a parent's surrogate key, null if unmatched. Recomputing the hash is cheaper than shuffling it."""
    return f"IF({match_flag_column}, {hash_key_expr(key_column)}, NULL)"
