"""Order system documents. A feed contains every version of a document and may include duplicates."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from dishledger.functions.sql import to_ddl
from dishledger.operators.incremental import filter_after_watermark
from dishledger.operators.merge import latest_per_key

# The initial load includes only document changes after this timestamp.
INITIAL_DOCUMENT_WATERMARK = datetime(2022, 1, 1)

# Large order columns that most jobs do not need.
ORDER_DETAILS = ("order_items", "note")

# Statuses arrive in mixed case. Whitespace is not trimmed, so padded values do not match.
IS_CLOSED = "(upper(order_status) = 'CLOSED')"

# Maps a field's dotted path in the feed to its name in the source, where the names differ.
FieldNames = Mapping[str, str]


def source_schema(columns: Mapping[str, str], source_names: FieldNames) -> str:
    """Build the DDL schema using source field names. Field order is preserved, so a cast renames them back."""

    def rename_nested_fields(data_type: DataType, path: str) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(rename_nested_fields(data_type.elementType, path))
        if isinstance(data_type, StructType):
            return StructType(
                [rename_field(field, path + field.name) for field in data_type]
            )
        return data_type

    def rename_field(field: StructField, path: str) -> StructField:
        return StructField(
            source_names.get(path, field.name),
            rename_nested_fields(field.dataType, f"{path}."),
        )

    return (
        rename_nested_fields(StructType.fromDDL(to_ddl(columns)), "").toDDL()
        if source_names
        else to_ddl(columns)
    )


def loadable_versions(documents_df: DataFrame) -> DataFrame:
    """Return the document versions after the initial watermark."""
    return filter_after_watermark(documents_df, "update_ts", INITIAL_DOCUMENT_WATERMARK)


def latest_versions(documents_df: DataFrame) -> DataFrame:
    """Return the latest version of each document."""
    return latest_per_key(documents_df, ["object_id"], ["update_ts"])


def order_versions(order_docs_df: DataFrame) -> DataFrame:
    """Rename order columns to their warehouse names and flatten the user and restaurant ids."""
    return order_docs_df.selectExpr(
        "object_id AS order_key",
        "final_status AS order_status",
        "user_ref.id AS user_id",
        "restaurant_ref.id AS restaurant_id",
        "* EXCEPT (object_id, final_status, user_ref, restaurant_ref)",
    )


def current_orders(order_docs_df: DataFrame) -> DataFrame:
    """Return the latest version of each order, regardless of status or validity."""
    return latest_per_key(order_versions(order_docs_df), ["order_key"], ["update_ts"])


def closed_orders(order_docs_df: DataFrame) -> DataFrame:
    """Return the orders whose latest version is closed."""
    return current_orders(order_docs_df).filter(IS_CLOSED)


def menu_entries(restaurant_docs_df: DataFrame) -> DataFrame:
    """Explode menus into one row per entry, with its 1-based position and the document's other columns."""
    # Select the fields before exploding so the scan can prune unused nested columns.
    pruned_menu_expr = "arrays_zip(menu.id, menu.name, menu.price)"
    entries_df = restaurant_docs_df.selectExpr(
        "* EXCEPT (menu)", f"posexplode({pruned_menu_expr}) AS (_index, _entry)"
    )
    return entries_df.selectExpr(
        "* EXCEPT (_index, _entry)",
        "_index + 1 AS menu_position",
        "_entry.id AS product_id",
        "_entry.name AS product_name",
        "_entry.price AS product_price",
    )
