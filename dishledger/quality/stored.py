"""Post-load warehouse audits: constraint violations across all loads, and rejected or held rows."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.sql import literal
from dishledger.operators.constraints import (
    REASON_COLUMN,
    find_duplicate_keys,
    find_orphan_keys,
    build_validity_condition,
)
from dishledger.operators.history import get_current_versions
from dishledger.sources.feeds import open_feeds
from dishledger.storage.spec import TableSpec
from dishledger.warehouse import model, staging
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import ALL_TABLES, MODEL_TABLES


def audit_model(warehouse: Warehouse) -> DataFrame:
    """Count violations per constraint over each full model table, since a load validates only its own batch."""
    table_dfs = {spec.name: warehouse.read(spec) for spec in MODEL_TABLES}

    def check_constraints(spec: TableSpec) -> Iterator[tuple[str, DataFrame]]:
        yield "required values and ranges", table_dfs[spec.name].filter(
            f"NOT {build_validity_condition(spec.row_rules + spec.parent_rules)}"
        )
        yield "unique key", find_duplicate_keys(table_dfs[spec.name], spec.key)
        if "active_to" in spec.columns:
            yield "one open version", find_duplicate_keys(
                get_current_versions(table_dfs[spec.name]), spec.key[:1]
            )
        for column, parent in spec.parents.items():
            yield f"{column} has a parent", find_orphan_keys(
                table_dfs[spec.name], table_dfs[parent], [column]
            )

    counts = (
        violations.selectExpr(
            f"'{spec.short_name}' AS table_name",
            f"'{name}' AS constraint_name",
            "count(*) AS violations",
        )
        for spec in MODEL_TABLES
        for name, violations in check_constraints(spec)
    )
    return reduce(DataFrame.unionByName, counts)


def count_rejected_and_held_rows(warehouse: Warehouse) -> DataFrame:
    """Count rejected and held rows by table and reason."""
    outcome_dfs = (
        df.selectExpr(
            f"{literal(table.spec.name)} AS table_name",
            f"'{outcome}' AS outcome",
            REASON_COLUMN,
        )
        for table in map(warehouse.table, ALL_TABLES)
        if table.exists()
        for outcome, df in (("rejected", table.rejected()), ("held", table.held()))
    )
    by_reason = reduce(DataFrame.unionByName, outcome_dfs).groupBy(
        "table_name", "outcome", REASON_COLUMN
    )
    return by_reason.agg(F.expr("count(*) AS row_count"))


def read_staged_collections(warehouse: Warehouse) -> DataFrame:
    """Read staged documents from all collections, with their top-level `field_names` to detect new source fields."""
    field_names_expr = (
        "array_join(array_sort(json_object_keys(object_value)), ',') AS field_names"
    )
    collections = (
        warehouse.read(load.table).selectExpr(
            f"{literal(load.feed)} AS source_table",
            "object_id",
            "update_ts",
            "object_value",
            field_names_expr,
        )
        for load in staging.ORDER_SYSTEM
    )
    return reduce(DataFrame.unionByName, collections)


def model_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Load the model and audit the stored tables' unique keys, ranges, SCD2 history and nine foreign keys."""
    return audit_model(_build_warehouse(spark, folder))


def load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging and the model, and count rejected and held rows by reason."""
    return count_rejected_and_held_rows(_build_warehouse(spark, folder))


def _build_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.empty(spark)
    model.load_tables(warehouse, open_feeds(spark, folder))
    return warehouse
