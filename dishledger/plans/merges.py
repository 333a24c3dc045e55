"""Pipelines that apply the generic merge operators to stored tables, using the document feeds as change data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.sql import literal
from dishledger.functions.times import day_of, month_start
from dishledger.operators.constraints import find_duplicate_keys, raise_on_violations
from dishledger.operators.history import get_single_version_changes
from dishledger.operators.keys import assign_surrogate_keys
from dishledger.operators.merge import (
    get_rows_to_insert,
    latest_per_key,
    compute_upsert_changes,
)
from dishledger.sources.documents import latest_versions
from dishledger.sources.feeds import CUT_OFF, SCHEMAS, open_feeds
from dishledger.storage.scratch import materialize, scratch_folder
from dishledger.storage.spec import TableSpec
from dishledger.storage.table import LOAD_NO, Table
from dishledger.warehouse.tables import TS

# The user history is loaded in yearly batches before this date and in monthly batches from it onward.
MONTHLY_BATCHES_FROM = date(2024, 1, 1)

USERS = TableSpec("users", SCHEMAS["user_docs"], key=("object_id",))
FIRST_ORDERS = TableSpec(
    "first_orders",
    {
        "object_id": "string",
        "update_ts": TS,
        "order_date": TS,
        "final_status": "string",
    },
    ("object_id",),
)
USER_HISTORY = TableSpec(
    "user_history",
    {
        "user_id": "string",
        "active_from": TS,
        "active_to": TS,
        "name": "string",
        "login": "string",
    },
    key=("user_id", "active_from"),
)
# `version` is empty for unversioned entities, whose rows keep the same id across changes.
KEY_MAP = TableSpec(
    "key_map",
    {
        "entity": "string",
        "business_key": "string",
        "version": "string",
        "version_ts": TS,
        "id": "bigint",
    },
    key=("entity", "business_key", "version"),
)


def merge_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Load users as of the cutoff, upsert all later changes, and return each user with its merge action."""
    table, batch_df = _load_until_cutoff(
        cutoff, open_feeds(spark, folder)["user_docs"], USERS
    )
    changes_df = materialize(
        compute_upsert_changes(
            table.read(),
            batch_df,
            USERS.key,
            ["update_ts"],
            ["update_ts", "name", "login"],
        )
    )
    table.upsert(changes_df, check_key=False)
    result_df = table.read().join(
        changes_df.select("object_id", "action"), "object_id", "left"
    )
    return result_df.fillna("untouched", ["action"])


def merge_insert_absent(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Load orders as of the cutoff, then insert the earliest version of each order that first appears later."""
    orders_df = open_feeds(spark, folder)["order_docs"].select(*FIRST_ORDERS.columns)
    table, batch_df = _load_until_cutoff(cutoff, orders_df, FIRST_ORDERS)
    initial_load_no = table.last_load_no()
    table.upsert(
        get_rows_to_insert(table.read(), batch_df, FIRST_ORDERS.key, ["update_ts"]),
        check_key=False,
    )
    return table.read(with_load_no=True).selectExpr(
        *FIRST_ORDERS.columns, f"{LOAD_NO} > {initial_load_no} AS inserted"
    )


def merge_scd2_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of user names and logins in batches, keeping each user's latest change per batch.

    The oldest batch is replayed at the end to simulate an accidental rerun, which is a no-op.
    """
    is_yearly_batch = f"{day_of('update_ts')} < {literal(MONTHLY_BATCHES_FROM)}"
    versions_df = open_feeds(spark, folder)["user_docs"].selectExpr(
        "object_id AS user_id",
        "update_ts AS active_from",
        "name",
        "login",
        f"IF({is_yearly_batch}, trunc({day_of('update_ts')}, 'YEAR'), {month_start('update_ts')}) AS period",
    )
    batches_df = materialize(
        latest_per_key(versions_df, ["period", "user_id"], ["active_from"])
    )
    periods = sorted(
        period for (period,) in batches_df.select("period").distinct().collect()
    )
    table = _create_scratch_table(spark, USER_HISTORY)
    for period in periods + periods[:1]:
        batch_df = batches_df.filter(f"period = {literal(period)}").drop("period")
        table.upsert(
            get_single_version_changes(
                table.read(), batch_df, ["user_id"], ["name", "login"]
            ),
            check_key=False,
        )
    return table.read()


def register_keys(key_map: Table, source_keys_df: DataFrame) -> None:
    """Assign a bigint surrogate key to each key missing from the key map, validating uniqueness before writing."""
    distinct_keys_df = source_keys_df.groupBy(*KEY_MAP.key).agg(
        F.expr("min(version_ts) AS version_ts")
    )
    existing_keys_df = key_map.read()
    new_keys_df = materialize(
        assign_surrogate_keys(existing_keys_df, distinct_keys_df, KEY_MAP.key, "id")
    )
    raise_on_violations(
        find_duplicate_keys(existing_keys_df.unionByName(new_keys_df), ["id"]),
        "surrogate ids clash",
    )
    key_map.upsert(new_keys_df, check_key=False)


def surrogate_keys(
    spark: SparkSession, folder: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Assign surrogate keys to orders and restaurant versions in two loads, and return the ids after each load."""
    feeds = open_feeds(spark, folder)
    key_exprs = ("object_id AS business_key", "update_ts AS version_ts")
    orders_df = feeds["order_docs"].selectExpr(
        "'order' AS entity", "'' AS version", *key_exprs
    )
    restaurants_df = feeds["restaurant_docs"].selectExpr(
        "'restaurant_version' AS entity",
        "CAST(update_ts AS string) AS version",
        *key_exprs,
    )
    source_keys_df = orders_df.unionByName(restaurants_df)
    key_map = _create_scratch_table(spark, KEY_MAP)
    register_keys(key_map, source_keys_df.filter(f"version_ts <= {literal(cutoff)}"))
    initial_ids_df = key_map.read().selectExpr(*KEY_MAP.key, "id AS first_id")
    register_keys(key_map, source_keys_df.filter(f"version_ts > {literal(cutoff)}"))
    joined_df = key_map.read().join(initial_ids_df, list(KEY_MAP.key), "left")
    return joined_df.selectExpr(
        "entity",
        "business_key",
        "version_ts",
        "first_id IS NOT NULL AS in_first_load",
        "first_id",
        "id AS final_id",
    )


def _create_scratch_table(spark: SparkSession, spec: TableSpec) -> Table:
    return Table(spark, scratch_folder(spark, spec.name), spec).create()


def _load_until_cutoff(
    cutoff: datetime, documents_df: DataFrame, spec: TableSpec
) -> tuple[Table, DataFrame]:
    """Return a new table with each document's latest version as of the cutoff, and a DataFrame of later versions."""
    table = _create_scratch_table(documents_df.sparkSession, spec)
    table.upsert(
        latest_versions(documents_df.filter(f"update_ts <= {literal(cutoff)}")),
        check_key=False,
    )
    return table, documents_df.filter(f"update_ts > {literal(cutoff)}")
