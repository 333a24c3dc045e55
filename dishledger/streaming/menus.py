"""Stream restaurant documents into SCD Type 2 restaurant and product histories, handling late-arriving versions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.operators.constraints import required
from dishledger.operators.history import build_history
from dishledger.operators.lookup import lookup
from dishledger.sources.documents import loadable_versions
from dishledger.sources.feeds import SCHEMAS, Feeds, open_feeds
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.streaming.landing import StreamJob
from dishledger.warehouse import rows, tables
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import DIM_PRODUCTS, DIM_RESTAURANTS, PRODUCT_COLUMNS

# Keep every version: an unchanged version can start a new history row when an earlier one arrives late.
MENU_VERSIONS = TableSpec(
    "live/menu_versions",
    SCHEMAS["restaurant_docs"],
    ("object_id", "update_ts"),
    required("name"),
)
MENU_OBSERVATIONS = replace(tables.MENU_OBSERVATIONS, name="live/menu_observations")
# A late-arriving version can shift or remove history rows, so a key's history is always replaced in full.
RESTAURANT_HISTORY = replace(
    DIM_RESTAURANTS, name="live/restaurant_history", replace_by=("restaurant_id",)
)
PRODUCT_HISTORY = replace(
    DIM_PRODUCTS, name="live/product_history", replace_by=("product_id",), parents={}
)


def merge_menus(warehouse: Warehouse, batch_feeds: Feeds) -> None:
    """Rebuild the histories of only the restaurants and products that the new versions can affect."""
    versions_table = warehouse.table(MENU_VERSIONS)
    observations_table = warehouse.table(MENU_OBSERVATIONS)
    documents_df = loadable_versions(batch_feeds["restaurant_docs"])
    versions_table.upsert(documents_df.distinct(), check_key=False)

    versions_df = versions_table.read_matching(documents_df, ["object_id"])
    restaurant_history_df = materialize(
        build_history(
            rows.build_restaurant_versions(versions_df),
            ["restaurant_id"],
            rows.RESTAURANT_TRACKED_COLUMNS,
        )
    )
    warehouse.table(RESTAURANT_HISTORY).upsert(restaurant_history_df, check_key=False)

    # A late-arriving rename changes the restaurant version of every later menu; earlier menus are unaffected.
    earliest_df = documents_df.groupBy("object_id").agg(
        F.expr("min(update_ts) AS earliest_ts")
    )
    affected_df = lookup(versions_df, earliest_df, ["object_id"], "inner").filter(
        "update_ts >= earliest_ts"
    )
    observations_df = materialize(
        rows.build_menu_observations(affected_df, restaurant_history_df)
    )
    observations_table.upsert(observations_df, check_key=False)

    product_versions_df = rows.build_product_versions(
        observations_table.read_matching(observations_df, ["product_id"])
    )
    product_history_df = build_history(
        product_versions_df, ["product_id"], rows.PRODUCT_TRACKED_COLUMNS
    )
    warehouse.table(PRODUCT_HISTORY).upsert(product_history_df, check_key=False)


MENU_STREAM = StreamJob(
    "menu_histories",
    ("restaurant_docs",),
    merge_menus,
    (RESTAURANT_HISTORY, PRODUCT_HISTORY),
)


def stream_product_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the menus and return the product history. The result is independent of arrival order."""
    warehouse = Warehouse.empty(spark)
    MENU_STREAM.replay(warehouse, open_feeds(spark, input_dir))
    return warehouse.read(PRODUCT_HISTORY).select(*PRODUCT_COLUMNS)
