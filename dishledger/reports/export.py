"""Export of the sales fact and its dimensions as one denormalized table for analysts."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import to_ddl
from dishledger.functions.times import day_of
from dishledger.operators.lookup import lookup
from dishledger.sources.feeds import open_feeds
from dishledger.storage.files import Folder, Journal
from dishledger.storage.scratch import scratch_folder
from dishledger.warehouse.star import FeedStarSchema, Star


def denormalize_sales(star: Star) -> DataFrame:
    """Return one row per sales line, of any order status, with its order, user, restaurant and product attributes."""
    return lookup(
        star.sales(), star.users().select("user_id", "user_name"), ["user_id"], "inner"
    ).selectExpr(
        "order_key",
        "product_id",
        "order_ts",
        f"{day_of('order_ts')} AS order_day",
        "order_status",
        "user_id",
        "user_name",
        "restaurant_id",
        "restaurant_name",
        "product_name",
        "product_price",
        "`count`",
        "price",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )


def publish_by_month(sales: DataFrame, target: str) -> None:
    """Write denormalized sales partitioned by order month, superseding the same partitions of earlier exports.

    Each export is written to a new folder, then a manifest maps each month to its folder, so
    readers never see a partially replaced month. Rebalancing gives each month a few well-sized files
    while still splitting a large month across many tasks.
    """
    spark = sales.sparkSession
    export_dir = f"export-{uuid.uuid4().hex}"
    sales_with_month = sales.selectExpr(
        "*", "left(CAST(order_day AS string), 7) AS order_month"
    )
    sales_with_month.hint("rebalance", "order_month").write.partitionBy(
        "order_month"
    ).parquet(f"{target}/{export_dir}")
    new_partitions = dict.fromkeys(
        Folder(spark, target).names(f"{export_dir}/order_month=*"), export_dir
    )
    journal = Journal(spark, f"{target}/_exports")
    manifest = journal.last()
    journal.add(
        {
            "schema": to_ddl(dict(sales.dtypes)),
            "months": (manifest["months"] if manifest else {}) | new_partitions,
        },
        manifest,
    )


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest export of each month partition."""
    manifest = Journal(spark, f"{target}/_exports").last()
    partition_paths = [
        f"{target}/{export_dir}/{partition}"
        for partition, export_dir in manifest["months"].items()
    ]
    return spark.read.schema(manifest["schema"]).parquet(*partition_paths)


def sales_star_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the denormalized sales table to `target`, or to a new folder in shared scratch storage."""
    target = target or scratch_folder(spark, "sales-export")
    publish_by_month(
        denormalize_sales(FeedStarSchema(open_feeds(spark, folder))), target
    )
    return read_published(spark, target)
