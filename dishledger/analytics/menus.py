"""Menu changelogs and point-in-time price snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import literal
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import latest_per_key
from dishledger.operators.timeline import Timeline, find_change_points
from dishledger.sources.feeds import open_feeds
from dishledger.warehouse.star import FeedStarSchema, Star

# Default as-of timestamps for price snapshots.
MONTH_STARTS = (
    datetime(2023, 12, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
)


def build_menu_changelog(restaurant_docs: DataFrame) -> DataFrame:
    """Return the products added, removed, renamed or repriced in each menu version.

    A null menu is ignored, whereas an empty menu removes all products. If a product has duplicate
    entries, the last one is used.
    """
    menus = restaurant_docs.filter("menu IS NOT NULL").selectExpr(
        "object_id AS restaurant_id", "update_ts AS changed_ts", "menu"
    )
    changes = find_change_points(
        menus.distinct(),
        Timeline.by_time(["restaurant_id"], "changed_ts"),
        ["menu"],
        ["menu"],
    )
    # Diff the old and new menus within a single row to avoid shuffling unchanged entries.
    menu_pairs = changes.selectExpr(
        "restaurant_id",
        "changed_ts",
        f"{_menu_to_product_map('coalesce(previous.menu, array())')} AS before",
        f"{_menu_to_product_map('menu')} AS after",
    )
    products = menu_pairs.selectExpr(
        "restaurant_id",
        "changed_ts",
        "explode(map_zip_with(before, after, (id, old, new) -> struct(old, new))) AS (product_id, entry)",
    )
    return products.filter("NOT entry.old <=> entry.new").selectExpr(
        "restaurant_id",
        "changed_ts",
        "product_id",
        """CASE WHEN entry.old IS NULL THEN 'added' WHEN entry.new IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type""",
        "entry.old.name AS old_name",
        "entry.new.name AS new_name",
        "entry.old.price AS old_price",
        "entry.new.price AS new_price",
    )


def _menu_to_product_map(menu: str) -> str:
    """Return SQL that converts a menu to a map from product id to the name and price of its last entry."""
    indexed = f"transform({menu}, (e, position) -> struct(e.id AS id, position, struct(e.name, e.price) AS offer))"
    sorted_entries = f"sort_array(filter({indexed}, e -> e.id IS NOT NULL))"
    deduplicated = (
        "filter(entries, (e, index) -> NOT e.id <=> get(entries, index + 1).id)"
    )
    product_map = (
        f"map_from_entries(transform({deduplicated}, e -> struct(e.id, e.offer)))"
    )
    return f"transform(array({sorted_entries}), entries -> {product_map})[0]"


def build_price_snapshots(
    star: Star, restaurant_docs: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the product versions active at each as-of timestamp, with the restaurant's name at that time.

    A product's history record stays open after it is removed from the menu, so `on_menu` indicates
    whether the restaurant document at that time still listed it.
    """
    as_of_expr = f"explode(array({', '.join(map(literal, sorted(set(as_of_times))))})) AS as_of_ts"

    def get_active_versions(history: DataFrame) -> DataFrame:
        return history.selectExpr("*", as_of_expr).filter(
            "as_of_ts BETWEEN active_from AND active_to"
        )

    documents = restaurant_docs.selectExpr(
        "object_id AS restaurant_id", "update_ts", "menu.id AS ids", as_of_expr
    )
    menu_items = latest_per_key(
        documents.filter("update_ts <= as_of_ts"),
        ["restaurant_id", "as_of_ts"],
        ["update_ts"],
    )
    menu_items = menu_items.selectExpr(
        "as_of_ts",
        "restaurant_id",
        "explode(array_distinct(ids)) AS product_id",
        "true AS listed",
    )
    names = get_active_versions(star.restaurant_history()).select(
        "as_of_ts", "restaurant_id", "restaurant_name"
    )
    products = lookup(
        get_active_versions(star.product_history()),
        names,
        ["as_of_ts", "restaurant_id"],
        "inner",
    )
    return products.join(
        menu_items, ["as_of_ts", "restaurant_id", "product_id"], "left"
    ).selectExpr(
        "as_of_ts",
        "product_id",
        "restaurant_id",
        "restaurant_name",
        "product_name",
        "product_price",
        "listed IS NOT NULL AS on_menu",
    )


def menu_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return the menu changelog, including removals, which the product history does not record."""
    return build_menu_changelog(open_feeds(spark, feeds_dir)["restaurant_docs"])


def menu_as_of(
    spark: SparkSession, feeds_dir: str, as_of_times: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return every restaurant's price list as of each given timestamp."""
    feeds = open_feeds(spark, feeds_dir)
    return build_price_snapshots(
        FeedStarSchema(feeds), feeds["restaurant_docs"], as_of_times
    )
