"""Live daily settlement from the order and payment streams, with no dependency on user or menu data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import MONEY_TYPE, MONEY_SUM_TYPE, total
from dishledger.functions.sql import as_columns
from dishledger.functions.times import day_of
from dishledger.reports.settlement import processing_fee, restaurant_reward
from dishledger.session import run_concurrently
from dishledger.sources.documents import IS_CLOSED, ORDER_DETAILS, current_orders
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.sources.payments import LINE_KEY, LINE_VERSION, current_lines
from dishledger.storage.scratch import materialize
from dishledger.storage.spec import TableSpec
from dishledger.streaming.landing import StreamJob
from dishledger.streaming.totals import PendingChanges, replace_totals
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import TS

DAY = ["restaurant_id", "settlement_date"]

# `settlement_date` is null while an order is not closed.
SETTLED_ORDERS = TableSpec(
    "live/settled_orders",
    {
        "order_key": "string",
        "update_ts": TS,
        "restaurant_id": "string",
        "settlement_date": "date",
    },
    key=("order_key",),
    version=("update_ts",),
)
SETTLED_LINES = TableSpec(
    "live/settled_lines",
    {
        "order_key": "string",
        "product_id": "string",
        "event_id": "bigint",
        "line_no": "int",
        "product_cost": MONEY_TYPE,
        "bonus_payment": MONEY_TYPE,
    },
    key=LINE_KEY,
    version=LINE_VERSION,
)
LIVE_SETTLEMENT = TableSpec(
    "live/daily_settlement",
    {
        "restaurant_id": "string",
        "settlement_date": "date",
        "orders_count": "bigint",
        "charged_sum": MONEY_SUM_TYPE,
        "bonus_payment_sum": MONEY_SUM_TYPE,
        "order_processing_fee": MONEY_SUM_TYPE,
        "restaurant_reward_sum": MONEY_SUM_TYPE,
    },
    key=tuple(DAY),
)


def settle_days(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Aggregate settlement amounts by restaurant and day, excluding orders without payment lines."""
    order_totals_df = lines_df.groupBy("order_key").agg(
        F.expr("sum(product_cost) AS charged"),
        F.expr("sum(bonus_payment) AS paid_in_bonuses"),
    )
    measures = {
        "orders_count": "count(*)",
        "charged_sum": total("charged"),
        "bonus_payment_sum": total("paid_in_bonuses"),
        "order_processing_fee": processing_fee("sum(charged)", MONEY_SUM_TYPE),
        "restaurant_reward_sum": restaurant_reward(
            "sum(charged)", "sum(paid_in_bonuses)", MONEY_SUM_TYPE
        ),
    }
    return (
        orders_df.join(order_totals_df, "order_key")
        .groupBy(*DAY)
        .agg(*as_columns(measures))
    )


def merge_settlement(warehouse: Warehouse, batch_feeds: Feeds) -> None:
    """Recompute the settlement for each day that gained or lost an order, or whose orders have new payment lines."""
    versions_df = current_orders(batch_feeds["order_docs"]).selectExpr(
        "*", f"IF({IS_CLOSED}, {day_of('order_date')}, NULL) AS settlement_date"
    )
    order_changes, line_changes = run_concurrently(
        warehouse.spark,
        {
            "orders": lambda: PendingChanges.of(
                warehouse.table(SETTLED_ORDERS), versions_df
            ),
            "lines": lambda: PendingChanges.of(
                warehouse.table(SETTLED_LINES),
                current_lines(batch_feeds["bonus_outbox"]),
            ),
        },
    ).values()
    changed_keys_df = order_changes.rows.select("order_key").union(
        line_changes.rows.select("order_key")
    )
    old_and_new_df = order_changes.table.read_matching(
        changed_keys_df, ["order_key"]
    ).unionByName(order_changes.rows)
    affected_days_df = materialize(old_and_new_df.select(*DAY).dropna().distinct())
    day_orders_df = materialize(order_changes.afterwards(affected_days_df, DAY))
    totals_df = settle_days(
        day_orders_df, line_changes.afterwards(day_orders_df, ["order_key"])
    )
    replace_totals(warehouse.table(LIVE_SETTLEMENT), affected_days_df, totals_df)
    run_concurrently(
        warehouse.spark, {"orders": order_changes.store, "lines": line_changes.store}
    )


def live_settlement(warehouse: Warehouse) -> DataFrame:
    """Return the daily settlements, excluding days with no remaining closed orders."""
    return warehouse.read(LIVE_SETTLEMENT).filter("orders_count IS NOT NULL")


SETTLEMENT_STREAM = StreamJob(
    "daily_settlement",
    ("order_docs", "bonus_outbox"),
    merge_settlement,
    (LIVE_SETTLEMENT,),
    unread=ORDER_DETAILS,
)


def stream_daily_settlement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream orders and payments into the live settlement, adjusting totals for cancellations and corrections."""
    warehouse = Warehouse.empty(spark)
    SETTLEMENT_STREAM.replay(warehouse, open_feeds(spark, input_dir))
    return live_settlement(warehouse)
