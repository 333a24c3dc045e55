"""A common schema for both payout reports: the amount owed per payee and period."""

from pyspark.sql import DataFrame

from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import LEDGER, SETTLEMENT

PAYOUT_KEY = ("report", "payee_id", "period_start")


def as_payouts(
    settlement: DataFrame, ledger: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union settlement and ledger rows under a common schema. Any `extra_columns` must exist in both."""
    common_columns = ("orders_count", "orders_total_sum", "order_processing_fee")
    restaurant_payouts = settlement.selectExpr(
        "'settlement' AS report",
        "restaurant_id AS payee_id",
        "settlement_date AS period_start",
        "restaurant_name AS payee_name",
        *common_columns,
        "restaurant_reward_sum AS reward_sum",
        *extra_columns,
    )
    courier_payouts = ledger.selectExpr(
        "'ledger' AS report",
        "courier_id AS payee_id",
        "make_date(settlement_year, settlement_month, 1) AS period_start",
        "courier_name AS payee_name",
        *common_columns,
        "courier_reward_sum AS reward_sum",
        *extra_columns,
    )
    return restaurant_payouts.unionByName(courier_payouts)


def stored_payouts(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's settlement and ledger tables in the common payout schema."""
    return as_payouts(warehouse.read(SETTLEMENT), warehouse.read(LEDGER))
