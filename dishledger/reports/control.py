"""Control totals that reconcile every charged amount between the outbox and the settlement."""

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.sql import as_columns
from dishledger.functions.times import day_of
from dishledger.operators.constraints import build_validity_condition
from dishledger.operators.incremental import filter_after_watermark
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import latest_per_key
from dishledger.reports.settlement import settle_orders
from dishledger.sources.documents import IS_CLOSED
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.sources.payments import (
    INITIAL_ID_WATERMARK,
    LINE_KEY,
    LINE_RULES,
    LINE_VERSION,
    parse_payment_lines,
)
from dishledger.storage.scratch import materialize
from dishledger.warehouse.rows import build_sale_rows
from dishledger.warehouse.star import FeedStarSchema
from dishledger.warehouse.tables import SETTLEMENT


def summarize_line_outcomes(feeds: Feeds) -> DataFrame:
    """Aggregate line counts, cost and bonus payments by event day and outcome (the `fate` column).

    The first matching outcome applies: `invalid`, `replaced` (by a later line for the same order and product),
    `unmatched` (no order or product), `not_closed`, `not_storable` (restaurant-day fails validation), else `settled`.
    """
    events = filter_after_watermark(feeds["bonus_outbox"], "id", INITIAL_ID_WATERMARK)
    flagged_lines = parse_payment_lines(events).selectExpr(
        "*",
        f"{day_of('event_ts')} AS event_day",
        f"{build_validity_condition(LINE_RULES)} AS is_valid",
    )
    lines = materialize(build_sale_rows(flagged_lines))
    star = FeedStarSchema(feeds)
    deduplicated_lines = latest_per_key(
        lines.filter("is_valid"), LINE_KEY, LINE_VERSION
    )
    latest_lines = materialize(
        lookup(deduplicated_lines, star.open_products(), ["product_id"])
    )
    orders = materialize(star.named_orders())
    settlement = settle_orders(
        orders.filter(IS_CLOSED), latest_lines.filter("product_is_open")
    )
    day_validity = settlement.selectExpr(
        *SETTLEMENT.key, f"{build_validity_condition(SETTLEMENT.rules)} AS is_storable"
    )
    dated_orders = orders.selectExpr(
        "order_key",
        "order_status",
        "restaurant_id",
        f"{day_of('order_ts')} AS settlement_date",
    )
    outcome_expr = f"""CASE WHEN order_status IS NULL OR product_is_open IS NULL THEN 'unmatched'
        WHEN NOT {IS_CLOSED} THEN 'not_closed' WHEN NOT is_storable THEN 'not_storable' ELSE 'settled' END"""

    # Derive the replaced totals as valid lines minus latest lines, to avoid joining each line to its latest version.
    base_columns = ("event_day", "total_sum", "bonus_payment")
    signed_entries = lines.selectExpr(
        *base_columns, "IF(is_valid, 'replaced', 'invalid') AS fate", "1 AS sign"
    ).union(
        lookup(
            latest_lines,
            lookup(dated_orders, day_validity, SETTLEMENT.key),
            ["order_key"],
        ).selectExpr(*base_columns, f"stack(2, {outcome_expr}, 1, 'replaced', -1)")
    )
    measures = {
        "line_count": "sum(sign)",
        "cost_sum": "CAST(coalesce(sum(sign * total_sum), 0) AS decimal(24,2))",
        "bonus_payment_sum": "CAST(coalesce(sum(sign * bonus_payment), 0) AS decimal(24,2))",
    }
    return (
        signed_entries.groupBy("event_day", "fate")
        .agg(*as_columns(measures))
        .filter("line_count > 0")
    )


def settlement_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each day's charges was settled, and why the rest was not."""
    return summarize_line_outcomes(open_feeds(spark, folder))
