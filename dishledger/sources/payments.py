"""Parse payment lines from the bonus system's outbox. An event may be resent or corrected under a new id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dishledger.functions.json_values import (
    IS_READABLE,
    PAYLOAD,
    JsonValue,
    with_payload,
)
from dishledger.functions.money import MONEY_TYPE
from dishledger.functions.sql import evaluate_once, as_select_exprs
from dishledger.operators.conform import Field, parse_for_fields, read_fields
from dishledger.operators.constraints import (
    REASON_COLUMN,
    not_negative,
    build_validity_condition,
    required,
)
from dishledger.operators.merge import latest_per_key

# The initial load includes only bonus system rows above this id.
INITIAL_ID_WATERMARK = -1

LINE_NUMERIC_FIELDS = (
    Field("quantity", "int"),
    Field("price", MONEY_TYPE),
    Field("product_cost", MONEY_TYPE),
    Field("bonus_payment", MONEY_TYPE),
    Field("bonus_grant", MONEY_TYPE),
)
LINE_FIELDS = (Field("product_id"), *LINE_NUMERIC_FIELDS)
LINE_RULES = (
    *required("order_key", *(field.name for field in LINE_FIELDS)),
    *not_negative(*(field.name for field in LINE_NUMERIC_FIELDS)),
)
LINE_KEY = ("order_key", "product_id")
LINE_VERSION = ("event_id", "line_no")

PAYMENTS = PAYLOAD["product_payments"]


def parse_payment_lines(
    events_df: DataFrame,
    fields: Sequence[Field] = LINE_FIELDS,
    *,
    flag_broken: bool = False,
) -> DataFrame:
    """Explode each parseable event's payment array into typed rows, regardless of event type.

    A missing or invalid value becomes null without affecting other columns. With `flag_broken`, a
    malformed event produces one placeholder row with a `reason`, so the load can quarantine it.
    """
    event_columns = {
        "event_id": "id",
        "event_ts": "event_ts",
        "order_key": PAYLOAD["order_id"].text(),
    }
    payments_expr = PAYMENTS.elements()
    if flag_broken:
        payments_expr = (
            f"IF({IS_READABLE}, {payments_expr}, array(CAST(NULL AS variant)))"
        )
        event_columns[REASON_COLUMN] = (
            f"IF({IS_READABLE}, NULL, 'event_value is not a JSON object')"
        )
    return (
        parse_for_fields(events_df, "event_value", [Field("order_id"), *fields])
        .selectExpr(*as_select_exprs(event_columns), PAYLOAD.column)
        .selectExpr(
            *event_columns, f"posexplode({payments_expr}) AS (_index, _element)"
        )
        .selectExpr(
            "event_id",
            "_index + 1 AS line_no",
            "* EXCEPT (event_id, _index, _element)",
            evaluate_once(read_fields(JsonValue("_element"), fields)),
        )
    )


def current_lines(events_df: DataFrame) -> DataFrame:
    """Return the latest valid payment line per order and product, by event id and then line number."""
    return latest_per_key(
        parse_payment_lines(events_df).filter(build_validity_condition(LINE_RULES)),
        LINE_KEY,
        LINE_VERSION,
    )


def event_totals(events_df: DataFrame) -> DataFrame:
    """Replace each event's payload with `is_broken`, `line_count` and `cost`, the sum of its parseable line costs."""
    line_cost_expr = JsonValue("line")["product_cost"].read(MONEY_TYPE)
    total_cost_expr = f"""aggregate(_lines, CAST(0 AS decimal(28,2)),
        (so_far, line) -> CAST(so_far + coalesce({line_cost_expr}, 0) AS decimal(28,2)))"""
    lines_expr = evaluate_once({"_lines": f"coalesce({PAYMENTS.elements()}, array())"})
    return (
        with_payload(events_df, "event_value")
        .selectExpr("*", lines_expr)
        .selectExpr(
            f"* EXCEPT (event_value, {PAYLOAD.column}, _lines)",
            f"NOT {IS_READABLE} AS is_broken",
            "size(_lines) AS line_count",
            f"{total_cost_expr} AS cost",
        )
    )
