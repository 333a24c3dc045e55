"""Schema, key and constraint definitions for every warehouse table.

Model tables store their own and their parents' surrogate keys (`*_sk`), along with the parents'
business keys. The business keys allow pending rows to be rejoined and rejected rows to be traced.
"""

from dataclasses import replace

from dishledger.functions.money import MONEY_TYPE
from dishledger.operators.constraints import Rule, not_negative, required, within
from dishledger.operators.keys import DIGEST
from dishledger.sources.feeds import SCHEMAS
from dishledger.storage.spec import TableSpec

TS = "timestamp_ntz"

# Valid ranges for years, ratings and rank name lengths. A rating of 0 means unrated.
FIRST_YEAR, LAST_YEAR = 2022, 2499
LOWEST_RATE, HIGHEST_RATE = 0, 5
MAX_RANK_NAME_LENGTH = 2048


def in_accepted_years(column: str) -> Rule:
    """Return a rule requiring a timestamp or date column to be within the accepted year range."""
    return within(column, FIRST_YEAR, LAST_YEAR, measure="year")


# Staging: raw source data, one row per key.

STAGED_EVENTS = TableSpec(
    "staging/bonus_events",
    SCHEMAS["bonus_outbox"],
    ("id",),
    required(*SCHEMAS["bonus_outbox"]),
    changed_at="event_ts",
)
STAGED_ACCOUNTS = TableSpec(
    "staging/bonus_users",
    SCHEMAS["bonus_users"],
    ("id",),
    required(*SCHEMAS["bonus_users"]),
)
STAGED_RANKS = TableSpec(
    "staging/bonus_ranks",
    SCHEMAS["bonus_ranks"],
    key=("id",),
    rules=(
        *required(*SCHEMAS["bonus_ranks"]),
        within("name", 0, MAX_RANK_NAME_LENGTH, measure="length"),
    ),
)


def _build_document_spec(name: str, key: tuple[str, ...] = ("object_id",)) -> TableSpec:
    columns = {"object_id": "string", "object_value": "string", "update_ts": TS}
    return TableSpec(
        f"staging/{name}",
        columns,
        key,
        required(*columns),
        version=("update_ts",),
        changed_at="update_ts",
    )


def _build_record_spec(name: str, ts_column: str) -> TableSpec:
    columns = {
        "object_id": "string",
        "object_value": "string",
        ts_column: TS,
        "record_id": "bigint",
    }
    return TableSpec(
        f"staging/{name}",
        columns,
        ("object_id",),
        required(*columns),
        version=("record_id",),
        changed_at=ts_column,
    )


STAGED_USERS = _build_document_spec("user_documents")
STAGED_ORDERS = _build_document_spec("order_documents")
STAGED_RESTAURANTS = _build_document_spec("restaurant_documents")
# The SCD histories need every restaurant version, including those superseded between runs.
STAGED_RESTAURANT_VERSIONS = _build_document_spec(
    "restaurant_versions", key=("object_id", "update_ts")
)
# `record_id` identifies the record that last changed the courier's content.
STAGED_COURIERS = _build_record_spec("couriers", "processed_ts")
STAGED_DELIVERIES = _build_record_spec("deliveries", "delivery_ts")
# Latest record id per courier, changed or not. Streaming loads use it to detect late-arriving records.
COURIER_LAST_SEEN = TableSpec(
    "staging/courier_sightings",
    {"object_id": "string", "record_id": "bigint"},
    key=("object_id",),
)

# Model: seven dimensions and the sales fact table.

DIM_USERS = TableSpec(
    "model/dim_users",
    {
        "user_sk": DIGEST,
        "user_id": "string",
        "user_name": "string",
        "user_login": "string",
    },
    key=("user_id",),
    rules=required("user_id", "user_name", "user_login"),
)
DIM_COURIERS = TableSpec(
    "model/dim_couriers",
    {"courier_sk": DIGEST, "courier_id": "string", "courier_name": "string"},
    key=("courier_id",),
    rules=required("courier_id", "courier_name"),
)
DIM_RESTAURANTS = TableSpec(
    "model/dim_restaurants",
    {
        "restaurant_sk": DIGEST,
        "restaurant_id": "string",
        "active_from": TS,
        "active_to": TS,
        "restaurant_name": "string",
    },
    key=("restaurant_id", "active_from"),
    rules=required("restaurant_id", "restaurant_name"),
)
DIM_PRODUCTS = TableSpec(
    "model/dim_products",
    {
        "product_sk": DIGEST,
        "product_id": "string",
        "active_from": TS,
        "active_to": TS,
        "product_name": "string",
        "product_price": MONEY_TYPE,
        "restaurant_sk": DIGEST,
        "restaurant_id": "string",
        "restaurant_active_from": TS,
    },
    key=("product_id", "active_from"),
    rules=(
        *required("product_id", "product_name", "product_price"),
        *not_negative("product_price"),
    ),
    parents={"restaurant_sk": DIM_RESTAURANTS.name},
    defaults={"product_price": 0},
    traced_by={"menu_position": "int"},
)
DIM_TIMESTAMPS = TableSpec(
    "model/dim_timestamps",
    {
        "timestamp_sk": "bigint",
        "ts": TS,
        "year": "smallint",
        "month": "smallint",
        "day": "smallint",
        "time": "string",
        "date": "date",
    },
    key=("timestamp_sk",),
    rules=(*required("ts"), in_accepted_years("ts")),
)
DIM_ORDERS = TableSpec(
    "model/dim_orders",
    {
        "order_sk": DIGEST,
        "order_key": "string",
        "user_sk": DIGEST,
        "user_id": "string",
        "restaurant_sk": DIGEST,
        "restaurant_id": "string",
        "restaurant_active_from": TS,
        "timestamp_sk": "bigint",
        "order_ts": TS,
        "order_status": "string",
    },
    key=("order_key",),
    rules=(
        *required("user_id", "restaurant_id", "order_ts", "order_status"),
        in_accepted_years("order_ts"),
    ),
    parents={
        "user_sk": DIM_USERS.name,
        "restaurant_sk": DIM_RESTAURANTS.name,
        "timestamp_sk": DIM_TIMESTAMPS.name,
    },
)
DIM_DELIVERIES = TableSpec(
    "model/dim_deliveries",
    {
        "delivery_sk": DIGEST,
        "delivery_id": "string",
        "order_sk": DIGEST,
        "order_key": "string",
        "courier_sk": DIGEST,
        "courier_id": "string",
        "address": "string",
        "timestamp_sk": "bigint",
        "delivery_ts": TS,
        "rate": "smallint",
        "tip_sum": MONEY_TYPE,
    },
    key=("delivery_id",),
    rules=(
        *required(
            "order_key", "courier_id", "address", "delivery_ts", "rate", "tip_sum"
        ),
        within("rate", LOWEST_RATE, HIGHEST_RATE),
        *not_negative("tip_sum"),
    ),
    parents={
        "order_sk": DIM_ORDERS.name,
        "courier_sk": DIM_COURIERS.name,
        "timestamp_sk": DIM_TIMESTAMPS.name,
    },
    defaults={"rate": 0, "tip_sum": 0},
    sorted_by=("order_key",),
    # Deliveries are paid regardless of timestamp, although the time dimension covers only the accepted years.
    expectations=(
        replace(
            in_accepted_years("delivery_ts"), problem=f"is not in {DIM_TIMESTAMPS.name}"
        ),
    ),
)

SALE_MEASURES = {
    "count": "int",
    "price": MONEY_TYPE,
    "total_sum": MONEY_TYPE,
    "bonus_payment": MONEY_TYPE,
    "bonus_grant": MONEY_TYPE,
}
FACT_SALES = TableSpec(
    "model/fact_product_sales",
    {
        "order_sk": DIGEST,
        "order_key": "string",
        "product_sk": DIGEST,
        "product_id": "string",
        "product_active_from": TS,
        **SALE_MEASURES,
        "event_id": "bigint",
        "line_no": "int",
    },
    key=("order_key", "product_sk"),
    rules=(
        *required("order_key", "product_id", *SALE_MEASURES),
        *not_negative(*SALE_MEASURES),
    ),
    parents={"order_sk": DIM_ORDERS.name, "product_sk": DIM_PRODUCTS.name},
    defaults=dict.fromkeys(SALE_MEASURES, 0),
    version=("event_id", "line_no"),
)

# Columns exposed to analysts: business keys and values, without surrogate keys or lineage columns.
PRODUCT_COLUMNS = tuple(
    name for name in DIM_PRODUCTS.columns if not name.endswith("_sk")
)
ORDER_COLUMNS = tuple(name for name in DIM_ORDERS.columns if not name.endswith("_sk"))
SALE_COLUMNS = ("order_key", "product_id", "product_active_from", *SALE_MEASURES)

# Auxiliary tables maintained by the model loads.

# Previous assignments of updated orders (restaurant, day) and deliveries (order, courier). Their report rows change too.
ORDER_REASSIGNMENTS = TableSpec(
    "model/order_moves",
    {"order_key": "string", "restaurant_id": "string", "order_ts": TS},
    key=("order_key", "restaurant_id", "order_ts"),
)
DELIVERY_REASSIGNMENTS = TableSpec(
    "model/delivery_moves",
    {"delivery_id": "string", "order_key": "string", "courier_id": "string"},
    key=("delivery_id", "order_key", "courier_id"),
)
REASSIGNMENT_TABLES = {
    DIM_ORDERS: ORDER_REASSIGNMENTS,
    DIM_DELIVERIES: DELIVERY_REASSIGNMENTS,
}

# Streaming loads track the keys of stored rows whose latest version was rejected or is pending.
STALE_KEY_TABLES = {
    spec: TableSpec(
        f"{spec.name}_outdated",
        {spec.key[0]: "string", "is_outdated": "boolean"},
        spec.key,
    )
    for spec in (DIM_USERS, DIM_COURIERS, DIM_ORDERS, DIM_DELIVERIES)
}

# Streaming loads keep every menu entry, because a no-op entry can become a change when an earlier one arrives late.
MENU_OBSERVATIONS = TableSpec(
    "model/menu_observations",
    {
        **{
            name: dtype
            for name, dtype in DIM_PRODUCTS.columns.items()
            if name not in ("product_sk", "active_to")
        },
        "menu_position": "int",
    },
    key=("product_id", "restaurant_id", "active_from", "menu_position"),
    rules=DIM_PRODUCTS.rules,
)

# Reports: restaurant and courier payouts.

SETTLEMENT_MEASURES = {
    "orders_count": "int",
    "orders_total_sum": MONEY_TYPE,
    "orders_bonus_payment_sum": MONEY_TYPE,
    "orders_bonus_granted_sum": MONEY_TYPE,
    "order_processing_fee": MONEY_TYPE,
    "restaurant_reward_sum": MONEY_TYPE,
}
SETTLEMENT = TableSpec(
    "reports/settlement_report",
    {
        "restaurant_id": "string",
        "settlement_date": "date",
        "restaurant_name": "string",
        **SETTLEMENT_MEASURES,
    },
    key=("restaurant_id", "settlement_date"),
    rules=(
        *required("restaurant_name", *SETTLEMENT_MEASURES),
        *not_negative(*SETTLEMENT_MEASURES),
        in_accepted_years("settlement_date"),
    ),
    defaults=dict.fromkeys(SETTLEMENT_MEASURES, 0),
    sorted_by=("settlement_date", "restaurant_id"),
    period="left(string(settlement_date), 7)",
)

LEDGER_MEASURES = {
    "orders_count": "int",
    "orders_total_sum": MONEY_TYPE,
    "rate_avg": "decimal(3,2)",
    "order_processing_fee": MONEY_TYPE,
    "courier_order_sum": MONEY_TYPE,
    "courier_tips_sum": MONEY_TYPE,
    "courier_reward_sum": MONEY_TYPE,
}
LEDGER = TableSpec(
    "reports/courier_ledger",
    {
        "courier_id": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "courier_name": "string",
        **LEDGER_MEASURES,
    },
    key=("courier_id", "settlement_year", "settlement_month"),
    rules=(
        *required("courier_name", *LEDGER_MEASURES),
        *not_negative(*LEDGER_MEASURES),
        within("rate_avg", 1, HIGHEST_RATE),
        within("settlement_year", FIRST_YEAR, LAST_YEAR),
        within("settlement_month", 1, 12),
    ),
    defaults=dict.fromkeys(LEDGER_MEASURES, 0),
    period="format_string('%04d-%02d', settlement_year, settlement_month)",
)

STAGING_TABLES = (
    STAGED_EVENTS,
    STAGED_ACCOUNTS,
    STAGED_RANKS,
    STAGED_USERS,
    STAGED_ORDERS,
    STAGED_RESTAURANTS,
    STAGED_RESTAURANT_VERSIONS,
    STAGED_COURIERS,
    STAGED_DELIVERIES,
)
MODEL_TABLES = (
    DIM_USERS,
    DIM_COURIERS,
    DIM_RESTAURANTS,
    DIM_PRODUCTS,
    DIM_TIMESTAMPS,
    DIM_ORDERS,
    DIM_DELIVERIES,
    FACT_SALES,
)
REPORT_TABLES = (SETTLEMENT, LEDGER)
ALL_TABLES = (*STAGING_TABLES, *MODEL_TABLES, *REPORT_TABLES)
WORKING_TABLES = (
    COURIER_LAST_SEEN,
    MENU_OBSERVATIONS,
    *REASSIGNMENT_TABLES.values(),
    *STALE_KEY_TABLES.values(),
)
