"""Builders for small test feeds. All people, places and amounts in the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishledger.functions.sql import to_ddl
from dishledger.sources.feeds import SCHEMAS, Feeds, LazyFeeds

at = datetime.fromisoformat


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_feeds(spark: SparkSession, **rows: Sequence[Sequence]) -> Feeds:
    """Build feeds from rows keyed by feed name. Unspecified feeds are empty."""
    return LazyFeeds(
        lambda name: make_df(spark, to_ddl(SCHEMAS[name]), rows.get(name, []))
    )


def write_feeds(folder: Path, **rows: Sequence[Sequence]) -> str:
    """Write one Parquet file per feed and return the folder path. Unspecified feeds are empty."""
    schemas = {name: to_ddl(columns) for name, columns in SCHEMAS.items()}
    for name, schema in {
        **schemas,
        "saved_cursors": "workflow_key string, workflow_settings string",
    }.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_decimals(*amounts: str | None) -> tuple[Decimal | None, ...]:
    return tuple(amount and Decimal(amount) for amount in amounts)


def make_user(user_id, ts="2024-01-01", name="Ann", login="ann"):
    return user_id, at(ts), name, login


def make_restaurant(restaurant_id, ts="2024-01-01", name="Soups", **prices):
    menu = [
        {"id": key, "name": key.upper(), "price": price and Decimal(price)}
        for key, price in prices.items()
    ]
    return restaurant_id, at(ts), name, menu


def make_order(
    order_key,
    placed_at,
    user_id="u1",
    restaurant_id="r1",
    status="CLOSED",
    ts=None,
    cost=None,
):
    parent_refs = {"id": user_id}, {"id": restaurant_id}
    return (
        order_key,
        at(ts or placed_at),
        placed_at and at(placed_at),
        status,
        *parent_refs,
        cost and Decimal(cost),
        [],
        None,
    )


def make_payment_line(product_id, price, quantity=1, paid=0, granted=0):
    measures = {"price": price, "quantity": quantity, "product_cost": price * quantity}
    return {
        "product_id": product_id,
        **measures,
        "bonus_payment": paid,
        "bonus_grant": granted,
    }


def make_payment_event(event_id, ts, order_key, *lines):
    return (
        event_id,
        at(ts),
        "payment",
        json.dumps({"order_id": order_key, "product_payments": lines}),
    )


def make_courier(record_id, courier_id, name="Kim", ts="2024-01-01"):
    return record_id, at(ts), json.dumps({"_id": courier_id, "name": name})


def make_delivery(
    record_id,
    delivery_id,
    ts,
    order_key="o1",
    courier_id="c1",
    rate=5,
    tip=0,
    address="Elm 1",
    fetched=None,
):
    ids = {"delivery_id": delivery_id, "order_id": order_key, "courier_id": courier_id}
    attributes = {"address": address, "delivery_ts": ts, "rate": rate, "tip_sum": tip}
    return record_id, at(fetched or ts), json.dumps(ids | attributes)


# Four orders whose expected settlement and ledger can be calculated by hand.
FOUR_ORDERS = {
    "user_docs": [make_user("u1"), make_user("u2")],
    "restaurant_docs": [
        make_restaurant("r1", p1="100", p2="5000"),
        make_restaurant("r2", name="Pies", p3="10.02"),
    ],
    "order_docs": [
        make_order("o1", "2024-01-10 12:00:00"),
        make_order("o2", "2024-01-10 18:00:00", "u2", status="closed"),
        make_order("o3", "2024-01-31 23:59:59", "u1", "r2"),
        make_order("o4", "2024-02-01 00:00:00", "u2", "r2", status="CANCELLED"),
    ],
    "bonus_outbox": [
        make_payment_event(
            1,
            "2024-01-10 12:00:00",
            "o1",
            make_payment_line("p1", 100, 2, paid=20, granted=10),
            make_payment_line("p2", 5000, granted=250),
        ),
        make_payment_event(
            2, "2024-01-10 18:00:00", "o2", make_payment_line("p1", 100, granted=5)
        ),
        make_payment_event(
            3, "2024-01-31 23:59:59", "o3", make_payment_line("p3", 10.02)
        ),
    ],
    "courier_feed": [make_courier(1, "c1"), make_courier(2, "c2", "Lee")],
    "delivery_feed": [
        make_delivery(1, "d1", "2024-01-10 12:45:00", "o1", "c1", rate=5, tip=100),
        make_delivery(2, "d2", "2024-01-10 18:45:00", "o2", "c1", rate=2),
        make_delivery(3, "d3", "2024-02-01 00:44:59", "o3", "c2", rate=5, tip=10),
        make_delivery(4, "d4", "2024-02-01 00:45:00", "o4", "c2", rate=4),
    ],
}
