"""Input feeds from the order system, the bonus system and the courier service.

Jobs take their input as `Feeds`, a mapping from feed name to DataFrame. `open_feeds` builds one
from a folder of Parquet extracts; a plain dict of DataFrames from any other reader also works.
"""

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.money import MONEY_TYPE
from dishledger.functions.sql import to_ddl, literal
from dishledger.session import configure

Feeds = Mapping[str, DataFrame]

# Default cutoff timestamp at which the built-in jobs split history.
CUT_OFF = datetime(2024, 2, 15)

_DOCUMENT = {"object_id": "string", "update_ts": "timestamp_ntz"}
_RECEIVED_RECORD = {
    "record_id": "bigint",
    "fetched_ts": "timestamp_ntz",
    "payload": "string",
}

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "user_docs": {**_DOCUMENT, "name": "string", "login": "string"},
    "restaurant_docs": {
        **_DOCUMENT,
        "name": "string",
        "menu": f"array<struct<id: string, name: string, price: {MONEY_TYPE}, category: string>>",
    },
    "order_docs": {
        **_DOCUMENT,
        "order_date": "timestamp_ntz",
        "final_status": "string",
        "user_ref": "struct<id: string>",
        "restaurant_ref": "struct<id: string>",
        "cost": MONEY_TYPE,
        "order_items": f"array<struct<id: string, name: string, price: {MONEY_TYPE}, quantity: int>>",
        "note": "string",
    },
    "bonus_outbox": {
        "id": "bigint",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
        "event_value": "string",
    },
    "bonus_ranks": {
        "id": "bigint",
        "name": "string",
        "bonus_percent": "decimal(19,5)",
        "min_payment_threshold": "decimal(19,5)",
    },
    "bonus_users": {"id": "bigint", "order_user_id": "string"},
    "courier_feed": _RECEIVED_RECORD,
    "delivery_feed": _RECEIVED_RECORD,
}

# Feeds with JSON payloads, mapped to their id, timestamp and payload columns.
JSON_FEEDS = {
    "bonus_outbox": ("id", "event_ts", "event_value"),
    "courier_feed": ("record_id", "fetched_ts", "payload"),
    "delivery_feed": ("record_id", "fetched_ts", "payload"),
}


class LazyFeeds(Mapping[str, DataFrame]):
    """Feeds opened on first access, so a job depends only on the ones it reads."""

    def __init__(self, open_feed: Callable[[str], DataFrame]):
        self._open_feed = cache(open_feed)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        return self._open_feed(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def open_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Lazily read each feed from `<folder>/<name>.parquet` with its declared schema."""
    configure(spark)
    return LazyFeeds(
        lambda name: spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
            f"{folder}/{name}.parquet"
        )
    )


def read_saved_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cursor table exported from a running warehouse, stored alongside the feeds."""
    return spark.read.schema("workflow_key string, workflow_settings string").parquet(
        f"{folder}/saved_cursors.parquet"
    )


def feeds_as_of(feeds: Feeds, cutoff: datetime) -> Feeds:
    """Return a point-in-time view of the feeds as of `cutoff`.

    The outbox is written in id order, so its snapshot ends just before the first event after the
    cutoff. Events with higher ids had not been committed yet, even if their timestamps are older.
    """
    cutoff_literal = literal(cutoff)

    def get_snapshot(name: str) -> DataFrame:
        df = feeds[name]
        if name == "bonus_outbox":
            first_excluded_id = (
                df.filter(f"event_ts > {cutoff_literal}")
                .selectExpr("min(id)")
                .first()[0]
            )
            return (
                df
                if first_excluded_id is None
                else df.filter(f"id < {first_excluded_id}")
            )
        arrival_column = next(
            (
                column
                for column in ("update_ts", "fetched_ts")
                if column in SCHEMAS[name]
            ),
            None,
        )
        return (
            df.filter(f"{arrival_column} <= {cutoff_literal}") if arrival_column else df
        )

    return LazyFeeds(get_snapshot)
