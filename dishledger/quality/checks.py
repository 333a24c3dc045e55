"""Pre-load data quality checks that find warehouse constraint violations in the source feeds.

`Table.upsert` applies the same four kinds of rule to each batch, and either fails or quarantines
the invalid rows. To reject invalid feeds before any table is written, call `validate_feeds`.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dishledger.functions.money import MONEY_TYPE, round_to_cents
from dishledger.functions.sql import literal
from dishledger.operators.conform import Field, conform_payloads
from dishledger.operators.constraints import (
    OnViolation,
    Rule,
    find_duplicate_keys,
    find_orphan_keys,
    not_negative,
    required,
    raise_on_violations,
    find_violations,
    within,
)
from dishledger.sources.courier_service import (
    courier_records,
    current_deliveries,
    delivery_records,
)
from dishledger.sources.documents import current_orders, latest_versions, menu_entries
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.sources.payments import (
    LINE_FIELDS,
    LINE_NUMERIC_FIELDS,
    current_lines,
    parse_payment_lines,
)
from dishledger.storage.spec import TableSpec
from dishledger.warehouse.layers import Warehouse
from dishledger.warehouse.tables import HIGHEST_RATE, LOWEST_RATE, in_accepted_years

# Fields required by the model, listed by their source names.
REQUIRED_ORDER_FIELDS = (
    "order_date",
    "final_status",
    "user_ref.id",
    "restaurant_ref.id",
)
REQUIRED_PAYLOAD_FIELDS = {
    "courier_feed": ("_id", "name"),
    "delivery_feed": (
        "delivery_id",
        "order_id",
        "courier_id",
        "address",
        "delivery_ts",
        "rate",
        "tip_sum",
    ),
}

# Output tables for the violations found by each check.
_LOCATION_COLUMNS = {
    "source_table": "string",
    "record_key": "string",
    "element_no": "int",
    "field_name": "string",
}
_DUPLICATE_KEY_COLUMNS = {
    "rule_name": "string",
    "first_key": "string",
    "second_key": "string",
}
_ORPHAN_KEY_COLUMNS = {"rule_name": "string", "missing_key": "string"}
MISSING_VALUES = TableSpec(
    "quality/missing_values", _LOCATION_COLUMNS, tuple(_LOCATION_COLUMNS)
)
VALUES_OUT_OF_RANGE = TableSpec(
    "quality/values_out_of_range",
    {**_LOCATION_COLUMNS, "bad_value": MONEY_TYPE},
    tuple(_LOCATION_COLUMNS),
)
DUPLICATE_KEYS = TableSpec(
    "quality/repeated_keys",
    {**_DUPLICATE_KEY_COLUMNS, "occurrences": "bigint"},
    tuple(_DUPLICATE_KEY_COLUMNS),
)
ORPHAN_REFERENCES = TableSpec(
    "quality/dangling_links",
    {**_ORPHAN_KEY_COLUMNS, "child_rows": "bigint"},
    tuple(_ORPHAN_KEY_COLUMNS),
)


def find_missing_values(feeds: Feeds) -> DataFrame:
    """Find null or missing required fields in the latest documents and in parseable JSON records.

    JSON fields are read as strings here, so a value of the wrong type still counts as present.
    """
    restaurants = latest_versions(feeds["restaurant_docs"])
    orders = latest_versions(feeds["order_docs"]).selectExpr(
        "object_id", *(f"{path} AS `{path}`" for path in REQUIRED_ORDER_FIELDS)
    )
    line_fields = [field.name for field in LINE_FIELDS]
    lines = parse_payment_lines(feeds["bonus_outbox"], list(map(Field, line_fields)))
    event_level_rule = Rule(
        "order_id", "is missing", "line_no = 1 AND order_key IS NULL"
    )
    line_position = "IF(field_name = 'order_id', 0, line_no)"
    violation_dfs = [
        _find_feed_violations(
            "user_docs",
            latest_versions(feeds["user_docs"]),
            required("name", "login"),
            "object_id",
        ),
        _find_feed_violations(
            "restaurant_docs", restaurants, required("name"), "object_id"
        ),
        _find_menu_violations(
            restaurants, required("menu.id", "menu.name", "menu.price")
        ),
        _find_feed_violations(
            "order_docs", orders, required(*REQUIRED_ORDER_FIELDS), "object_id"
        ),
        _find_feed_violations(
            "bonus_outbox",
            lines,
            [event_level_rule, *required(*line_fields)],
            "event_id",
            line_position,
        ),
    ]
    for feed, field_names in REQUIRED_PAYLOAD_FIELDS.items():
        records = conform_payloads(
            feeds[feed], "payload", list(map(Field, field_names))
        )
        violation_dfs.append(
            _find_feed_violations(feed, records, required(*field_names), "record_id")
        )
    return _union_all(violation_dfs).drop("bad_value")


def find_out_of_range_values(feeds: Feeds) -> DataFrame:
    """Find parseable years, ratings, counts and amounts outside the warehouse's accepted ranges."""
    orders = latest_versions(feeds["order_docs"])
    deliveries = delivery_records(feeds["delivery_feed"], "rate", "tip_sum")
    delivery_rules = [
        in_accepted_years("delivery_ts"),
        within("rate", LOWEST_RATE, HIGHEST_RATE),
        *not_negative("tip_sum"),
    ]
    lines = parse_payment_lines(feeds["bonus_outbox"], LINE_NUMERIC_FIELDS)
    line_rules = not_negative(*(field.name for field in LINE_NUMERIC_FIELDS))
    return _union_all(
        [
            _find_feed_violations(
                "order_docs", orders, [in_accepted_years("order_date")], "object_id"
            ),
            _find_menu_violations(
                latest_versions(feeds["restaurant_docs"]), not_negative("menu.price")
            ),
            _find_feed_violations(
                "delivery_feed", deliveries, delivery_rules, "record_id"
            ),
            _find_feed_violations(
                "bonus_outbox", lines, line_rules, "event_id", "line_no"
            ),
        ]
    )


def find_duplicate_business_keys(feeds: Feeds) -> DataFrame:
    """Find business keys that occur more than once and need deduplication before they are stored."""

    def select_keys(
        rule_name: str, df: DataFrame, first_key: str, second_key: str = "''"
    ) -> DataFrame:
        return df.selectExpr(
            f"{literal(rule_name)} AS rule_name",
            f"{first_key} AS first_key",
            f"{second_key} AS second_key",
        )

    all_keys = [
        select_keys("order_key", feeds["order_docs"], "object_id"),
        select_keys(
            "menu_product",
            menu_entries(latest_versions(feeds["restaurant_docs"])),
            "product_id",
        ),
        select_keys(
            "sale_line",
            parse_payment_lines(feeds["bonus_outbox"], [Field("product_id")]),
            "order_key",
            "product_id",
        ),
        select_keys(
            "delivery_id",
            conform_payloads(feeds["delivery_feed"], "payload", [Field("delivery_id")]),
            "delivery_id",
        ),
        select_keys("bonus_user", feeds["bonus_users"], "order_user_id"),
    ]
    return find_duplicate_keys(
        _union_all(all_keys), ["rule_name", "first_key", "second_key"]
    )


def find_orphan_references(feeds: Feeds) -> DataFrame:
    """Find foreign keys in current rows that match no parent version, even an outdated or invalid one.

    Rules are named `<child>_<parent>`. All rules are checked in a single join, which reads each
    child feed once.
    """

    def unpivot_foreign_keys(
        child: str, df: DataFrame, **foreign_keys: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{child}_{parent}', '{parent}', {column}"
            for parent, column in foreign_keys.items()
        )
        return df.selectExpr(
            f"stack({len(foreign_keys)}, {stack_args}) AS (rule_name, parent, missing_key)"
        )

    child_keys = [
        unpivot_foreign_keys(
            "order",
            current_orders(feeds["order_docs"]),
            user="user_id",
            restaurant="restaurant_id",
        ),
        unpivot_foreign_keys(
            "sale",
            current_lines(feeds["bonus_outbox"]),
            order="order_key",
            product="product_id",
        ),
        unpivot_foreign_keys(
            "delivery",
            current_deliveries(feeds["delivery_feed"], "order_key", "courier_id"),
            order="order_key",
            courier="courier_id",
        ),
        unpivot_foreign_keys("account", feeds["bonus_users"], user="order_user_id"),
    ]
    parent_ids = {
        "user": feeds["user_docs"].select("object_id"),
        "restaurant": feeds["restaurant_docs"].select("object_id"),
        "order": feeds["order_docs"].select("object_id"),
        "product": feeds["restaurant_docs"].selectExpr("explode(menu.id)"),
        "courier": courier_records(feeds["courier_feed"]).select("courier_id"),
    }
    parent_keys = [
        ids.toDF("missing_key").selectExpr("*", f"'{name}' AS parent")
        for name, ids in parent_ids.items()
    ]
    orphans = find_orphan_keys(
        _union_all(child_keys),
        _union_all(parent_keys),
        ["parent", "missing_key"],
        per=["rule_name"],
    )
    return orphans.select("rule_name", "missing_key", "child_rows")


def validate_feeds(feeds: Feeds) -> None:
    """Raise `ConstraintViolation` with sample rows on missing values, out-of-range values or orphan references."""
    raise_on_violations(find_missing_values(feeds), "required values are missing")
    raise_on_violations(find_out_of_range_values(feeds), "values are out of range")
    raise_on_violations(find_orphan_references(feeds), "parents are missing")


def _find_feed_violations(
    feed: str,
    df: DataFrame,
    rules: Sequence[Rule],
    record_key: str,
    position: str = "0",
) -> DataFrame:
    return find_violations(df, rules).selectExpr(
        f"{literal(feed)} AS source_table",
        f"CAST({record_key} AS string) AS record_key",
        f"{position} AS element_no",
        "field_name",
        f"{round_to_cents('bad_value')} AS bad_value",
    )


def _find_menu_violations(restaurants: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    column_mapping = {
        "product_id": "menu.id",
        "product_name": "menu.name",
        "product_price": "menu.price",
    }
    entries = menu_entries(restaurants).withColumnsRenamed(column_mapping)
    return _find_feed_violations(
        "restaurant_docs", entries, rules, "object_id", "menu_position"
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _handle_violations(
    violations: DataFrame, spec: TableSpec, on_violation: OnViolation
) -> DataFrame:
    """Upsert violations into a table and return its rows. In `STOP` mode, raise on any violation before writing."""
    if on_violation is OnViolation.STOP:
        raise_on_violations(violations, f"the feeds have {spec.short_name}")
    table = Warehouse.empty(violations.sparkSession).table(spec)
    table.upsert(violations, check_key=False)
    return table.read()


def check_not_null(
    spark: SparkSession, folder: str, on_violation: OnViolation = OnViolation.SET_ASIDE
) -> DataFrame:
    """Report missing required values in the records that the model would load."""
    return _handle_violations(
        find_missing_values(open_feeds(spark, folder)), MISSING_VALUES, on_violation
    )


def check_ranges(
    spark: SparkSession, folder: str, on_violation: OnViolation = OnViolation.SET_ASIDE
) -> DataFrame:
    """Report range violations, each with the invalid number or year."""
    return _handle_violations(
        find_out_of_range_values(open_feeds(spark, folder)),
        VALUES_OUT_OF_RANGE,
        on_violation,
    )


def check_unique(
    spark: SparkSession, folder: str, on_violation: OnViolation = OnViolation.SET_ASIDE
) -> DataFrame:
    """Report keys that would violate a unique constraint if loaded without deduplication."""
    return _handle_violations(
        find_duplicate_business_keys(open_feeds(spark, folder)),
        DUPLICATE_KEYS,
        on_violation,
    )


def check_references(
    spark: SparkSession, folder: str, on_violation: OnViolation = OnViolation.SET_ASIDE
) -> DataFrame:
    """Report foreign keys that never appear in the parent feed, with the number of referencing rows."""
    return _handle_violations(
        find_orphan_references(open_feeds(spark, folder)),
        ORPHAN_REFERENCES,
        on_violation,
    )
