"""Customer cohort retention and identity resolution across accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import total
from dishledger.functions.times import month_number, month_start
from dishledger.operators.components import connected_components
from dishledger.operators.constraints import build_validity_condition, required
from dishledger.operators.lookup import lookup
from dishledger.sources.courier_service import current_deliveries
from dishledger.sources.documents import closed_orders, current_orders, latest_versions
from dishledger.sources.feeds import Feeds, open_feeds
from dishledger.storage.scratch import materialize
from dishledger.warehouse.tables import in_accepted_years


def build_monthly_cohorts(orders: DataFrame) -> DataFrame:
    """Compute active users, orders, revenue and retention by first-order month and month offset."""
    user_months = (
        orders.filter(
            build_validity_condition(
                [*required("user_id", "order_date"), in_accepted_years("order_date")]
            )
        )
        .groupBy("user_id", F.expr(f"{month_start('order_date')} AS active_month"))
        .agg(F.expr("count(*) AS orders"), F.expr("sum(cost) AS cost"))
    )
    # Both windows process one row per month, regardless of how many orders a user or cohort has.
    month_offset = f"{month_number('active_month')} - {month_number('cohort_month')} AS month_offset"
    return (
        user_months.selectExpr(
            "*", "min(active_month) OVER (PARTITION BY user_id) AS cohort_month"
        )
        .groupBy("cohort_month", F.expr(month_offset))
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("sum(orders) AS orders_count"),
            F.expr(f"{total('cost')} AS revenue"),
        )
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_users"
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )


def group_linked_accounts(feeds: Feeds) -> DataFrame:
    """Assign each user to a connected component of accounts linked by shared logins or addresses."""
    users = latest_versions(feeds["user_docs"]).selectExpr(
        "object_id AS user_id", "login"
    )
    deliveries = current_deliveries(feeds["delivery_feed"], "order_key", "address")
    order_users = current_orders(feeds["order_docs"]).select("order_key", "user_id")
    addresses = lookup(deliveries, order_users, ["order_key"], "inner").selectExpr(
        "user_id", "'address' AS kind", "lower(trim(address)) AS trait"
    )
    logins = users.selectExpr(
        "user_id", "'login' AS kind", "lower(trim(login)) AS trait"
    )
    known_user_addresses = lookup(addresses.distinct(), users, ["user_id"], "left_semi")
    match_keys = materialize(
        known_user_addresses.unionByName(logins).filter("trait != ''")
    )
    # Link users who share a match key to its smallest user id, which connects them all with one edge each.
    hubs = match_keys.groupBy("kind", "trait").agg(
        F.expr("min(user_id) AS other"), F.expr("count(*) AS holders")
    )
    edges = lookup(match_keys, hubs.filter("holders > 1"), ["kind", "trait"], "inner")
    components = connected_components(edges.selectExpr("user_id AS node", "other"))
    non_root_counts = components.groupBy(F.expr("root AS group_id")).agg(
        F.expr("count(*) AS followers")
    )
    members = users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    ).selectExpr("user_id", "coalesce(root, user_id) AS group_id")
    return lookup(members, non_root_counts, ["group_id"]).selectExpr(
        "user_id", "group_id", "1 + coalesce(followers, 0) AS group_size"
    )


def customer_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Return monthly retention for cohorts defined by the month of each user's first closed order."""
    return build_monthly_cohorts(
        closed_orders(open_feeds(spark, feeds_dir)["order_docs"])
    )


def linked_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Group accounts that likely belong to the same person, to detect sign-up bonus abuse."""
    return group_linked_accounts(open_feeds(spark, feeds_dir))
