"""Anomaly detection that flags payouts for manual review before payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.functions.money import round_to_cents
from dishledger.learning.store import ModelFolder
from dishledger.operators.constraints import IS_FLAGGED, REASON_COLUMN, flag_violations
from dishledger.operators.lookup import lookup
from dishledger.operators.merge import top_per_key
from dishledger.reports.ledger import monthly_ledger
from dishledger.reports.payouts import PAYOUT_KEY, as_payouts
from dishledger.reports.settlement import daily_settlement
from dishledger.sources.feeds import open_feeds
from dishledger.storage.scratch import materialize
from dishledger.warehouse.star import FeedStarSchema, Star
from dishledger.warehouse.tables import LEDGER, SETTLEMENT

# Minimum absolute robust z-score for a payout to be flagged as anomalous.
ANOMALY_THRESHOLD = 4.0
# Each payee's spread is shrunk towards the pooled spread, which has the weight of this many rows.
POOLED_ROWS = 10
# Lower bound on the spread, so relative differences of about this size are never flagged, even for stable payees.
MIN_SCALE = 0.05
# Ratio of standard deviation to mean absolute deviation for a normal distribution.
_DEVIATION_TO_SIGMA = 1.2533

_PAYEE_KEY = ["report", "measure", "payee_id"]
_PERIOD_KEY = ["report", "measure", "period_start"]


def get_all_payouts(star: Star) -> DataFrame:
    """Return all daily settlement and monthly ledger payouts, with a `reason` for those that fail validation."""
    settlement = flag_violations(daily_settlement(star), SETTLEMENT.rules)
    return as_payouts(
        settlement, flag_violations(monthly_ledger(star), LEDGER.rules), REASON_COLUMN
    )


def fit_payout_baselines(payouts: DataFrame, model_folder: ModelFolder) -> None:
    """Fit and save each payee's baseline level and spread, plus a per-period shift shared by all payees.

    Both the reward and the reward per order are modelled on a log scale. Levels and shifts use
    medians for robustness to outliers. The shifts account for weekends and partial months.
    """
    measures = _unpivot_measures(payouts.filter(f"NOT {IS_FLAGGED}"))
    # Each payee has one row per day or month, so the window partitions stay small.
    with_baseline = materialize(
        measures.selectExpr(
            "*", f"median(value) OVER (PARTITION BY {', '.join(_PAYEE_KEY)}) AS level"
        )
    )
    shift_expr = f"approx_percentile(value - level, 0.5) * count(*) / (count(*) + {POOLED_ROWS}) AS shift"
    period_shifts = model_folder.save_table(
        "periods", with_baseline.groupBy(*_PERIOD_KEY).agg(F.expr(shift_expr))
    )
    payee_stats = materialize(
        lookup(with_baseline, period_shifts, _PERIOD_KEY)
        .groupBy(*_PAYEE_KEY, "level")
        .agg(
            F.expr("sum(abs(value - level - shift)) AS deviation"),
            F.expr("count(*) - 1 AS freedom"),
        )
    )
    pooled_stats = payee_stats.groupBy("report", "measure").agg(
        F.expr("try_divide(sum(deviation), sum(freedom)) AS pooled")
    )
    smoothed_sigma = f"{_DEVIATION_TO_SIGMA} * (deviation + {POOLED_ROWS} * pooled) / (freedom + {POOLED_ROWS})"
    spread_expr = f"greatest({smoothed_sigma}, {MIN_SCALE}) AS spread"
    model_folder.save_table(
        "payees",
        lookup(payee_stats, pooled_stats, ["report", "measure"]).selectExpr(
            *_PAYEE_KEY, "level", spread_expr
        ),
    )


def detect_anomalous_payouts(
    payouts: DataFrame, model_folder: ModelFolder, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return payouts that fail validation or are outliers for their payee, each with its most anomalous measure."""
    with_baseline = lookup(
        lookup(_unpivot_measures(payouts), model_folder.table("payees"), _PAYEE_KEY),
        model_folder.table("periods"),
        _PERIOD_KEY,
    )
    expected_expr = "(level + coalesce(shift, 0))"
    scored = with_baseline.selectExpr(
        "*", f"{expected_expr} AS usual", f"(value - {expected_expr}) / spread AS score"
    )
    flagged = scored.filter(f"{IS_FLAGGED} OR abs(score) >= {threshold}")
    return top_per_key(
        flagged, PAYOUT_KEY, "abs(score) DESC, measure", 1, "place"
    ).selectExpr(
        *PAYOUT_KEY,
        "payee_name",
        "orders_count",
        "reward_sum",
        "measure",
        f"{round_to_cents('amount')} AS amount",
        f"{round_to_cents('expm1(usual)')} AS usual_amount",
        "round(score, 2) AS score",
        f"coalesce({REASON_COLUMN}, concat(measure, ' is unusually ', IF(score > 0, 'high', 'low'))) AS reason",
    )


def _unpivot_measures(payouts: DataFrame) -> DataFrame:
    stack_expr = "stack(2, 'reward', double(reward_sum), 'reward_per_order', double(reward_sum) / orders_count)"
    return payouts.selectExpr("*", f"{stack_expr} AS (measure, amount)").selectExpr(
        "*", "log1p(amount) AS value"
    )


def payout_anomalies(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save payout baselines for all restaurants and couriers, then return the payouts to review."""
    payouts = materialize(get_all_payouts(FeedStarSchema(open_feeds(spark, folder))))
    model_folder = ModelFolder.at(spark, model_path)
    fit_payout_baselines(payouts, model_folder)
    return detect_anomalous_payouts(payouts, model_folder)
