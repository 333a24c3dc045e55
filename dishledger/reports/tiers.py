"""Courier pay tiers: the monthly mean rating determines the courier's share of each amount and the minimum pay."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from dishledger.functions.money import clamp_min
from dishledger.functions.sql import literal


@dataclass(frozen=True)
class Tier:
    """Pay terms for couriers whose mean rating is at least `from_rating` and below the next tier's threshold."""

    from_rating: Decimal
    share: Decimal
    minimum: Decimal

    def pay(self, amount: str) -> str:
        """Build the SQL expression for the unrounded pay on an amount."""
        return clamp_min(f"{amount} * {literal(self.share)}", literal(self.minimum))

    def is_raised(self, amount: str) -> str:
        """Build a SQL predicate that is true when the share of the amount is below the minimum pay."""
        return f"{amount} * {literal(self.share)} < {literal(self.minimum)}"


# Current pay tiers in ascending order: mean rating threshold, share of the amount, minimum pay.
TIERS = (
    Tier(Decimal("0"), Decimal("0.05"), Decimal("100")),
    Tier(Decimal("4"), Decimal("0.07"), Decimal("150")),
    Tier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
    Tier(Decimal("4.9"), Decimal("0.10"), Decimal("200")),
)
# The share of a tip paid to the courier. The rest covers payment processing costs.
TIP_SHARE = Decimal("0.95")


def tier_number(
    rating_sum: str, rating_count: str, tiers: Sequence[Tier] = TIERS
) -> str:
    """Build the SQL expression for the 1-based tier number from a rating sum and count.

    Compares sums rather than means: Spark's average of decimals keeps four places, which would round
    4.89996 up into the tier that starts at 4.9.
    """
    if not tiers or any(
        low.from_rating >= high.from_rating for low, high in pairwise(tiers)
    ):
        raise ValueError("tiers must be listed by rising rating")
    threshold_flags = [
        f"IF({rating_sum} >= {literal(tier.from_rating)} * {rating_count}, 1, 0)"
        for tier in tiers[1:]
    ]
    return f"({' + '.join(['1', *threshold_flags])})"


def mean_rating(rating_sum: str, rating_count: str) -> str:
    """Build the SQL expression for the stored mean rating, rounded half up to two decimal places."""
    return f"CAST(CAST({rating_sum} AS decimal(20,0)) / {rating_count} AS decimal(3,2))"


def for_tier(tier_expr: str, template: str, tiers: Sequence[Tier] = TIERS) -> str:
    """Build a CASE expression on `tier_expr`, substituting each tier number for `{}` in `template`."""
    cases = " ".join(
        f"WHEN {number} THEN {template.format(number)}"
        for number in range(1, len(tiers) + 1)
    )
    return f"CASE {tier_expr} {cases} END"
