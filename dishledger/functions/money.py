"""Exact decimal arithmetic for monetary amounts, which are rounded only when stored."""

MONEY_TYPE = "decimal(14,2)"
MONEY_SUM_TYPE = "decimal(18,2)"


def round_to_cents(amount: str, data_type: str = MONEY_TYPE) -> str:
    """Round `amount` to cents, half away from zero; null if it overflows `data_type`."""
    return f"try_cast({amount} AS {data_type})"


def total(amount: str) -> str:
    """Build an aggregate expression for the exact sum of `amount`, or 0 if there are no values."""
    return round_to_cents(f"coalesce(sum({amount}), 0)", MONEY_SUM_TYPE)


def clamp_min(amount: str, minimum: str) -> str:
    """Apply a lower bound to `amount`. Unlike `greatest`, this preserves nulls, so a missing amount is not paid."""
    return f"IF({amount} < {minimum}, {minimum}, {amount})"
