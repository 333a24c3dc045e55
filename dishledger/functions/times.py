"""Date and time arithmetic for timestamps without a time zone.

`date_trunc`, `date_format` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from dishledger.functions.sql import literal

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

_EPOCH = literal(datetime(1970, 1, 1))


def interval(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL {duration // MICROSECOND} MICROSECOND"


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds from `start` to `end`; negative if `end` is earlier."""
    return f"((({end}) - ({start})) div {interval(MICROSECOND)})"


def epoch_micros(ts: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, ts)


def micros_of(value: date | datetime) -> int:
    """Compute `epoch_micros` for a Python datetime, or for a date at midnight."""
    timestamp = (
        value
        if isinstance(value, datetime)
        else datetime.combine(value, datetime.min.time())
    )
    return (timestamp - datetime(1970, 1, 1)) // MICROSECOND


def floor_time(ts: str, step: timedelta) -> str:
    """Round a timestamp down to a multiple of `step` since the epoch."""
    return f"(({ts}) - pmod({epoch_micros(ts)}, {step // MICROSECOND}) * {interval(MICROSECOND)})"


def truncate_to_seconds(ts: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return floor_time(ts, SECOND)


def day_of(ts: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({ts} AS date)"


def month_start(ts: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({day_of(ts)}, 'MONTH')"


def month_number(ts: str) -> str:
    """Compute a month index that increases by one per calendar month."""
    return f"(year({ts}) * 12 + month({ts}))"


def time_of_day(ts: str) -> str:
    """Format the time of day as `HH:mm:ss.SSSSSS`."""
    time_part = f"substring_index(CAST({ts} AS string), ' ', -1)"
    return f"concat(left({time_part}, 8), '.', rpad(substr({time_part}, 10), 6, '0'))"


def calendar_parts(ts: str) -> dict[str, str]:
    """Return expressions for a timestamp's calendar fields, keyed by column name."""
    return {
        "year": f"CAST(year({ts}) AS smallint)",
        "month": f"CAST(month({ts}) AS smallint)",
        "day": f"CAST(day({ts}) AS smallint)",
        "time": time_of_day(ts),
        "date": day_of(ts),
    }


def previous_month(day: date) -> date:
    """Return the first day of the previous month, relative to `day`."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)


def next_month(day: date) -> date:
    """Return the first day of the next month, relative to `day`."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)


def in_months(ts: str, months: Sequence[date], micros_column: str | None = None) -> str:
    """Build a predicate matching timestamps in any of `months`, each given by its first day.

    Spark's Parquet reader cannot push down filters on `timestamp_ntz`. To enable data skipping,
    pass a `micros_column` that holds the `epoch_micros` of the same timestamp.
    """
    if not months:
        return "false"
    month_filter = f"{month_start(ts)} IN ({', '.join(map(literal, months))})"
    start = micros_of(min(months))
    end = micros_of(next_month(max(months)))
    return (
        f"({micros_column} >= {start} AND {micros_column} < {end} AND {month_filter})"
        if micros_column
        else f"({month_filter})"
    )
