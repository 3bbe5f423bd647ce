"""SQL expressions for date arithmetic on timezone-naive timestamps.

Truncation goes through ``DATE`` because ``date_trunc`` would convert to the session time zone.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime, time

from quilltally.functions.expressions import literal, is_in, value_if, map_values
from quilltally.periods import DAILY, PERIOD_LABELS, MONTHLY, SUNDAY, WEEKLY, Period

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def midnight_literal(day: date) -> str:
    """Return a timestamp literal for 00:00 on the given date."""
    return literal(datetime.combine(day, time.min))


def to_midnight(date_expr: str) -> str:
    """Cast a date expression to a timestamp at 00:00."""
    return f"CAST({date_expr} AS TIMESTAMP_NTZ)"


def trunc_to_week(timestamp: str) -> str:
    """Truncate a date or timestamp to the Monday on or before it."""
    return f"trunc(date({timestamp}), 'week')"


def trunc_to_month(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def to_time_slot(timestamp: str) -> str:
    """Convert a timestamp to its slot index, matching :func:`quilltally.periods.time_slot`."""
    date_expr = f"date({timestamp})"
    return f"(2 * unix_date({date_expr}) + IF({timestamp} = {to_midnight(date_expr)}, 0, 1))"


def epoch_ms_to_date(epoch_ms: str) -> str:
    """Convert Unix epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(int(floor(({epoch_ms}) / {DAY_MS})))"


def is_within_period(timestamp: str, period: Period) -> str:
    """Build a predicate for timestamps within ``period``, inclusive. Nulls never match."""
    return f"({timestamp} >= {literal(period.start)} AND {timestamp} <= {literal(period.end)})"


def matches_any_period(periods: Sequence[Period]) -> str:
    """Build a predicate for rows whose ``as_of`` and ``days`` match any of ``periods``."""
    dates_by_length = defaultdict(list)
    for period in periods:
        dates_by_length[period.days].append(period.as_of)
    return " OR ".join(
        f"(days = {days} AND {is_in('as_of', dates)})"
        for days, dates in dates_by_length.items()
    )


def due_period_lengths(as_of: str) -> str:
    """Return the period lengths due on a date, matching :func:`quilltally.periods.due_periods`."""
    weekly = value_if(f"weekday({as_of}) + 1 = {SUNDAY}", str(WEEKLY))
    monthly = value_if(f"day({as_of}) = 1", str(MONTHLY))
    return f"array_compact(array({DAILY}, {weekly}, {monthly}))"


def period_label(days: str) -> str:
    """Map scheduled period lengths to 'Daily', 'Weekly' or 'Monthly', and all others to ''."""
    return f"coalesce({map_values(days, PERIOD_LABELS)}, '')"


def format_duration(duration_ms: str) -> str:
    """Format a duration as ``HH:MM:SS``, truncating toward zero.

    Hours do not wrap at 24, and null input returns null.
    """
    ms = f"({duration_ms})"
    parts = f"{ms} div {HOUR_MS}, {ms} div {MINUTE_MS} % 60, {ms} div {SECOND_MS} % 60"
    return f"IF({ms} IS NULL, NULL, format_string('%02d:%02d:%02d', {parts}))"
