"""Report periods and the reporting schedule."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

DAILY, WEEKLY, MONTHLY = 1, 7, 30
PERIOD_LABELS = {DAILY: "Daily", WEEKLY: "Weekly", MONTHLY: "Monthly"}

# The columns that identify a period in every report table
PERIOD_KEY = ("as_of", "days")

EPOCH = date(1970, 1, 1)
SUNDAY = 7
MAX_DAYS = 2**31 - 1


@dataclass(frozen=True, order=True)
class Period:
    """A report period of ``days`` days ending at 00:00 on ``as_of``.

    Both bounds are inclusive, so a row at exactly 00:00 appears in two consecutive daily reports.
    With ``closed=False`` the upper bound is exclusive.
    """

    as_of: date
    days: int
    closed: bool = True

    def __post_init__(self) -> None:
        if not isinstance(self.as_of, date) or isinstance(self.as_of, datetime):
            raise ValueError(f"as_of must be a date without a time, got {self.as_of!r}")
        is_integer = isinstance(self.days, int) and not isinstance(self.days, bool)
        if not is_integer or not 1 <= self.days <= MAX_DAYS:
            raise ValueError(
                f"days must be a whole number from 1 to {MAX_DAYS}, got {self.days!r}"
            )

    @property
    def first_day(self) -> date:
        return date.fromordinal(max(self.as_of.toordinal() - self.days, 1))

    @property
    def start(self) -> datetime:
        """The inclusive start timestamp."""
        return datetime.combine(self.first_day, time.min)

    @property
    def end(self) -> datetime:
        """The inclusive end timestamp."""
        midnight = datetime.combine(self.as_of, time.min)
        return midnight if self.closed else midnight - timedelta(microseconds=1)


def time_slot(timestamp: datetime) -> int:
    """Return the slot index of a timestamp.

    Periods begin and end at midnight, so only the date matters, and whether it is exactly 00:00.
    Each day therefore has two slots: an even one for midnight and an odd one for the rest.
    Facts can be pre-aggregated by slot, and a period is a range of slots.
    """
    return 2 * (timestamp.date() - EPOCH).days + (timestamp.time() != time.min)


def dates_between(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the last date, {last}, lies before the first, {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def due_periods(first: date, last: date) -> list[Period]:
    """Return the periods due in the date range: daily, weekly on Sundays, monthly on the 1st."""
    periods = []
    for as_of in dates_between(first, last):
        periods.append(Period(as_of, DAILY))
        if as_of.isoweekday() == SUNDAY:
            periods.append(Period(as_of, WEEKLY))
        if as_of.day == 1:
            periods.append(Period(as_of, MONTHLY))
    return periods


def all_periods(first: date, last: date) -> list[Period]:
    """Return the daily, weekly and monthly periods ending on each date, whether due or not."""
    return [
        Period(as_of, days)
        for as_of in dates_between(first, last)
        for days in PERIOD_LABELS
    ]


def full_day_period(first: date, last: date) -> Period:
    """Return the period from 00:00 on ``first`` to the end of ``last``."""
    return Period(
        last + timedelta(days=1), len(dates_between(first, last)), closed=False
    )


def enclosing_period(periods: Sequence[Period]) -> Period:
    """Return the shortest closed period that contains all ``periods``."""
    max_as_of = max(period.as_of for period in periods)
    return Period(
        max_as_of, (max_as_of - min(period.first_day for period in periods)).days
    )
