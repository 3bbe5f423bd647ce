from datetime import date, datetime, time, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quilltally.periods import (
    Period,
    due_periods,
    time_slot,
    enclosing_period,
    full_day_period,
)

DATES = st.dates(date(1960, 1, 1), date(2060, 1, 1))
PERIODS = st.builds(Period, DATES, st.integers(1, 40), st.booleans())


@pytest.mark.parametrize("days", [0, -7, 7.0, "7", None, True, 2**31])
def test_period_rejects_invalid_length(days):
    with pytest.raises(ValueError, match="days"):
        Period(date(2024, 1, 8), days)


@pytest.mark.parametrize("as_of", ["2024-01-08", datetime(2024, 1, 8, 12), None])
def test_period_rejects_non_date_as_of(as_of):
    with pytest.raises(ValueError, match="as_of"):
        Period(as_of, 7)


def test_period_start_is_clamped_to_min_date():
    assert Period(date(2024, 1, 8), 2**31 - 1).first_day == date.min


def test_weekly_reports_are_due_on_sunday_and_monthly_on_first_of_month():
    periods = due_periods(date(2023, 9, 30), date(2023, 10, 2))
    assert [(period.as_of.day, period.days) for period in periods] == [
        (30, 1),
        (1, 1),
        (1, 7),
        (1, 30),
        (2, 1),
    ]


def test_due_periods_rejects_reversed_range():
    with pytest.raises(ValueError, match="before the first"):
        due_periods(date(2024, 1, 2), date(2024, 1, 1))


def test_full_day_period_includes_entire_last_day():
    period = full_day_period(date(2024, 1, 1), date(2024, 1, 3))
    assert period.start == datetime(2024, 1, 1)
    assert period.end == datetime.combine(date(2024, 1, 3), time.max)


@given(PERIODS, st.integers(-42, 2), st.sampled_from([-1, 0, 1, 10**9]))
def test_slot_range_check_matches_timestamp_range_check(period, days, microseconds):
    timestamp = datetime.combine(period.as_of, time.min) + timedelta(
        days, microseconds=microseconds
    )
    in_slot_range = (
        time_slot(period.start) <= time_slot(timestamp) <= time_slot(period.end)
    )
    assert in_slot_range == (period.start <= timestamp <= period.end)


@given(st.lists(PERIODS, min_size=1))
def test_enclosing_period_covers_all_periods(periods):
    span = enclosing_period(periods)
    assert span.start == min(period.start for period in periods)
    assert span.end >= max(period.end for period in periods)
