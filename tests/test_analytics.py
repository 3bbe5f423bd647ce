"""Edge-case tests for the analytics jobs, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from quilltally.functions.times import DAY_MS, HOUR_MS
from quilltally.plans.accounts.engagement import compute_growth_accounting
from quilltally.plans.accounts.funnel import build_registration_funnel
from quilltally.plans.accounts.sessions import sessionise_actions
from quilltally.plans.capacity.occupancy import (
    compute_daily_occupancy,
    compute_daily_peak_concurrency,
)
from quilltally.plans.documents.recognition import compute_page_coverage
from quilltally.plans.documents.uploads import attribute_pages_to_jobs
from quilltally.plans.jobs.consumers import compute_usage_concentration
from quilltally.plans.jobs.sequences import find_failure_recoveries
from quilltally.plans.loading.history import build_state_intervals
from tests.support import collect_sorted_rows, make_source_df


@pytest.fixture
def table(spark):
    """Return a factory that builds a source DataFrame from column names, rows and shared values."""

    def make_table(name, columns, *rows, **shared_values):
        records = [
            {**shared_values, **dict(zip(columns.split(), row, strict=True))}
            for row in rows
        ]
        return make_source_df(spark, name, records)

    return make_table


def test_session_spans_midnight_and_gap_equal_to_timeout(table):
    times = [
        *["2024-01-01 23:50"] * 2,
        "2024-01-02 00:15",
        "2024-01-02 00:40:00.000001",
    ]
    actions = table("actions", "time", *zip(times), user_id=1, type_id=1)
    assert collect_sorted_rows(
        sessionise_actions(actions, pause_minutes=25), "session_end", "n_actions"
    ) == [
        (datetime(2024, 1, 2, 0, 15), 3),
        (datetime(2024, 1, 2, 0, 40, 0, 1), 1),
    ]


def test_user_counts_as_lapsed_in_inactive_week_then_as_returned(table):
    logins = [
        (1, "2024-01-07"),
        (1, "2024-01-08"),
        (2, "2024-01-14"),
        (1, "2024-01-22"),
    ]
    growth = compute_growth_accounting(
        table("actions", "user_id time", *logins, type_id=2)
    )
    assert collect_sorted_rows(
        growth, "week", "active", "first_time", "retained", "returned", "lapsed"
    ) == [
        (date(2024, 1, 1), 1, 1, 0, 0, 0),
        (date(2024, 1, 8), 2, 1, 1, 0, 0),
        (date(2024, 1, 15), 0, 0, 0, 0, 2),
        (date(2024, 1, 22), 1, 0, 0, 1, 0),
    ]


def test_funnel_matches_jobs_from_each_accounts_login_when_user_name_is_shared(table):
    users = table(
        "users", "user_id", *zip(range(1, 6)), user_name="ann", created="2024-01-02"
    )
    logins = ["2024-01-01", "2024-01-10", "2024-01-11", "2024-01-15", "2024-01-21"]
    upload = ("Create Document", None)
    recognition = (None, "CITlabHtrAppModule")
    jobs = table(
        "jobs",
        "started type module_name",
        ("2024-01-10", *upload),
        ("2024-01-12", *recognition),
        ("2024-01-13", *upload),
        ("2024-01-14", "Export Document", None),
        ("2024-01-16", *recognition),
        ("2024-01-20", *upload),
        userid="ann",
    )
    actions = table("actions", "user_id time", *enumerate(logins, start=1), type_id=2)
    assert collect_sorted_rows(build_registration_funnel(users, actions, jobs)) == [
        (date(2024, 1, 1), 5, 4, 3, 2, 1)
    ]


def test_failures_share_next_recovery_and_count_only_failures_before_it(table):
    states = [
        "FAILED",
        "CANCELED",
        "FAILED",
        "FINISHED",
        "FINISHED",
        "FAILED",
        "FAILED",
    ]
    shared_values = {
        "userid": "ann",
        "docid": 1,
        "job_impl": "AnyJob",
        "started": "2024-01-01",
    }
    recoveries = find_failure_recoveries(
        table("jobs", "state", *zip(states), **shared_values)
    )
    assert collect_sorted_rows(
        recoveries, "jobid", "recovered_by", "further_failures"
    ) == [
        (1, 4, 1),
        (3, 4, 0),
        (6, None, 1),
        (7, None, 0),
    ]


def test_reentering_state_starts_new_interval(table):
    changes = table(
        "job_changes",
        "change_id state deleted",
        (4, "RUNNING", False),
        (1, "RUNNING", False),
        (2, "RUNNING", False),
        (2, "RUNNING", False),
        (3, None, False),
        (5, "RUNNING", True),
        (6, "FAILED", True),
        jobid=1,
    )
    assert collect_sorted_rows(
        build_state_intervals(changes), "spell_no", "state", "deleted", "n_changes"
    ) == [
        (1, "RUNNING", False, 2),
        (2, None, False, 1),
        (3, "RUNNING", False, 1),
        (4, None, True, 2),
    ]


def test_back_to_back_jobs_do_not_overlap(table):
    jobs = table(
        "jobs",
        "starttime endtime",
        (-DAY_MS, DAY_MS + HOUR_MS),
        (HOUR_MS, 2 * HOUR_MS),
        (2 * HOUR_MS, DAY_MS),
        job_impl="FinereaderOcrJob",
        state="FINISHED",
        started="1970-01-01",
    )
    date_range = date(1970, 1, 1), date(1970, 1, 3)
    peaks = compute_daily_peak_concurrency(jobs, *date_range).filter("engine = 'ocr'")
    assert [row[2:] for row in collect_sorted_rows(peaks)] == [
        (2, HOUR_MS),
        (1, DAY_MS),
        (0, None),
    ]
    occupancy = compute_daily_occupancy(jobs, *date_range).filter("engine = 'ocr'")
    assert [row[2:] for row in collect_sorted_rows(occupancy)] == [
        (47 * HOUR_MS, 3, 72 * HOUR_MS),
        (HOUR_MS, 1, 0),
        (0, 0, 0),
    ]


def test_user_is_not_heavy_when_preceding_share_is_exactly_eighty_percent(table):
    shared_values = {"job_impl": "CITlabHtrJob", "state": "FINISHED", "starttime": 0}
    jobs = table(
        "jobs",
        "userid endtime",
        ("a", 50),
        (None, 30),
        ("b", 20),
        ("c", -9),
        **shared_values
    )
    assert collect_sorted_rows(
        compute_usage_concentration(jobs), "rank", "user_name", "cumulative_ms", "heavy"
    ) == [
        (1, "a", 50, True),
        (2, None, 80, True),
        (3, "b", 100, False),
    ]


def test_page_is_repeated_only_if_different_jobs_select_it(table):
    selections = [(1, "1-2,2-3"), (1, "3,5"), (1, "8,9-500"), (2, None), (3, "1")]
    jobs = table("jobs", "docid pages", *selections)
    doc_pages = table("doc_pages", "docid", *zip([1] * 10 + [2]))
    assert collect_sorted_rows(compute_page_coverage(jobs, doc_pages)) == [
        (1, 10, 7, 1, 0.7, "1-3,5,8-10"),
        (2, 1, 0, 0, 0.0, ""),
    ]


def test_attributes_page_to_latest_started_job_breaking_ties_by_highest_id(table):
    images = table(
        "images", "created", ("2024-01-01",), ("2024-01-02",), ("2030-01-01",), (None,)
    )
    doc_pages = table("doc_pages", "image_id", *zip(range(1, 5)), docid=1)
    job_starts = [("2024-01-02", None), ("2024-01-02", 1), ("2024-01-03", 2), (None, 1)]
    jobs = table("jobs", "started session_history_id", *job_starts, docid=1)
    session_history = table("session_history", "useragent", ("Android",), ("Windows",))
    attributed_pages = attribute_pages_to_jobs(images, doc_pages, jobs, session_history)
    assert collect_sorted_rows(attributed_pages, "pageid", "jobid", "mobile") == [
        (1, None, False),
        (2, 2, True),
        (3, 3, False),
        (4, None, False),
    ]
