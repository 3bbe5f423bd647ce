"""Test jobs end to end against hand-computed results to catch bugs shared with their reference SQL."""

from datetime import date, datetime

import pytest

from quilltally.catalog import JOBS
from quilltally.functions.times import HOUR_MS, MINUTE_MS
from tests import week
from tests.support import collect_sorted_rows, write_source

JANUARY = date(2024, 1, 1)
DECEMBER = date(2023, 12, 1)
HTR_RUN = {"job_impl": "CITlabHtrJob", "state": "FINISHED", "starttime": 0}


def jan(day):
    return date(2024, 1, day)


def midnight(day):
    return datetime(2024, 1, day)


def make_records(columns, *rows, **shared):
    return [{**shared, **dict(zip(columns.split(), row, strict=True))} for row in rows]


@pytest.fixture(scope="module")
def on_week(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("week"), **week.INPUT_TABLES)
    return lambda job_name, *args: JOBS[job_name](spark, source, *args)


@pytest.fixture
def on_tables(spark, new_folder):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_source(new_folder(), **tables)
    )


def test_running_totals_count_a_midnight_row_on_its_own_date(on_week):
    assert collect_sorted_rows(on_week("running_totals", jan(1), jan(3))) == [
        (jan(1), 3, 3, 1, 1, 4),
        (jan(2), 3, 3, 2, 5, 16),
        (jan(3), 3, 3, 2, 5, 16),
    ]


def test_orphan_references_distinguish_null_from_unmatched_foreign_keys(on_week):
    assert collect_sorted_rows(on_week("orphan_references")) == [
        ("actions.user_id", "users", 11, 2, 0, 0),
        ("doc_pages.docid", "doc_md", 6, 0, 1, 1),
        ("doc_pages.image_id", "images", 6, 0, 0, 0),
        ("images.image_id", "doc_pages", 5, 0, 1, 1),
        ("jobs.docid", "doc_md", 14, 2, 1, 1),
        ("jobs.session_history_id", "session_history", 14, 1, 0, 0),
    ]


def test_mobile_images_include_document_job_and_owner_counts(on_week):
    rows = collect_sorted_rows(
        on_week("mobile_images"), "pageid", "image_id", "mobile_jobs", "mobile_owners"
    )
    assert rows == [(1, 1, 4, 3), (2, 2, 4, 3), (3, 3, 4, 3), (6, 1, 4, 3)]


def test_job_facts_include_jobs_with_and_without_join_matches(on_week):
    assert collect_sorted_rows(
        on_week("job_facts").filter("jobid IN (2, 4, 7, 12)")
    ) == [
        (2, "ann", jan(3), None, False, 1000, "00:00:01", True, "ann", 4),
        (4, "bob", jan(4), None, True, 1000, "00:00:01", False, None, 1),
        (7, "cy", jan(5), "htr", True, None, None, False, "bob", 1),
        (
            12,
            "ann",
            jan(7),
            "training",
            True,
            600 * HOUR_MS,
            "600:00:00",
            False,
            None,
            0,
        ),
    ]


def test_cohort_includes_members_who_never_log_in(on_tables):
    users = make_records("is_active", [True], [True], [False], created="2024-01-03")
    logins = [
        (1, "2023-12-31"),
        (1, "2024-01-01"),
        *[(1, "2024-01-15")] * 2,
        (3, "2024-01-08"),
    ]
    actions = make_records("user_id time", *logins, type_id=2)
    assert collect_sorted_rows(
        on_tables("signup_cohort_retention", users=users, actions=actions)
    ) == [
        (jan(1), 0, 2, 1, 0.5),
        (jan(1), 2, 2, 1, 0.5),
    ]


def test_dormant_accounts_are_activated_and_created_before_period(on_tables):
    accounts = [("2023-01-01", True)] * 2 + [
        ("2023-01-01", False),
        ("2024-01-02", True),
    ]
    logins = [(1, "2024-01-01"), (1, "2024-02-02"), (2, "2024-02-01")]
    dormant_df = on_tables(
        "dormant_accounts",
        users=make_records("created is_active", *accounts, user_name="ann"),
        actions=make_records("user_id time", *logins, type_id=2),
        doc_md=make_records("uploader", ["ann"], ["ann"], ["Ann"]),
        doc_pages=make_records("docid", [1], [1], [1], [3]),
    )
    assert collect_sorted_rows(dormant_df) == [(1, "ann", midnight(1), 2, 3)]


def test_hourly_profile_aggregates_by_weekday_and_hour(on_week):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(on_week("hourly_activity_profile"))
    }
    assert len(profile) == 168
    assert [profile[key] for key in [(1, 0), (2, 0), (3, 9), (7, 23), (7, 22)]] == [
        (3, 0, 3, 1, 0),
        (0, 0, 0, 1, 2),
        (1, 2, 1, 0, 0),
        (1, 0, 1, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_leaderboard_streak_resets_after_unranked_week(on_tables):
    runs = [("a", 3, 9), ("b", 3, 5), ("a", 10, 1), ("b", 10, 2), ("a", 24, 7)]
    job_rows = [(name, midnight(day), ms) for name, day, ms in runs]
    jobs = make_records("userid started endtime", *job_rows, **HTR_RUN)
    assert collect_sorted_rows(on_tables("leaderboard_movement", jobs=jobs)) == [
        (jan(7), 1, "a", 9, None, None, 1),
        (jan(7), 2, "b", 5, None, None, 1),
        (jan(14), 1, "b", 2, 2, 5, 2),
        (jan(14), 2, "a", 1, 1, 9, 2),
        (jan(28), 1, "a", 7, None, None, 1),
    ]


def test_platform_usage_shares_are_computed_per_month(on_week):
    assert collect_sorted_rows(on_week("client_platform_usage")) == [
        (DECEMBER, "android", 1, 0, 1, 1, 1),
        (JANUARY, "android", 3, 1, 1, 2, 3 / 13),
        (JANUARY, "linux", 8, 1, 1, 2, 8 / 13),
        (JANUARY, "other", 1, 0, 1, 1, 1 / 13),
        (JANUARY, "unknown", 1, 0, 0, 1, 1 / 13),
    ]


def test_rollup_distinguishes_null_implementation_from_subtotal(on_week):
    assert collect_sorted_rows(
        on_week("job_outcome_rollup").filter("job_impl IS NULL").drop("job_impl")
    ) == [
        ("all", None, 14, 12, 2, 4, 2_167_446_998, 2 / 14),
        ("impl", None, 6, 5, 1, 4, 5000, 1 / 6),
        ("month", DECEMBER, 1, 1, 0, 1, 1000, 0),
        ("month", JANUARY, 13, 11, 2, 3, 2_167_445_998, 2 / 13),
        ("month_impl", DECEMBER, 1, 1, 0, 1, 1000, 0),
        ("month_impl", JANUARY, 5, 4, 1, 3, 4000, 1 / 5),
    ]


def test_transitions_use_job_order_within_each_document(on_tables):
    steps = [
        (1, "b", 2),
        (1, "a", 1),
        (1, "a", 2),
        (1, "b", 3),
        (2, "a", 1),
        (2, "a", 1),
    ]
    jobs = make_records(
        "docid type started",
        *((docid, job_type, midnight(day)) for docid, job_type, day in steps),
    )
    assert collect_sorted_rows(on_tables("job_type_transitions", jobs=jobs)) == [
        ("a", "a", 1, 1, 1 / 3),
        ("a", "b", 2, 1, 2 / 3),
        ("b", "a", 1, 1, 1),
    ]


def test_job_kind_coverage_distinguishes_count_and_runtime_metrics(on_week):
    coverage = {
        row[:3]: row[3:] for row in collect_sorted_rows(on_week("job_kind_coverage"))
    }
    htr_coverage = coverage[None, "CITlabHtrAppModule", "CITlabHtrJob"]
    assert len(coverage) == 11
    assert htr_coverage == (True, True, 3, 3_661_999, midnight(4), midnight(5))
    assert coverage[None, None, "FinereaderOcrJob"][:4] == (False, True, 1, 59_999)
    assert coverage["Export Document", None, None][:4] == (True, False, 2, 1000)


def test_training_at_monday_midnight_belongs_to_the_new_week(on_week):
    assert collect_sorted_rows(on_week("weekly_training_yield")) == [
        (date(2023, 10, 30), 0, 0, 1, 500, 0, 1),
        (jan(1), 1, 600 * HOUR_MS, 2, 1000, 2_160_000, 3),
        (jan(8), 1, HOUR_MS, 0, 0, None, 3),
    ]


def test_anomalies_use_four_week_median_as_baseline(on_tables):
    monday_counts = zip((1, 8, 15, 22, 29), (2, 4, 6, 100, 2), strict=True)
    images = [
        {"created": midnight(day)} for day, count in monday_counts for _ in range(count)
    ]
    anomalies_df = on_tables("daily_usage_anomalies", images=images).filter(
        "n > 0 OR verdict != 'normal'"
    )
    assert collect_sorted_rows(anomalies_df, "day", "n", "expected", "verdict") == [
        (jan(1), 2, 0, "high"),
        (jan(8), 4, 0, "high"),
        (jan(15), 6, 1, "high"),
        (jan(22), 100, 3, "high"),
        (jan(29), 2, 5, "low"),
    ]


def test_lifecycle_counts_only_finished_steps(on_week):
    exported_at = datetime(2023, 12, 20)
    assert collect_sorted_rows(on_week("document_lifecycle")) == [
        (
            10,
            "ann",
            4,
            3,
            datetime(2023, 12, 1),
            6,
            midnight(6),
            midnight(4),
            exported_at,
            "exported",
        ),
        (20, "bob", 1, 1, midnight(2), 5, midnight(6), midnight(5), None, "recognised"),
    ]


def test_reconciliation_compares_joined_rows_with_distinct_images(on_week):
    assert collect_sorted_rows(on_week("upload_reconciliation")) == [
        (DECEMBER, 1, 1, 1, 4, 1),
        (jan(2), 2, 4, 2, 12, 2),
        (jan(5), 1, 0, 0, 0, 0),
        (jan(6), 1, 0, 0, 0, 0),
    ]


def test_cost_fit_matches_least_squares_regression(on_tables):
    runs = [("2024-01-05", 1, 10), ("2024-01-05", 2, 30), ("2024-01-05", 3, 20)]
    runs += [("2024-01-05", 0, 99), ("2023-12-05", 4, 10), ("2023-12-05", 4, 20)]
    jobs = make_records("started total_work endtime", *runs, **HTR_RUN)
    december, january = collect_sorted_rows(on_tables("engine_cost_fit", jobs=jobs))
    assert december == ("htr", DECEMBER, 2, None, None, None)
    assert january[2:] == pytest.approx((3, 5, 10, 0.25))


def test_report_changes_compare_with_previous_period_sharing_midnight_boundary(on_week):
    changes = {
        row[0]: row[1:]
        for row in collect_sorted_rows(on_week("report_changes", jan(8), 4))
    }
    assert changes["jobs_started"] == (10, 6, 4, 4 / 6)
    assert changes["image_uploads"] == (0, 4, -4, -1)
    assert changes["ocr_ms"] == (59_999, 0, 59_999, None)


def test_redelivery_is_excluded_from_latency_but_counts_toward_completeness(on_tables):
    deliveries = [(1, "2024-01-01 13:00"), (1, "2024-01-20"), (2, "2024-01-02 01:00")]
    actions = make_records("user_id loaded_at", *deliveries, time="2024-01-01 12:00")
    assert collect_sorted_rows(on_tables("delivery_delays", actions=actions)) == [
        (jan(1), 3, 1 / 3, 2 / 3, 2 / 3, 2 / 3, 3600, 13 * 3600)
    ]


def test_queue_times_count_every_wait_by_outcome(on_tables):
    histories = {
        1: [
            ("WAITING", 0),
            ("RUNNING", 1),
            ("FAILED", 2),
            ("WAITING", 3),
            ("RUNNING", 483),
        ],
        2: [("WAITING", 0), ("WAITING", 4), ("RUNNING", 5)],
        3: [("WAITING", 0), ("FINISHED", 9)],
        4: [("WAITING", 0), ("deleted", 9)],
        5: [("RUNNING", 0), ("WAITING", 9)],
    }
    change_rows = [
        (jobid, state, state == "deleted", datetime(2024, 1, 5, *divmod(minute, 60)))
        for jobid, history in histories.items()
        for state, minute in history
    ]
    changes = make_records(
        "jobid state deleted changed_at", *change_rows, job_impl="CITlabHtrJob"
    )
    assert collect_sorted_rows(on_tables("job_queue_times", job_changes=changes)) == [
        ("htr", jan(5), 6, 3, 2, 1, 5 * MINUTE_MS, 8 * HOUR_MS, 8 * HOUR_MS)
    ]


def test_name_variants_match_after_case_folding_trimming_and_unicode_normalisation(
    on_tables,
):
    names = ["straße", "straße", "STRASSE", "\tStraße ", "zoë", "zoë", "zoe", None]
    variants_df = on_tables("name_variants", jobs=[{"userid": name} for name in names])
    assert collect_sorted_rows(
        variants_df, "usual_name", "user_name", "jobs", "n_spellings"
    ) == [
        ("straße", "\tStraße ", 1, 3),
        ("straße", "STRASSE", 1, 3),
        ("straße", "straße", 2, 3),
        ("zoë", "zoë", 1, 2),
        ("zoë", "zoë", 1, 2),
    ]


def test_quota_breach_reports_first_job_to_exceed_quota(on_tables):
    runs = [("a", 3, 2), ("a", 1, 24), ("a", 4, 1), ("b", 1, 24)]
    job_rows = [(name, midnight(day), hours * HOUR_MS) for name, day, hours in runs]
    jobs = make_records("userid started endtime", *job_rows, **HTR_RUN)
    assert collect_sorted_rows(on_tables("quota_breaches", jobs=jobs)) == [
        (JANUARY, "a", 1, midnight(3), 1, 3 * HOUR_MS)
    ]
