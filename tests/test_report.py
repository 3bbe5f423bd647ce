"""Tests for report output against a hand-computed week, and for the jobs that publish reports."""

import re
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from quilltally.periods import Period, due_periods
from quilltally.plans.report.backfill import period_leaderboards
from quilltally.plans.report.evidence import report_evidence
from quilltally.plans.report.figures import (
    activity_counters,
    read_window_metrics,
    upload_counters,
)
from quilltally.plans.report.messages import (
    MESSAGES_TABLE,
    report_outbox,
    report_text,
)
from quilltally.plans.report.patterns import pattern_runtime
from quilltally.plans.report.requests import REJECTED_TABLE, requested_reports
from quilltally.plans.report.restatement import DAILY_TABLE, report_restatement
from quilltally.plans.report.schedule import report_calendar
from tests import week
from tests.support import (
    list_data_files,
    append_source_file,
    get_physical_plan,
    collect_sorted_rows,
    write_source,
)

WEEKLY_BODY = """\
Usage report of 2024-01-08, covering 7 days

Accounts registered and activated: 1
Users who logged in: 2
Jobs started: 13
Documents created: 1
Documents duplicated: 1
Documents exported: 1
Documents deleted: 1
Keyword searches: 1
Layout analyses: 2
Handwriting recognition jobs: 3
Models trained: 2 | Words : 1000

Images uploaded: 4
ann : 2
bob : 1

Images from the mobile client: 12
ann : 2
cy : 2
dee : 2

Transcriptions saved: 4
ann : 2
bob : 1
null : 1

Training time: 601:00:00
ann : 601:00:00

Handwriting recognition time: 01:01:01 | Pages : 5
ann : 01:01:01 | Pages : 4
cy : 00:00:00 | Pages : 1

Print recognition time: 00:00:59
bob : 00:00:59

Layout analysis time: 00:02:00 | Pages : 2
ann : 00:01:00 | Pages : 2
bob : 00:01:00 | Pages : 0

Models, all time: 3
Images, all time: 5
Images from the mobile client, all time: 16
Accounts, all time: 5
Activated accounts, all time: 4
"""


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("week"), **week.INPUT_TABLES)


def save(user_name, time, loaded_at="2024-03-01"):
    return {"user_name": user_name, "type_id": 1, "time": time, "loaded_at": loaded_at}


def test_message_is_stored_with_subject_and_body(spark, source, store):
    report_text(spark, source, week.AS_OF, 7, store.folder)
    stored_df = spark.read.parquet(store.path(MESSAGES_TABLE))
    assert collect_sorted_rows(stored_df, "as_of", "days", "subject", "body") == [
        (week.AS_OF, 7, "Weekly report from 2024-01-08", WEEKLY_BODY)
    ]


def test_evidence_totals_reconcile_with_report_metrics(spark, source):
    totals_df = (
        report_evidence(spark, source, week.AS_OF, 7)
        .groupBy("item")
        .sum("value", "extra")
    )
    assert {
        item: (value, extra) for item, value, extra in collect_sorted_rows(totals_df)
    } == {
        item: metric
        for item, metric in week.EXPECTED_METRICS.items()
        if not item.startswith("total_")
    }


def test_half_open_period_excludes_end_boundary(spark, source):
    metrics_df = read_window_metrics(
        spark, source, [Period(week.AS_OF, 7, closed=False)]
    )
    assert collect_sorted_rows(metrics_df, "active_users", "jobs_started") == [(1, 12)]


def test_large_table_scan_count_does_not_grow_with_period_count(spark, source):
    periods = due_periods(date(2023, 2, 1), date(2024, 2, 1))
    scan_counts = Counter(
        re.findall(
            r"/(\w+)\.parquet]",
            get_physical_plan(read_window_metrics(spark, source, periods)),
        )
    )
    # The jobs table is scanned twice: once for the periods and once for all-time mobile jobs.
    assert [
        scan_counts[name] for name in ("actions", "images", "doc_pages", "jobs")
    ] == [1, 1, 1, 2]


def test_activity_counters_can_include_unactivated_accounts(spark, source):
    counters_df = activity_counters(spark, source, week.AS_OF, 7, activated_only=False)
    assert collect_sorted_rows(counters_df) == [(2, 4, 2)]


def test_upload_counters_can_count_distinct_images(spark, source):
    assert collect_sorted_rows(
        upload_counters(spark, source, week.AS_OF, 7, distinct=True)
    ) == [(2, 2)]


def test_calendar_covers_requested_range_regardless_of_event_dates(spark, new_folder):
    saves = [
        save("ann", timestamp, "2024-01-09")
        for timestamp in ("2024-01-06", "9999-01-01")
    ]
    source = write_source(new_folder(), actions=saves)
    calendar_df = report_calendar(spark, source, date(2024, 1, 7), date(2024, 1, 8))
    assert collect_sorted_rows(
        calendar_df, "as_of", "label", "n_actions", "last_loaded_at"
    ) == [
        (date(2024, 1, 7), "Daily", 1, datetime(2024, 1, 9)),
        (date(2024, 1, 7), "Weekly", 1, datetime(2024, 1, 9)),
        (date(2024, 1, 8), "Daily", 0, None),
    ]


def test_patterns_treat_only_percent_and_underscore_as_wildcards(spark, new_folder):
    jobs = [
        {
            "job_impl": name,
            "state": "FINISHED",
            "started": "2024-01-05",
            "total_work": work,
        }
        for name, work in (("a\\b", 1), ("a.b", 2), ("it's", 4))
    ]
    patterns = ["a\\_", "a.b", "a_b", "a_b", "it's", "A%"]
    result_df = pattern_runtime(
        spark, write_source(new_folder(), jobs=jobs), week.AS_OF, 7, patterns
    )
    totals = dict(
        collect_sorted_rows(result_df.filter("rank = 0"), "pattern", "work_units")
    )
    assert totals == {"a\\_": 1, "a.b": 2, "a_b": 3, "it's": 4, "A%": 0}


def test_backfill_overwrites_only_requested_range_including_empty_days(
    spark, store, new_folder
):
    saves = [save("ann", f"2024-01-0{day} 12:00") for day in (1, 2, 3)]
    initial_source = write_source(new_folder(), actions=saves)
    period_leaderboards(
        spark, initial_source, date(2024, 1, 2), date(2024, 1, 4), store.folder
    )
    updated_source = write_source(
        new_folder(), actions=[save("bob", "2024-01-02 12:00")]
    )
    period_leaderboards(
        spark, updated_source, date(2024, 1, 3), date(2024, 1, 4), store.folder
    )
    stored_df = spark.read.parquet(store.path("period_leaderboards"))
    assert collect_sorted_rows(stored_df, "as_of", "user_name") == [
        (date(2024, 1, 2), "ann"),
        (date(2024, 1, 3), "bob"),
    ]


def test_rejected_requests_are_stored_with_reasons(spark, store, new_folder):
    requests = [
        {"launched_at": "2024-01-08 15:00", "days_arg": days}
        for days in ("+007", None, "7 ", "0", "9" * 20)
    ]
    requests.append({"days_arg": "7"})
    source = write_source(new_folder(), **week.INPUT_TABLES, report_requests=requests)
    reports_df = requested_reports(spark, source, store.folder).filter("status = 'ok'")
    assert collect_sorted_rows(
        reports_df, "request_id", "label", "active_users", "jobs_started"
    ) == [(1, "Weekly", 2, 13)]
    scan_filters = re.findall(
        r"/(?:actions|jobs)\.parquet]\n(.*)", get_physical_plan(reports_df)
    )
    assert scan_filters and all(
        ",2024-01-01T00:00)" in filters for filters in scan_filters
    )
    assert collect_sorted_rows(
        spark.read.parquet(store.path(REJECTED_TABLE)), "request_id", "reason"
    ) == [
        (2, "no period length"),
        (3, "period length is not a plain number"),
        (4, "period length is not from 1 to 36500"),
        (5, "period length is not from 1 to 36500"),
        (6, "no launch time"),
    ]


def test_restatement_rewrites_only_changed_partitions(spark, store, new_folder):
    on_time_saves = [
        save("ann", f"2024-01-0{n} 23:00", f"2024-01-0{n + 1}") for n in (1, 2)
    ]
    source = write_source(new_folder(), actions=on_time_saves)

    def run_restatement():
        result_df = report_restatement(
            spark, source, date(2024, 1, 2), date(2024, 1, 3), store.folder
        )
        metrics = collect_sorted_rows(
            result_df, "first_save_actions", "save_actions", "restated"
        )
        return metrics, list_data_files(store.path(DAILY_TABLE))

    metrics, initial_files = run_restatement()
    assert metrics == [(1, 1, False), (1, 1, False)]

    append_source_file(
        source, "actions", [save("bob", "2024-01-02 08:00", "2024-01-09")]
    )
    metrics, restated_files = run_restatement()
    assert metrics == [(1, 1, False), (1, 2, True)]
    assert [file.parent.name for file in initial_files & restated_files] == [
        "as_of=2024-01-02"
    ]
    assert run_restatement() == (metrics, restated_files)
