"""Tests that incremental nightly runs match a full recompute while reading only recent data."""

from datetime import date, timedelta

import pyarrow as pa

from quilltally.catalog import get_reference_sql
from quilltally.periods import Period
from quilltally.plans.drills import run_nightly_scenario
from quilltally.plans.report.nightly import refresh_partitioned_tables, nightly_reports
from quilltally.sources.schemas import REPORT_TABLES
from quilltally.sources.tables import open_tables
from tests import week
from tests.support import (
    assert_tables_equal,
    append_source_file,
    run_duckdb,
    collect_sorted_rows,
    write_source,
)


def compute_expected_counts(source, as_of):
    sql = (
        get_reference_sql(nightly_reports)
        .replace("2024-01-31", "{eve}")
        .replace("2024-02-01", "{as_of}")
    )
    return run_duckdb(source, sql.format(eve=as_of - timedelta(days=1), as_of=as_of))


def test_nightly_runs_with_restart_match_full_recompute(spark, test_data):
    source = test_data / "sf0.001"
    run_dates = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)]
    expected = pa.concat_tables(
        compute_expected_counts(source, run_date) for run_date in run_dates
    )
    assert_tables_equal(run_nightly_scenario(spark, source), expected)


def test_running_totals_include_missed_runs_and_new_source_files(
    spark, store, new_folder
):
    source = write_source(new_folder(), **week.INPUT_TABLES)
    first_date = date(2024, 1, 2)
    second_date = date(2024, 1, 6)
    published_rows = collect_sorted_rows(
        nightly_reports(spark, source, first_date, store.folder)
    )
    assert published_rows == collect_sorted_rows(
        compute_expected_counts(source, first_date)
    )

    append_source_file(
        source, "images", [{"image_id": 9, "created": "2024-01-05 08:00"}]
    )
    append_source_file(source, "doc_pages", [{"pageid": 9, "docid": 10, "image_id": 9}])
    append_source_file(source, "jobs", [{"jobid": 99, "started": "2024-01-05 08:00"}])
    expected = compute_expected_counts(source, second_date)
    # History is not recomputed, so a late-arriving row dated before the previous run is ignored.
    append_source_file(source, "htr", [{"htr_id": 9, "created": "2020-01-01"}])
    assert_tables_equal(
        nightly_reports(spark, source, second_date, store.folder), expected
    )
    assert (
        collect_sorted_rows(nightly_reports(spark, source, first_date, store.folder))
        == published_rows
    )

    period = Period(second_date, 1)
    tables = refresh_partitioned_tables(
        open_tables(spark, source, *REPORT_TABLES), store, period
    )
    for table in ("jobs", "images"):
        partitions = {
            file.split("/")[-3] for file in tables.read(table, period).inputFiles()
        }
        assert partitions == {"day=2024-01-05", "day=2024-01-06"}
