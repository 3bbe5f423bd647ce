"""Restart scenarios that run the stateful jobs in stages against a scratch store.

A repeated date reruns that stage, simulating a restart after a crash. Run these on a new cluster
or file system to verify that stopping and resuming produces the correct tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally.plans.housekeeping.retention import actions_retention
from quilltally.plans.loading.incremental import actions_incremental_load
from quilltally.plans.loading.upsert import jobs_upsert
from quilltally.plans.report.nightly import nightly_reports
from quilltally.plans.report.schedule import scheduled_reports
from quilltally.sources.tables import Source


def run_catch_up_scenario(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill a week of reports in two runs."""
    return scheduled_reports(spark, source, commit_after=[date(2024, 1, 28)])


def staged_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load actions incrementally in three batches, rerunning the second."""
    commit_dates = [date(2024, 1, 1), date(2024, 1, 28), date(2024, 1, 28)]
    return actions_incremental_load(spark, source, commit_after=commit_dates)


def run_merge_scenario(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the job change feed in two batches."""
    return jobs_upsert(spark, source, commit_after=[date(2024, 2, 8)])


def run_nightly_scenario(spark: SparkSession, source: Source) -> DataFrame:
    """Run the nightly reports for three consecutive dates, rerunning the second."""
    commit_dates = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 1, 31)]
    return nightly_reports(spark, source, date(2024, 2, 1), commit_after=commit_dates)


def run_retention_scenario(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up expired actions in two batches, rerunning the second."""
    commit_dates = [date(2023, 11, 1), date(2024, 1, 2)]
    return actions_retention(spark, source, date(2024, 1, 2), commit_after=commit_dates)
