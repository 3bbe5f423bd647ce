"""Tables maintained from the job change feed (CDC), where any job can later be updated or deleted.

Spark's state store holds the latest version of each job, so every batch emits the *current* version
of the affected jobs, even if it contained only a stale, out-of-order change.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import literal, aliased_columns, value_if, total
from quilltally.functions.jobs import DURATION_MS, ENGINE, IS_OPEN, IS_TIMED
from quilltally.operators.changes import get_latest_job_versions
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.versioned import VersionedTable
from quilltally.streaming.runner import (
    WEEK_PARTITION,
    AVAILABLE_NOW,
    TriggerConfig,
    SourceFolder,
    in_weeks,
    run_aggregation,
    stream_table,
)

_OPEN_JOB_SCHEMA = "jobid BIGINT, userid STRING, job_impl STRING, state STRING, silent_since TIMESTAMP_NTZ"
_JOB_RUNTIME_SCHEMA = (
    "jobid BIGINT, day DATE, engine STRING, runtime_ms BIGINT, work_units BIGINT"
)


def runtime_totals_table(store: ParquetStore) -> VersionedTable:
    schema = (
        "day DATE, engine STRING, n_jobs BIGINT, runtime_ms BIGINT, work_units BIGINT"
    )
    return VersionedTable(store, "daily_runtime_totals", schema)


def alerts_table(store: ParquetStore) -> VersionedTable:
    return VersionedTable(store, "stalled_jobs", _OPEN_JOB_SCHEMA)


def _apply_job_changes(
    existing_df: DataFrame, updates_df: DataFrame, condition: str
) -> DataFrame:
    """Upsert the updated jobs that match ``condition`` and remove those that do not."""
    unchanged_df = existing_df.join(updates_df, "jobid", "left_anti")
    return unchanged_df.unionByName(
        updates_df.filter(condition).selectExpr(*existing_df.columns)
    )


def runtime_totals_change_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily runtime totals, retracting the previous runtime of updated or deleted jobs."""
    target = ParquetStore(spark, store)
    totals_table = runtime_totals_table(target)
    job_runtimes_table = VersionedTable(
        target, "runtime_bookings", _JOB_RUNTIME_SCHEMA, WEEK_PARTITION
    )
    is_counted = f"NOT deleted AND {IS_TIMED}"
    changes_df = stream_table(spark, source, "job_changes", pace).select(
        "jobid",
        "change_id",
        *aliased_columns(
            day=value_if(is_counted, "date(started)"),
            engine=ENGINE,
            runtime_ms=DURATION_MS,
            work_units="total_work",
        ),
    )
    # Track every day a job was ever attributed to, to find the week partitions a change can affect.
    latest_jobs_df = get_latest_job_versions(changes_df, booked_days="collect_set(day)")

    def apply_updates(updates_df: DataFrame) -> None:
        affected_weeks = job_runtimes_table.partitions_of(
            updates_df.selectExpr("explode(booked_days) AS day")
        )
        job_runtimes_table.replace(
            _apply_job_changes(
                job_runtimes_table.read(affected_weeks), updates_df, "day IS NOT NULL"
            ),
            affected_weeks,
        )
        aggregates = aliased_columns(
            n_jobs="count(*)",
            runtime_ms=total("runtime_ms"),
            work_units=total("work_units"),
        )
        totals_df = (
            job_runtimes_table.read(affected_weeks)
            .groupBy("day", "engine")
            .agg(*aggregates)
        )
        totals_table.replace_where(totals_df, in_weeks("day", affected_weeks))

    run_aggregation(latest_jobs_df, apply_updates, target, "daily_runtime_totals", pace)
    return totals_table.read()


def stalled_jobs_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    silent_hours: int = 6,
) -> DataFrame:
    """Maintain alerts for waiting or running jobs with no update for more than ``silent_hours``.

    Inactivity is measured against the feed's latest ``changed_at``, so a replay raises the same alerts.
    """
    target = ParquetStore(spark, store)
    result_table = alerts_table(target)
    open_jobs_table = VersionedTable(target, "open_jobs", _OPEN_JOB_SCHEMA)
    changes_df = stream_table(spark, source, "job_changes", pace).selectExpr(
        "jobid",
        "change_id",
        "deleted",
        "userid",
        "job_impl",
        "state",
        "changed_at AS silent_since",
    )
    latest_jobs_df = get_latest_job_versions(changes_df, last_seen="max(silent_since)")

    def apply_updates(updates_df: DataFrame) -> None:
        (max_event_time,) = updates_df.selectExpr("max(last_seen)").first()
        if max_event_time is None:
            return
        if "clock" in open_jobs_table.marks:
            max_event_time = max(
                max_event_time, datetime.fromisoformat(open_jobs_table.marks["clock"])
            )
        open_jobs_df = _apply_job_changes(
            open_jobs_table.read(), updates_df, f"NOT deleted AND {IS_OPEN}"
        )
        open_jobs_table.replace(
            open_jobs_df, marks={"clock": max_event_time.isoformat()}
        )
        cutoff = max_event_time - timedelta(hours=silent_hours)
        result_table.replace(
            open_jobs_table.read().filter(f"silent_since < {literal(cutoff)}")
        )

    run_aggregation(latest_jobs_df, apply_updates, target, "stalled_jobs", pace)
    return result_table.read()
