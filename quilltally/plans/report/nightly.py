"""Incremental nightly run of the daily report. Cost scales with one day's data, not full history.

Actions, jobs and images are partitioned by day, so each run reads only two date partitions.
Cumulative totals are the previous report's totals plus the records created since.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.expressions import literal, aliased_columns, value_if
from quilltally.functions.times import midnight_literal, is_within_period
from quilltally.operators.frames import sum_by_key
from quilltally.operators.windows import explode_periods
from quilltally.parallel import run_concurrently
from quilltally.periods import DAILY, MAX_DAYS, PERIOD_KEY, Period, time_slot
from quilltally.plans.loading.incremental import actions_by_day, load_new_actions
from quilltally.plans.report.assembly import (
    assemble,
    store_reports,
    stored_reports,
    whole_reports,
)
from quilltally.plans.report.figures import (
    CUMULATIVE_METRICS,
    compute_report_metrics,
    combine_period_metrics,
    compute_platform_growth,
)
from quilltally.plans.report.inputs import read_inputs, read_uploads
from quilltally.sources.schemas import REPORT_TABLES, SCHEMAS, TIME_COLUMNS
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, SourceTables, open_tables
from quilltally.sources.versioned import VersionedTable

NIGHTLY_TABLE = "nightly_reports"


@dataclass(frozen=True)
class _DayPartitionedReader:
    """Reads a period from day partitions, filtered by ``known``, or the full table from source."""

    source: SourceTables
    table: str
    days: VersionedTable
    known: str = "true"

    def read(self, period: Period | None = None) -> DataFrame:
        if period is None:
            return self.source.read(self.table)
        first = period.first_day.isoformat()
        last = period.as_of.isoformat()
        df = self.days.read(
            [day for day in self.days.partitions if first <= day <= last]
        )
        predicate = (
            f"{is_within_period(TIME_COLUMNS[self.table], period)} AND {self.known}"
        )
        return df.filter(predicate).select(*SCHEMAS[self.table].names)


def _load_actions(
    source: SourceTables, store: ParquetStore, night: Period
) -> _DayPartitionedReader:
    load_new_actions(source, store, night.as_of)
    cutoff_predicate = f"loaded_at <= {midnight_literal(night.as_of)}"
    return _DayPartitionedReader(
        source, "actions", actions_by_day(store), cutoff_predicate
    )


def _refresh_day_partitions(
    source: SourceTables, table: str, store: ParquetStore, since: Period
) -> _DayPartitionedReader:
    """Do an initial full load, then overwrite partitions from ``since`` when the export changes."""
    column = TIME_COLUMNS[table]
    target = VersionedTable(
        store, f"{table}_by_day", SCHEMAS[table], ("day", f"date({column})")
    )
    seen_files = target.marks.get("files", [])
    if new_files := source.read_unseen(table, seen_files)[1]:
        load_state = {"files": sorted({*seen_files, *new_files})}
        if target.exists and since.first_day > date.min:
            recent_df = source.read_after(
                table, column, since.start - timedelta.resolution
            )
            stale_partitions = [
                day for day in target.partitions if day >= since.first_day.isoformat()
            ]
            target.replace(recent_df, stale_partitions, load_state)
        else:
            target.replace(
                source.read(table).filter(f"{column} IS NOT NULL"), marks=load_state
            )
    return _DayPartitionedReader(source, table, target)


def refresh_partitioned_tables(
    source: SourceTables, store: ParquetStore, since: Period
) -> SourceTables:
    """Refresh the day partitions for ``since`` and return tables that use them for period reads."""
    readers = run_concurrently(
        source.spark,
        partial(_load_actions, source, store, since),
        *(
            partial(_refresh_day_partitions, source, table, store, since)
            for table in ("jobs", "images")
        ),
    )
    return replace(
        source, opened={**source.opened, **{reader.table: reader for reader in readers}}
    )


def run_nightly_report(source: SourceTables, as_of: date, store: ParquetStore) -> None:
    """Publish the daily report for ``as_of``, unless it is already stored."""
    published_df = whole_reports(store, NIGHTLY_TABLE).filter(
        f"as_of <= {literal(as_of)}"
    )
    (previous_as_of,) = published_df.selectExpr("max(as_of)").first()
    if previous_as_of == as_of:
        return
    night = Period(as_of, DAILY)
    since = Period(as_of, (as_of - previous_as_of).days if previous_as_of else MAX_DAYS)
    tables = refresh_partitioned_tables(source, store, since)
    # The first run needs full history, which is cheaper to read from source than by partition.
    uploads = read_uploads(
        tables if previous_as_of else source, during=since, itemised=night
    )
    inputs = read_inputs(tables, [night], uploads).materialised()

    # Records created exactly at the previous run's midnight cutoff are already in its totals.
    is_new = f"slot > {time_slot(since.start)}" if previous_as_of else "true"
    increments_df = (
        compute_platform_growth(tables, inputs.uploads, since)
        .filter(is_new)
        .select(*aliased_columns(**CUMULATIVE_METRICS))
    )
    previous_totals_df = stored_reports(
        store, [Period(since.first_day, DAILY)], NIGHTLY_TABLE
    ).select(
        *aliased_columns(
            **{
                name: value_if(f"item = {literal(name)}", "value")
                for name in CUMULATIVE_METRICS
            }
        )
    )
    totals_df = explode_periods(
        sum_by_key([], increments_df, previous_totals_df), [night]
    ).select(*PERIOD_KEY, *CUMULATIVE_METRICS)
    metrics_df = combine_period_metrics(
        [night], compute_report_metrics(inputs, with_totals=False), totals_df
    )
    store_reports(assemble(inputs, metrics_df), [night], store, NIGHTLY_TABLE)


def nightly_reports(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.MONTH_END,
    store: StoreFolder = None,
    commit_after: Sequence[date] = (),
) -> DataFrame:
    """Ingest new data, then incrementally build, store and return the daily report for ``as_of``.

    Only actions loaded by the midnight cutoff are counted, and stored reports are never restated.
    Missed dates listed in ``commit_after`` are run first and included in the result.
    """
    periods = [Period(run_date, DAILY) for run_date in sorted((*commit_after, as_of))]
    tables = open_tables(spark, source, *REPORT_TABLES)
    report_store = ParquetStore(spark, store)
    for period in periods:
        run_nightly_report(tables, period.as_of, report_store)
    return stored_reports(report_store, periods, NIGHTLY_TABLE)
