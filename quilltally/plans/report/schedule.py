"""Calendar-scheduled reports and backfilling of missed runs."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.expressions import literal, aliased_columns, value_if, total
from quilltally.functions.times import (
    matches_any_period,
    due_period_lengths,
    to_midnight,
    period_label,
    to_time_slot,
)
from quilltally.operators.frames import build_date_range, union_all
from quilltally.operators.windows import assign_periods_by_slot
from quilltally.periods import PERIOD_KEY, Period, due_periods, enclosing_period
from quilltally.plans.report.assembly import (
    missing_reports,
    publish_reports,
    stored_reports,
    whole_reports,
)
from quilltally.sources.schemas import REPORT_TABLES
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, SourceTables, open_tables, read_table

logger = logging.getLogger(__name__)

HEADLINE_METRICS = ("active_users", "save_actions", "jobs_started", "image_uploads")

_PERIOD_DETAILS = {
    "label": period_label("days"),
    "window_start": to_midnight("as_of - days"),
    "window_end": to_midnight("as_of"),
}


def backfill_reports(
    tables: SourceTables, first: date, last: date, store: ParquetStore
) -> list[Period]:
    """Publish the missing reports due from ``first`` to ``last`` and return their periods."""
    missing_periods = missing_reports(store, due_periods(first, last))
    logger.info(
        "%d reports due from %s to %s are missing", len(missing_periods), first, last
    )
    if missing_periods:
        publish_reports(tables, missing_periods, store)
    return missing_periods


def summarise_reports(reports_df: DataFrame) -> DataFrame:
    """Return one row per report with its label, window and headline metrics."""
    metric_exprs = {
        name: f"max({value_if(f'item = {literal(name)}', 'value')})"
        for name in HEADLINE_METRICS
    }
    return reports_df.groupBy(*PERIOD_KEY).agg(
        *aliased_columns(**_PERIOD_DETAILS, **metric_exprs)
    )


def scheduled_reports(
    spark: SparkSession,
    source: Source,
    first: date = defaults.CATCH_UP_START,
    last: date = defaults.MONTH_END,
    store: StoreFolder = None,
    commit_after: Sequence[date] = (),
) -> DataFrame:
    """Backfill the missing daily, weekly and monthly reports due in a date range.

    Returns the headline metrics of every report in the range. A long backfill can be split into
    batches ending on the ``commit_after`` dates, so a failure loses only the current batch.
    """
    periods = due_periods(first, last)
    tables = open_tables(spark, source, *REPORT_TABLES)
    report_store = ParquetStore(spark, store)
    for batch_end in sorted(
        {last, *(day for day in commit_after if first <= day < last)}
    ):
        backfill_reports(tables, first, batch_end, report_store)
    return summarise_reports(stored_reports(report_store, periods))


def report_calendar(
    spark: SparkSession,
    source: Source,
    first: date = defaults.FIRST_REPORT_DATE,
    last: date = defaults.LAST_REPORT_DATE,
    store: StoreFolder = None,
) -> DataFrame:
    """List each report due in a date range with its action count and whether it is stored.

    A report generated before its ``last_loaded_at`` is missing some of its ``n_actions``.
    """
    periods = due_periods(first, last)
    slot_stats_df = (
        read_table(spark, source, "actions", enclosing_period(periods))
        .groupBy(*aliased_columns(slot=to_time_slot("time")))
        .agg(*aliased_columns(n_actions="count(*)", loaded_at="max(loaded_at)"))
    )
    stored_df = (
        whole_reports(ParquetStore(spark, store))
        .filter(matches_any_period(periods))
        .selectExpr("*", "1 AS whole")
    )
    agg_columns = aliased_columns(
        n_actions=total("n_actions"),
        last_loaded_at="max(loaded_at)",
        stored="count(whole) > 0",
    )
    dates_df = build_date_range(spark, "as_of", first, last)
    periods_df = dates_df.selectExpr(
        "*", f"explode({due_period_lengths('as_of')}) AS days"
    )
    return (
        union_all(periods_df, assign_periods_by_slot(slot_stats_df, periods), stored_df)
        .groupBy(*PERIOD_KEY)
        .agg(*aliased_columns(**_PERIOD_DETAILS), *agg_columns)
    )
