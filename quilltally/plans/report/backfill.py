"""Backfill metrics and leaderboards for a date range, each in a single pass over the sources.

Both are computed from source rows rather than rolled up from daily reports: distinct user counts
and top-N lists are not additive, and a row at midnight belongs to two daily reports.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.periods import PERIOD_KEY, due_periods
from quilltally.plans.report.boards import leaders, read_scores
from quilltally.plans.report.figures import read_window_metrics
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source


def period_metrics(
    spark: SparkSession,
    source: Source,
    first: date = defaults.BACKFILL_START,
    last: date = defaults.MONTH_END,
    store: StoreFolder = None,
) -> DataFrame:
    """Store one row of metrics per daily, weekly and monthly period in a date range."""
    periods = due_periods(first, last)
    metrics = read_window_metrics(spark, source, periods)
    return ParquetStore(spark, store).replace_periods(
        "period_metrics", metrics, periods, tiny=True
    )


def period_leaderboards(
    spark: SparkSession,
    source: Source,
    first: date = defaults.BACKFILL_START,
    last: date = defaults.MONTH_END,
    store: StoreFolder = None,
) -> DataFrame:
    """Store all seven leaderboards for every daily, weekly and monthly period in a date range."""
    periods = due_periods(first, last)
    entries = leaders(read_scores(spark, source, periods))
    leaderboards = entries.selectExpr(
        *PERIOD_KEY, "board", "rank", "user_name", "value", "work_units"
    )
    return ParquetStore(spark, store).replace_periods(
        "period_leaderboards", leaderboards, periods, tiny=True
    )
