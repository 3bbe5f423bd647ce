"""Forecast daily job counts per engine using a linear trend with day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quilltally import codes, defaults
from quilltally.functions.expressions import literal, aliased_columns, value_if
from quilltally.functions.jobs import ENGINE, HAS_ENGINE
from quilltally.operators.frames import sum_by_key, build_date_range, explode_values
from quilltally.periods import MAX_DAYS, Period
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_table

# The trend is fitted on the full history, with weekly weights that decay at this half-life.
HALF_LIFE_DAYS = 56


def _get_input_period(cutoff: date, horizon_days: int) -> Period:
    if horizon_days < 1:
        raise ValueError(f"the horizon must be at least a day, got {horizon_days}")
    return Period(cutoff + timedelta(days=horizon_days), MAX_DAYS, closed=False)


def _count_daily_jobs(jobs: DataFrame, cutoff: date, end_date: date) -> DataFrame:
    """Count jobs per engine and day offset ``t`` from the cutoff.

    Covers the forecast horizon and every earlier week with at least one engine job.
    """
    counts = materialise(
        jobs.filter(f"{HAS_ENGINE} AND date(started) <= {literal(end_date)}")
        .groupBy(
            *aliased_columns(
                engine=ENGINE, t=f"datediff(date(started), {literal(cutoff)})"
            )
        )
        .agg(*aliased_columns(actual_jobs="count(*)"))
    )
    active_weeks = (
        counts.filter("t < 0").selectExpr("t - pmod(t, 7) AS first").distinct()
    )
    horizon = build_date_range(jobs.sparkSession, "day", cutoff, end_date)
    day_offsets = active_weeks.selectExpr(
        "explode(sequence(first, first + 6)) AS t"
    ).union(horizon.selectExpr(f"datediff(day, {literal(cutoff)})"))
    return sum_by_key(
        ["engine", "t"], counts, explode_values(day_offsets, "engine", codes.ENGINES)
    )


def forecast_jobs(jobs: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Return forecast and actual job counts per engine and day, starting at ``cutoff``.

    Weekday factors and weekly levels are medians, which makes them robust to outages and spikes.
    The window functions run after aggregation, so they only process one row per engine and day.
    """
    # Exclude days before an engine's first job, since they carry no information about its load.
    is_history = "t < 0 AND sum(actual_jobs) OVER (PARTITION BY engine ORDER BY t) > 0"
    week_window = "OVER (PARTITION BY engine, mid_week)"
    weekday_window = "OVER (PARTITION BY engine, pmod(t, 7))"
    engine_window = "OVER (PARTITION BY engine)"
    weight = value_if("level IS NOT NULL", f"pow(2, mid_week / {HALF_LIFE_DAYS})")

    def weighted_mean(expression: str) -> str:
        return f"try_divide(sum({weight} * {expression}) {engine_window}, sum({weight}) {engine_window})"

    # The epsilon in the denominator gives a slope of 0 when there is only one week of history.
    slope = f"""{weighted_mean("(mid_week - centre) * (level - usual)")}
        / ({weighted_mean("pow(mid_week - centre, 2)")} + 0.01)"""
    return (
        _count_daily_jobs(
            jobs, cutoff, _get_input_period(cutoff, horizon_days).end.date()
        )
        .selectExpr(
            "*",
            "t - pmod(t, 7) + 3 AS mid_week",
            f"{value_if(is_history, 'actual_jobs')} AS seen",
        )
        .selectExpr("*", f"try_divide(seen, avg(seen) {week_window}) AS share_of_week")
        .selectExpr("*", f"median(share_of_week) {weekday_window} AS factor")
        .selectExpr("*", f"median(try_divide(seen, factor)) {week_window} AS level")
        .selectExpr(
            "*",
            f"{weighted_mean('mid_week')} AS centre",
            f"{weighted_mean('level')} AS usual",
        )
        .selectExpr(
            "*",
            f"greatest((usual + {slope} * (t - centre)) * factor, 0) AS forecast_jobs",
        )
        .filter("t >= 0")
        .selectExpr(
            "engine", f"{literal(cutoff)} + t AS day", "actual_jobs", "forecast_jobs"
        )
    )


def daily_load_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = defaults.FORECAST_CUTOFF,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast the daily job counts per engine after a cutoff, for capacity planning."""
    jobs = read_table(spark, source, "jobs", _get_input_period(cutoff, horizon_days))
    return forecast_jobs(jobs, cutoff, horizon_days)
