"""Weekly seasonality and daily anomaly detection for logins, saves, jobs and uploads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.actions import IS_LOGIN, IS_REPORTED, IS_SAVE
from quilltally.functions.expressions import literal, aliased_columns
from quilltally.operators.frames import (
    sum_by_key,
    build_date_range,
    explode_values,
    union_all,
)
from quilltally.periods import full_day_period
from quilltally.sources.tables import Source, read_tables

METRICS = ("logins", "saves", "jobs", "images")

# Each day is compared with the same weekday in the previous four weeks.
BASELINE_WINDOW = timedelta(weeks=4)
# A day is anomalous if it is above or below its baseline by more than this factor.
ANOMALY_FACTOR = 2


def _aggregate_by_hour_of_week(
    df: DataFrame, timestamp_col: str, **agg_exprs: str
) -> DataFrame:
    hour_of_week = aliased_columns(
        weekday=f"weekday({timestamp_col}) + 1", hour=f"hour({timestamp_col})"
    )
    return (
        df.filter(f"{timestamp_col} IS NOT NULL")
        .groupBy(*hour_of_week)
        .agg(*aliased_columns(**agg_exprs))
    )


def compute_hourly_load(
    actions: DataFrame, jobs: DataFrame, images: DataFrame
) -> DataFrame:
    """Aggregate activity across all dates into the 168 hours of the week. Weekday 1 is Monday."""
    all_hours = actions.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    return sum_by_key(
        ["weekday", "hour"],
        all_hours,
        _aggregate_by_hour_of_week(
            actions,
            "time",
            logins=f"count_if({IS_LOGIN})",
            saves=f"count_if({IS_SAVE})",
            n_users="count(DISTINCT user_id)",
        ),
        _aggregate_by_hour_of_week(jobs, "started", n_jobs="count(*)"),
        _aggregate_by_hour_of_week(images, "created", n_images="count(*)"),
    )


def detect_daily_anomalies(
    actions: DataFrame, jobs: DataFrame, images: DataFrame, first: date, last: date
) -> DataFrame:
    """Classify each metric's daily count against its same-weekday median over the prior four weeks."""
    events = union_all(
        actions.filter(IS_REPORTED).selectExpr(
            f"IF({IS_LOGIN}, 'logins', 'saves') AS metric",
            "date(time) AS day",
            "1 AS n",
        ),
        jobs.selectExpr("'jobs' AS metric", "date(started) AS day", "1 AS n"),
        images.selectExpr("'images' AS metric", "date(created) AS day", "1 AS n"),
    ).filter(f"day BETWEEN {literal(first - BASELINE_WINDOW)} AND {literal(last)}")
    date_spine = build_date_range(
        actions.sparkSession, "day", first - BASELINE_WINDOW, last
    )
    trailing_window = """OVER (
        PARTITION BY metric, weekday(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"""
    trimmed_sum = f"sum(n) {trailing_window} - min(n) {trailing_window} - max(n) {trailing_window}"
    verdict_expr = f"""CASE
        WHEN n > expected * {ANOMALY_FACTOR} THEN 'high'
        WHEN n < expected / {ANOMALY_FACTOR} THEN 'low'
        ELSE 'normal'
    END"""
    return (
        sum_by_key(
            ["metric", "day"], events, explode_values(date_spine, "metric", METRICS)
        )
        .selectExpr("*", f"({trimmed_sum}) / 2 AS expected")
        .filter(f"day >= {literal(first)}")
        .selectExpr("*", f"{verdict_expr} AS verdict")
    )


def hourly_activity_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute load by weekday and hour, for scheduling maintenance and reports."""
    return compute_hourly_load(*read_tables(spark, source, "actions", "jobs", "images"))


def daily_usage_anomalies(
    spark: SparkSession,
    source: Source,
    first: date = defaults.HISTORY_START + BASELINE_WINDOW,
    last: date = defaults.HISTORY_END,
) -> DataFrame:
    """Flag days whose login, save, job or upload counts are anomalous for their weekday."""
    input_period = full_day_period(first - BASELINE_WINDOW, last)
    actions, jobs, images = read_tables(
        spark, source, "actions", "jobs", "images", during=input_period
    )
    return detect_daily_anomalies(actions, jobs, images, first, last)
