"""Job concurrency and occupancy per engine.

A job runs over the half-open interval ``[starttime, endtime)``, in epoch milliseconds, and days
are in UTC. Concurrency is computed with a sweep line: each job emits a +1 and a -1 event
regardless of its duration, and the events are summed cumulatively in time order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import codes, defaults
from quilltally.functions.expressions import literal, aliased_columns, value_if
from quilltally.functions.jobs import DURATION_MS, ENGINE, HAS_ENGINE, IS_FINISHED
from quilltally.functions.times import DAY_MS, HOUR_MS, epoch_ms_to_date
from quilltally.operators.frames import sum_by_key, build_date_range, explode_values
from quilltally.periods import EPOCH
from quilltally.sources.tables import Source, read_table


def _build_engine_calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    return explode_values(
        build_date_range(spark, "day", first, last), "engine", codes.ENGINES
    )


def _clip_runs_to_range(jobs: DataFrame, first: date, last: date) -> DataFrame:
    """Clip engine jobs to the date range as ``from_ms`` and ``to_ms``, null if there is no overlap."""
    range_start = (first - EPOCH).days * DAY_MS
    range_end = ((last - EPOCH).days + 1) * DAY_MS
    overlaps = f"endtime > {range_start} AND starttime < {range_end}"
    return jobs.filter(f"{HAS_ENGINE} AND endtime > starttime").select(
        "*",
        *aliased_columns(
            engine=ENGINE,
            from_ms=value_if(overlaps, f"greatest(starttime, {range_start})"),
            to_ms=value_if(overlaps, f"least(endtime, {range_end})"),
        ),
    )


def compute_daily_peak_concurrency(
    jobs: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the peak job concurrency per engine and day, and when it was first reached.

    Running sums are computed in parallel within each hour, so the per-engine window only has to
    process hourly totals.
    """
    job_deltas = (
        _clip_runs_to_range(jobs, first, last)
        .filter("from_ms IS NOT NULL")
        .selectExpr("engine", "stack(2, from_ms, 1, to_ms, -1) AS (at_ms, step)")
    )
    day_starts = _build_engine_calendar(jobs.sparkSession, first, last).selectExpr(
        "engine", f"unix_date(day) * {DAY_MS}L AS at_ms"
    )
    hourly_stats = (
        sum_by_key(["engine", "at_ms"], job_deltas, day_starts)
        .selectExpr("*", f"at_ms - pmod(at_ms, {HOUR_MS}) AS hour_ms")
        .selectExpr(
            "*", "sum(step) OVER (PARTITION BY engine, hour_ms ORDER BY at_ms) AS rise"
        )
        .groupBy("engine", "hour_ms")
        .agg(
            *aliased_columns(
                net="sum(step)",
                rise="max(rise)",
                at_ms="max_by(at_ms, struct(rise, -at_ms))",
            )
        )
    )
    return (
        hourly_stats.selectExpr(
            "*",
            "sum(net) OVER (PARTITION BY engine ORDER BY hour_ms) - net + rise AS running",
        )
        .groupBy("engine", *aliased_columns(day=epoch_ms_to_date("hour_ms")))
        .agg(
            *aliased_columns(
                peak_jobs="max(running)",
                peak_at_ms=value_if(
                    "max(running) > 0", "max_by(at_ms, struct(running, -at_ms))"
                ),
            )
        )
        .filter(f"day <= {literal(last)}")
    )


def compute_daily_occupancy(jobs: DataFrame, first: date, last: date) -> DataFrame:
    """Return the actual and booked runtime of finished jobs per engine and day.

    Actual runtime is a full day per running job, minus the ``idle_ms`` before it starts and after
    it ends. Booked runtime attributes a job's whole duration to its start date.
    """
    events_expr = f"""stack(3,
        {epoch_ms_to_date("from_ms")}, 1, 0, pmod(from_ms, {DAY_MS}), 0L,
        {epoch_ms_to_date("to_ms - 1")}, 0, 1, pmod(-to_ms, {DAY_MS}), 0L,
        date(started), 0, 0, 0L, {DURATION_MS}
    ) AS (day, begun, ended, idle_ms, booked_ms)"""
    job_events = (
        _clip_runs_to_range(jobs.filter(IS_FINISHED), first, last)
        .selectExpr("engine", events_expr)
        .filter(f"day BETWEEN {literal(first)} AND {literal(last)}")
    )
    running_jobs_expr = (
        "sum(begun - ended) OVER (PARTITION BY engine ORDER BY day) + ended"
    )
    return (
        sum_by_key(
            ["engine", "day"],
            job_events,
            _build_engine_calendar(jobs.sparkSession, first, last),
        )
        .selectExpr("*", f"{running_jobs_expr} AS running_jobs")
        .selectExpr(
            "engine",
            "day",
            f"running_jobs * {DAY_MS} - idle_ms AS busy_ms",
            "running_jobs",
            "booked_ms",
        )
    )


def peak_job_concurrency(
    spark: SparkSession,
    source: Source,
    first: date = defaults.HISTORY_START,
    last: date = defaults.HISTORY_END,
) -> DataFrame:
    """Compute each engine's daily peak job concurrency, for sizing worker pools."""
    return compute_daily_peak_concurrency(
        read_table(spark, source, "jobs"), first, last
    )


def daily_engine_occupancy(
    spark: SparkSession,
    source: Source,
    first: date = defaults.HISTORY_START,
    last: date = defaults.HISTORY_END,
) -> DataFrame:
    """Compare each day's actual runtime with the runtime the report attributes to that day."""
    return compute_daily_occupancy(read_table(spark, source, "jobs"), first, last)
