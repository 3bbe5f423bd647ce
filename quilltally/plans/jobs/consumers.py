"""Engine runtime by user. Unlike the report's leaderboards, these rankings cover every user."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quilltally import codes, defaults
from quilltally.functions.expressions import literal, aliased_columns, is_in, value_if
from quilltally.functions.jobs import DURATION_MS, ENGINE, IS_FINISHED, IS_TIMED
from quilltally.operators.ordered import sum_after, sum_before
from quilltally.operators.ranking import rank_all_users
from quilltally.periods import WEEKLY, Period, due_periods, enclosing_period
from quilltally.plans.report.boards import BOARD_SIZES, runtime_scores
from quilltally.plans.report.inputs import assign_jobs_to_periods
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_table

# An engine's heavy users are the smallest set that accounts for this share of its runtime.
HEAVY_USAGE_SHARE = 0.8


def compute_usage_concentration(jobs: DataFrame) -> DataFrame:
    """Rank each engine's users by runtime, with their share and the running total."""
    usage = materialise(
        jobs.filter(IS_TIMED)
        .groupBy(*aliased_columns(engine=ENGINE, user_name="userid"))
        .agg(*aliased_columns(runtime_ms=f"sum({DURATION_MS})"))
        .filter("runtime_ms > 0")
    )
    ranked = rank_all_users(
        usage,
        ["engine"],
        "runtime_ms",
        ahead_ms=sum_before("runtime_ms"),
        behind_ms=sum_after("runtime_ms"),
    )
    total_ms = "(ahead_ms + runtime_ms + behind_ms)"
    return ranked.selectExpr(
        "engine",
        "rank",
        "user_name",
        "runtime_ms",
        f"runtime_ms / {total_ms} AS share",
        "ahead_ms + runtime_ms AS cumulative_ms",
        f"ahead_ms < {HEAVY_USAGE_SHARE}BD * {total_ms} AS heavy",
    )


def compute_rank_changes(
    jobs: DataFrame, weeks: Sequence[Period], engine: str
) -> DataFrame:
    """Return an engine's weekly leaderboards with each user's previous rank and streak length.

    ``weeks`` must be consecutive. The first is only a baseline and is excluded from the result.
    """
    engine_jobs = jobs.filter(IS_FINISHED).filter(
        is_in("job_impl", codes.ENGINES[engine])
    )
    weekly_runtimes = runtime_scores(assign_jobs_to_periods(engine_jobs, weeks))
    scores = materialise(
        weekly_runtimes.selectExpr("as_of", "user_name", "value AS runtime_ms")
    )
    # Each user has at most one row per week, so the window partitions are small.
    user_window = "OVER (PARTITION BY user_name ORDER BY as_of)"
    ran_last_week = f"lag(as_of) {user_window} = as_of - 7"
    return (
        rank_all_users(scores, ["as_of"], "runtime_ms")
        .selectExpr(
            "as_of",
            "rank",
            "user_name",
            "runtime_ms",
            f"{value_if(ran_last_week, f'lag(rank) {user_window}')} AS previous_rank",
            f"{value_if(ran_last_week, f'lag(runtime_ms) {user_window}')} AS previous_runtime_ms",
        )
        .filter(f"rank <= {BOARD_SIZES[engine]} AND as_of > {literal(weeks[0].as_of)}")
        .selectExpr("*", f"as_of - 7 * row_number() {user_window} AS streak")
        .selectExpr(
            "* EXCEPT (streak)",
            "row_number() OVER (PARTITION BY user_name, streak ORDER BY as_of) AS weeks_on_board",
        )
    )


def runtime_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all users by their share of each engine's runtime, to measure usage concentration."""
    return compute_usage_concentration(read_table(spark, source, "jobs"))


def leaderboard_movement(
    spark: SparkSession,
    source: Source,
    first: date = defaults.HISTORY_START,
    last: date = defaults.HISTORY_END,
    engine: str = "htr",
) -> DataFrame:
    """Track an engine's weekly top users, with previous rank and consecutive leaderboard weeks."""
    if engine not in codes.ENGINES:
        raise ValueError(
            f"unknown engine {engine!r}; choose from {', '.join(codes.ENGINES)}"
        )
    report_weeks = [
        period for period in due_periods(first, last) if period.days == WEEKLY
    ]
    if not report_weeks:
        raise ValueError(f"there is no Sunday from {first} to {last}")
    weeks = [
        Period(report_weeks[0].as_of - timedelta(days=WEEKLY), WEEKLY),
        *report_weeks,
    ]
    return compute_rank_changes(
        read_table(spark, source, "jobs", enclosing_period(weeks)), weeks, engine
    )
