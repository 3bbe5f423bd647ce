"""Approximate quantiles and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_SAVE
from quilltally.functions.expressions import aliased_columns, all_not_null
from quilltally.functions.jobs import DURATION_MS, IS_FINISHED
from quilltally.functions.times import trunc_to_month, trunc_to_week
from quilltally.sources.tables import Source, read_table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# At this capacity, the frequent-items sketch's error is under 0.025 percent of the row count.
MAX_TRACKED_NAMES = 12_000
# Given that error, this threshold keeps all names at 0.5 percent or more and none below 0.4 percent.
HEAVY_HITTER_SHARE = 0.0045


def estimate_page_time_quantiles(jobs: DataFrame) -> DataFrame:
    """Estimate quantiles of milliseconds per page for each implementation and week."""
    is_measurable = f"{IS_FINISHED} AND total_work > 0 AND endtime >= starttime"
    ms_per_page = f"{DURATION_MS} / total_work"
    return (
        jobs.filter(f"{is_measurable} AND {all_not_null('started', 'job_impl')}")
        .groupBy("job_impl", *aliased_columns(week=trunc_to_week("started")))
        .agg(
            *aliased_columns(
                n_jobs="count(*)",
                paces=f"percentile_approx({ms_per_page}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "* EXCEPT (paces)", "paces[0] AS p50", "paces[1] AS p90", "paces[2] AS p99"
        )
    )


def estimate_top_savers(actions: DataFrame) -> DataFrame:
    """Estimate save counts for user names with at least ``HEAVY_HITTER_SHARE`` of a month's saves."""
    top_k = int(1 / HEAVY_HITTER_SHARE) + 1
    return (
        actions.filter(f"{IS_SAVE} AND {all_not_null('user_name', 'time')}")
        .groupBy(*aliased_columns(month=trunc_to_month("time")))
        .agg(
            *aliased_columns(
                month_saves="count(*)",
                frequent=f"approx_top_k(user_name, {top_k}, {MAX_TRACKED_NAMES})",
            )
        )
        .selectExpr("month", "inline(frequent) AS (user_name, saves)", "month_saves")
        .filter(f"saves >= {HEAVY_HITTER_SHARE} * month_saves")
    )


def page_time_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly quantiles of time per page for each implementation, to detect slowdowns."""
    return estimate_page_time_quantiles(read_table(spark, source, "jobs"))


def heavy_savers_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find each month's heavy hitters by save count, such as scripts and service accounts."""
    return estimate_top_savers(read_table(spark, source, "actions"))
