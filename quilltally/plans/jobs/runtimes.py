"""Engine runtime statistics and training yield."""

from pyspark.sql import DataFrame, SparkSession

from quilltally import codes
from quilltally.functions.expressions import aliased_columns, is_in, value_if
from quilltally.functions.jobs import DURATION_MS, ENGINE, IS_FINISHED, IS_TIMED
from quilltally.functions.times import trunc_to_month, trunc_to_week
from quilltally.operators.frames import sum_by_key
from quilltally.operators.percentiles import exact_percentiles
from quilltally.sources.tables import Source, read_table, read_tables

PERCENTILES = {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99, "max_ms": 100}
_ENGINE_MONTH = ["engine", "month"]


def get_engine_runs(jobs: DataFrame) -> DataFrame:
    """Return finished engine jobs with a start time: ``engine, month, duration_ms, total_work``."""
    return jobs.filter(f"{IS_TIMED} AND started IS NOT NULL").select(
        *aliased_columns(
            engine=ENGINE, month=trunc_to_month("started"), duration_ms=DURATION_MS
        ),
        "total_work",
    )


def compute_duration_stats(jobs: DataFrame) -> DataFrame:
    """Compute the exact percentiles, maximum and mean of job duration per engine and month."""
    runs = get_engine_runs(jobs).filter("duration_ms >= 0")
    stats = exact_percentiles(runs, _ENGINE_MONTH, "duration_ms", **PERCENTILES)
    return stats.selectExpr(
        *_ENGINE_MONTH, "size AS n_jobs", *PERCENTILES, "mean AS mean_ms"
    )


def fit_duration_regressions(jobs: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on page count per engine and month; null if undefined."""
    pages_vary = "min(total_work) < max(total_work)"
    pages_and_duration_vary = f"{pages_vary} AND min(duration_ms) < max(duration_ms)"
    return (
        get_engine_runs(jobs)
        .filter("duration_ms > 0 AND total_work > 0")
        .groupBy(*_ENGINE_MONTH)
        .agg(
            *aliased_columns(
                n_jobs="count(*)",
                ms_per_page=value_if(pages_vary, "regr_slope(duration_ms, total_work)"),
                startup_ms=value_if(
                    pages_vary, "regr_intercept(duration_ms, total_work)"
                ),
                r_squared=value_if(
                    pages_and_duration_vary, "regr_r2(duration_ms, total_work)"
                ),
            )
        )
    )


def compute_training_yield(jobs: DataFrame, htr: DataFrame) -> DataFrame:
    """Aggregate training jobs, training time, new models and trained words by week."""
    is_training = is_in("job_impl", codes.ENGINES["training"])
    training_runs = jobs.filter(
        f"{IS_FINISHED} AND {is_training} AND started IS NOT NULL"
    ).select(
        *aliased_columns(
            week=trunc_to_week("started"), training_jobs="1", training_ms=DURATION_MS
        )
    )
    trained_models = htr.filter("created IS NOT NULL").select(
        *aliased_columns(week=trunc_to_week("created"), models="1", words="nr_of_words")
    )
    # The unpartitioned window for the running sum only processes one row per week.
    return sum_by_key(["week"], training_runs, trained_models).selectExpr(
        "*",
        f"{value_if('words > 0', 'training_ms / words')} AS ms_per_word",
        "sum(models) OVER (ORDER BY week) AS models_to_date",
    )


def runtime_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Report exact job duration percentiles per engine and month."""
    return compute_duration_stats(read_table(spark, source, "jobs"))


def engine_cost_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each engine's start-up time and time per page by month, as a basis for quotas."""
    return fit_duration_regressions(read_table(spark, source, "jobs"))


def weekly_training_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekly training time with the number of models and trained words produced."""
    return compute_training_yield(*read_tables(spark, source, "jobs", "htr"))
