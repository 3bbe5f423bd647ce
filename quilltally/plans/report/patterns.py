"""Job runtime by implementation pattern, including implementations with no engine in the report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from quilltally import defaults
from quilltally.functions.jobs import DURATION_MS, IS_FINISHED
from quilltally.operators.frames import sum_by_key
from quilltally.operators.ranking import top_users
from quilltally.periods import Period
from quilltally.sources.tables import Source, read_table

# One engine family, all training jobs, the recognition job with a one-character suffix, and all jobs
DEFAULT_PATTERNS = ("CITlab%", "%Training%", "CITlabHtrJob_", "%")


def compute_runtime_by_pattern(
    jobs_df: DataFrame, patterns: Sequence[str], size: int
) -> DataFrame:
    """Return the total runtime of finished jobs (rank 0) and the top users for each pattern.

    A pattern must match all of ``job_impl``: ``%`` matches any text and ``_`` a single character.
    All other characters match literally.
    """
    if isinstance(patterns, str) or not patterns:
        raise ValueError("patterns must be a list of at least one pattern")
    unique_patterns = list(dict.fromkeys(patterns))
    job_impl = col("job_impl")
    matches = [
        when(job_impl.like(pattern.replace("\\", "\\\\")), pattern)
        for pattern in unique_patterns
    ]
    # Emit a user row and a total row for each match, so one scan computes both aggregates.
    contributions_df = (
        jobs_df.filter(IS_FINISHED)
        .withColumn("pattern", explode(array_compact(array(*matches))))
        .selectExpr(
            "pattern",
            "stack(2, true, string(NULL), false, userid) AS (is_total, user_name)",
            f"{DURATION_MS} AS runtime_ms",
            "total_work AS work_units",
        )
    )
    placeholder_totals_df = jobs_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(unique_patterns)).alias("pattern"), lit(True).alias("is_total")
    )
    aggregated_df = sum_by_key(
        ["pattern", "is_total", "user_name"], contributions_df, placeholder_totals_df
    )
    return top_users(
        aggregated_df, ["pattern", "is_total"], "runtime_ms", size
    ).selectExpr(
        "pattern",
        "IF(is_total, 0, rank) AS rank",
        "user_name",
        "runtime_ms",
        "work_units",
    )


def pattern_runtime(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
    size: int = 10,
) -> DataFrame:
    """Return one period's runtime and top users for each job implementation pattern."""
    jobs_df = read_table(spark, source, "jobs", Period(as_of, days))
    return compute_runtime_by_pattern(jobs_df, patterns, size)
