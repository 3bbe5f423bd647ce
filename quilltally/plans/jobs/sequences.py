"""Job sequence analysis per document. Jobs are ordered by ``started``, then by ``jobid``."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns, all_not_null, value_if
from quilltally.functions.jobs import IS_FAILED, IS_FINISHED
from quilltally.operators.joins import lookup_join
from quilltally.operators.ordered import (
    with_window_measures,
    first_after,
    last_before,
    sum_after,
)
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_table

_JOB_ORDER = ("started", "jobid")

# Jobs that share this key are treated as attempts at the same work.
_RETRY_KEY = ("userid", "docid", "job_impl")


def find_failure_recoveries(jobs: DataFrame) -> DataFrame:
    """Return each failed job with its first successful retry and the failure count in between."""
    attempts = jobs.filter(
        f"({IS_FAILED} OR {IS_FINISHED}) AND {all_not_null(*_RETRY_KEY, 'started')}"
    )
    failures = materialise(
        with_window_measures(
            attempts.select(*_RETRY_KEY, *_JOB_ORDER, "state"),
            _RETRY_KEY,
            _JOB_ORDER,
            recovered_by=first_after(value_if(IS_FINISHED, "jobid")),
            recovered_at=first_after(value_if(IS_FINISHED, "started")),
            later_failures=sum_after(f"int({IS_FAILED})"),
        )
        .filter(IS_FAILED)
        .drop("started", "state")
    )
    # For the last failure before a recovery, later_failures counts only post-recovery failures.
    post_recovery_counts = failures.groupBy("recovered_by").agg(
        *aliased_columns(beyond="min(later_failures)")
    )
    return lookup_join(
        failures, post_recovery_counts, "recovered_by", "left", spread_by="jobid"
    ).selectExpr(
        "jobid",
        *_RETRY_KEY,
        "recovered_by",
        "recovered_at",
        "later_failures - coalesce(beyond, 0) AS further_failures",
    )


def count_job_transitions(jobs: DataFrame) -> DataFrame:
    """Count transitions and distinct documents for each pair of consecutive job types."""
    document_jobs = jobs.filter(all_not_null("docid", "type", "started")).selectExpr(
        "docid", *_JOB_ORDER, "type AS to_type"
    )
    return (
        with_window_measures(
            document_jobs, ["docid"], _JOB_ORDER, from_type=last_before("to_type")
        )
        .filter("from_type IS NOT NULL")
        .groupBy("from_type", "to_type")
        .agg(
            *aliased_columns(
                n_transitions="count(*)", n_documents="count(DISTINCT docid)"
            )
        )
        .selectExpr(
            "*",
            "n_transitions / sum(n_transitions) OVER (PARTITION BY from_type) AS share",
        )
    )


def failed_job_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether and when each failed job was successfully retried by its owner."""
    return find_failure_recoveries(read_table(spark, source, "jobs"))


def job_type_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Report job type transitions within documents to show the workflows users actually follow."""
    return count_job_transitions(read_table(spark, source, "jobs"))
