"""Job queue times. The report only covers the time after a worker picks up a job."""

from pyspark.sql import DataFrame, SparkSession

from quilltally import codes
from quilltally.functions.expressions import literal, aliased_columns, value_if
from quilltally.functions.jobs import ENGINE, HAS_ENGINE
from quilltally.operators.percentiles import exact_percentiles
from quilltally.plans.loading.history import build_state_intervals
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_table


def compute_queue_times(job_changes: DataFrame) -> DataFrame:
    """Return wait counts by outcome and wait time percentiles per engine and enqueue date.

    Each interval in the waiting state is one wait, so a resubmitted job counts twice. A wait counts
    as ``started`` if the next state is running, and as ``left_queue`` if the job ends or is deleted
    without being seen running. Percentiles only cover ``started`` waits.
    """
    elapsed_ms = "greatest((valid_to - valid_from) div INTERVAL '0.001' SECOND, 0)"
    wait_ms = value_if(f"next_state = {literal(codes.RUNNING)}", elapsed_ms)
    waits = materialise(
        build_state_intervals(job_changes, "job_impl")
        .filter(f"state = {literal(codes.WAITING)} AND {HAS_ENGINE}")
        .select(
            "valid_to",
            *aliased_columns(engine=ENGINE, day="date(valid_from)", wait_ms=wait_ms),
        )
    )
    keys = ["engine", "day"]
    counts = waits.groupBy(*keys).agg(
        *aliased_columns(
            waits="count(*)",
            started="count(wait_ms)",
            left_queue="count(valid_to) - count(wait_ms)",
            still_waiting="count_if(valid_to IS NULL)",
        )
    )
    percentiles = exact_percentiles(
        waits, keys, "wait_ms", p50_wait_ms=50, p90_wait_ms=90, max_wait_ms=100
    )
    return counts.join(percentiles.drop("size", "mean"), keys, "left")


def job_queue_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily queue times per engine, to identify undersized worker pools."""
    return compute_queue_times(read_table(spark, source, "job_changes"))
