"""Job state history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.operators.ordered import (
    with_window_measures,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from quilltally.sources.scratch import materialise
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, read_table


def build_state_intervals(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Collapse each job's consecutive changes with the same state into one interval row.

    Changes are deduplicated and ordered by ``change_id``. Deletion is treated as its own state.
    ``extra_columns`` are taken from the first change in each interval.
    """
    columns = (
        "jobid",
        "change_id",
        "changed_at",
        "deleted",
        "IF(deleted, NULL, state) AS state",
    )
    distinct_changes = materialise(
        changes.selectExpr(*columns, *extra_columns).distinct()
    )
    with_previous_state = with_window_measures(
        distinct_changes,
        ["jobid"],
        ["change_id"],
        previous=last_before("struct(deleted, state)"),
        later_changes=sum_after("1"),
    )
    interval_starts = materialise(
        with_previous_state.filter(
            "NOT previous <=> struct(deleted, state)"
        ).selectExpr(*distinct_changes.columns, "later_changes + 1 AS changes_left")
    )
    intervals = with_window_measures(
        interval_starts,
        ["jobid"],
        ["change_id"],
        earlier_spells=sum_before("1"),
        following=first_after("struct(changed_at, changes_left, state)"),
    )
    return intervals.selectExpr(
        "jobid",
        "int(earlier_spells + 1) AS spell_no",
        "state",
        "deleted",
        "changes_left - coalesce(following.changes_left, 0) AS n_changes",
        "changed_at AS valid_from",
        "following.changed_at AS valid_to",
        "following.state AS next_state",
        *extra_columns,
    )


def job_state_history(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Store the job change feed as a state history, showing how long jobs waited and ran."""
    intervals = build_state_intervals(read_table(spark, source, "job_changes")).drop(
        "next_state"
    )
    return ParquetStore(spark, store).replace("job_state_history", intervals)
