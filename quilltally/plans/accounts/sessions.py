"""Sessionisation of user actions by inactivity timeout."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_SAVE
from quilltally.functions.expressions import aliased_columns
from quilltally.functions.times import to_midnight
from quilltally.sources.tables import Source, read_table


def sessionise_actions(actions: DataFrame, pause_minutes: int) -> DataFrame:
    """Return one row per session, splitting on gaps of more than ``pause_minutes``.

    Actions are pre-aggregated into intraday buckets as wide as the timeout, so no bucket spans two
    sessions. Each user's window then has a few dozen rows per day, even for a service account.
    """
    if pause_minutes < 1:
        raise ValueError(f"the pause must be at least a minute, got {pause_minutes}")
    timeout = f"INTERVAL '{pause_minutes:d}' MINUTE"
    user_window = "OVER (PARTITION BY user_id ORDER BY first_action)"
    time_bucket = aliased_columns(
        day="date(time)", stretch=f"(time - {to_midnight('date(time)')}) div {timeout}"
    )
    inactivity_gap = f"first_action - lag(last_action) {user_window}"
    return (
        actions.filter("user_id IS NOT NULL AND time IS NOT NULL")
        .groupBy("user_id", *time_bucket)
        .agg(
            *aliased_columns(
                first_action="min(time)",
                last_action="max(time)",
                n_actions="count(*)",
                saves=f"count_if({IS_SAVE})",
            )
        )
        .selectExpr("*", f"{inactivity_gap} > {timeout} AS after_pause")
        .selectExpr("*", f"count_if(after_pause) {user_window} AS session")
        .groupBy("user_id", "session")
        .agg(
            *aliased_columns(
                session_start="min(first_action)",
                session_end="max(last_action)",
                n_actions="sum(n_actions)",
                saves="sum(saves)",
            )
        )
        .drop("session")
    )


def editing_sessions(
    spark: SparkSession, source: Source, pause_minutes: int = 30
) -> DataFrame:
    """List each user's sessions with their start and end times and action and save counts."""
    return sessionise_actions(read_table(spark, source, "actions"), pause_minutes)
