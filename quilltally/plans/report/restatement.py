"""Restatement of published daily reports to account for late-arriving actions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.expressions import is_in
from quilltally.functions.times import to_midnight
from quilltally.periods import DAILY, Period, dates_between, enclosing_period
from quilltally.plans.report.figures import (
    compute_action_metrics,
    combine_period_metrics,
)
from quilltally.plans.report.inputs import assign_actions_to_periods
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, read_table

DAILY_TABLE = "daily_activity"
DAILY_SCHEMA = """as_of DATE, first_active_users BIGINT, first_save_actions BIGINT,
    active_users BIGINT, save_actions BIGINT, restated BOOLEAN"""


def read_published_metrics(store: ParquetStore, periods: Sequence[Period]) -> DataFrame:
    """Read the stored daily metrics for ``periods``, with both original and current values."""
    dates = [period.as_of for period in periods]
    return store.read(DAILY_TABLE, DAILY_SCHEMA).filter(is_in("as_of", dates))


def publish_first_versions(
    actions_df: DataFrame, periods: Sequence[Period], store: ParquetStore
) -> None:
    """Store metrics for each unpublished day, using the actions loaded by its midnight cutoff."""
    on_time_df = assign_actions_to_periods(actions_df, periods).filter(
        f"loaded_at <= {to_midnight('as_of')}"
    )
    first_versions_df = combine_period_metrics(
        periods, compute_action_metrics(on_time_df)
    ).selectExpr(
        "as_of",
        "active_users AS first_active_users",
        "save_actions AS first_save_actions",
        "active_users",
        "save_actions",
        "false AS restated",
    )
    unpublished_df = first_versions_df.join(
        read_published_metrics(store, periods), "as_of", "left_anti"
    )
    store.replace_partitions(DAILY_TABLE, unpublished_df, ["as_of"], tiny=True)


def restate_daily_metrics(
    actions_df: DataFrame, periods: Sequence[Period], store: ParquetStore
) -> None:
    """Recompute the daily metrics and overwrite only the partitions whose values changed."""
    current_df = combine_period_metrics(
        periods, compute_action_metrics(assign_actions_to_periods(actions_df, periods))
    )
    corrected_df = (
        read_published_metrics(store, periods)
        .alias("stored")
        .join(current_df.alias("now"), "as_of")
        .filter(
            "stored.active_users != now.active_users OR stored.save_actions != now.save_actions"
        )
        .selectExpr(
            "as_of",
            "first_active_users",
            "first_save_actions",
            "now.active_users",
            "now.save_actions",
            """now.active_users != first_active_users
                OR now.save_actions != first_save_actions AS restated""",
        )
    )
    store.replace_partitions(DAILY_TABLE, corrected_df, ["as_of"], tiny=True)


def report_restatement(
    spark: SparkSession,
    source: Source,
    first: date = defaults.BACKFILL_START,
    last: date = defaults.MONTH_END,
    store: StoreFolder = None,
) -> DataFrame:
    """Restate daily login and save metrics for late actions; return original and current values."""
    periods = [Period(as_of, DAILY) for as_of in dates_between(first, last)]
    actions_df = read_table(spark, source, "actions", enclosing_period(periods))
    report_store = ParquetStore(spark, store)
    publish_first_versions(actions_df, periods, report_store)
    restate_daily_metrics(actions_df, periods, report_store)
    return read_published_metrics(report_store, periods)
