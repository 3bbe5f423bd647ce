"""Streaming leaderboards of the top users by saves over a sliding seven-day window."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_SAVE
from quilltally.functions.expressions import aliased_columns
from quilltally.functions.times import to_midnight
from quilltally.operators.ranking import top_users
from quilltally.periods import WEEKLY
from quilltally.plans.report.boards import BOARD_SIZES
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.versioned import VersionedTable
from quilltally.streaming.runner import (
    WEEK_PARTITION,
    AVAILABLE_NOW,
    TriggerConfig,
    SourceFolder,
    in_weeks,
    run_aggregation,
    stream_table,
)


def leaderboards_table(store: ParquetStore) -> VersionedTable:
    schema = "as_of DATE, rank INT, user_name STRING, n BIGINT"
    return VersionedTable(store, "sliding_top_savers", schema)


def compute_sliding_leaderboards(daily_saves_df: DataFrame) -> DataFrame:
    """Compute a leaderboard for each date with saves in its seven-day window (bounds inclusive)."""
    as_of_expr = (
        f"explode(sequence(IF(at_midnight, day, day + 1), day + {WEEKLY})) AS as_of"
    )
    window_counts_df = (
        daily_saves_df.selectExpr(as_of_expr, "user_name", "n")
        .groupBy("as_of", "user_name")
        .agg(*aliased_columns(n="sum(n)"))
    )
    return top_users(window_counts_df, ["as_of"], "n", BOARD_SIZES["savers"])


def sliding_top_savers_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a seven-day leaderboard of top savers for each date from the actions stream.

    A late save can move any user onto a leaderboard, so all daily counts are retained and the
    leaderboards around the updated days are recomputed.
    """
    target = ParquetStore(spark, store)
    result_table = leaderboards_table(target)
    daily_saves_table = VersionedTable(
        target,
        "daily_saves",
        "day DATE, at_midnight BOOLEAN, user_name STRING, n BIGINT",
        WEEK_PARTITION,
    )
    group_columns = aliased_columns(
        day="date(time)", at_midnight=f"time = {to_midnight('date(time)')}"
    )
    counts_df = (
        stream_table(spark, source, "actions", pace)
        .filter(f"{IS_SAVE} AND time IS NOT NULL")
        .groupBy(*group_columns, "user_name")
        .agg(*aliased_columns(n="count(*)"))
    )

    def apply_updates(updates_df: DataFrame) -> None:
        daily_saves_table.upsert(updates_df, ["day", "at_midnight", "user_name"])
        # A save affects leaderboards in its own week and the next, which need a one-week lookback.
        affected_weeks, input_weeks = (
            daily_saves_table.partitions_of(
                updates_df.selectExpr(f"explode(array({day_exprs})) AS day")
            )
            for day_exprs in ("day, day + 7", "day - 7, day, day + 7")
        )
        ranked_df = compute_sliding_leaderboards(daily_saves_table.read(input_weeks))
        result_table.replace_where(ranked_df, in_weeks("as_of", affected_weeks))

    run_aggregation(counts_df, apply_updates, target, "sliding_top_savers", pace)
    return result_table.read()
