"""Ingestion delay metrics for actions, used to decide how long to wait before publishing."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import ACTION_KEY
from quilltally.functions.expressions import aliased_columns
from quilltally.functions.times import to_midnight, trunc_to_week
from quilltally.operators.percentiles import exact_percentiles
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_table

# Hours after the end of a day at which completeness is measured
DELAY_THRESHOLDS_HOURS = (0, 1, 24, 168)


def compute_ingestion_delays(actions: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and the share of actions loaded by each threshold, per week.

    The delay runs from an action's event time to its first load time, floored at 0. Completeness
    ratios include duplicate deliveries, consistent with the report.
    """
    dated_actions = actions.filter("time IS NOT NULL")
    first_load_delay = "greatest((min(loaded_at) - time) div INTERVAL '1' SECOND, 0)"
    delays = materialise(
        dated_actions.groupBy(*ACTION_KEY)
        .agg(*aliased_columns(delay_s=first_load_delay))
        .select(*aliased_columns(week=trunc_to_week("time")), "delay_s")
    )
    lateness = f"loaded_at - {to_midnight('date(time) + 1')}"
    completeness = {
        f"complete_after_{hours}h": f"avg(int({lateness} <= INTERVAL '{hours}' HOUR))"
        for hours in DELAY_THRESHOLDS_HOURS
    }
    percentiles = exact_percentiles(
        delays, ["week"], "delay_s", p50_delay_s=50, p99_delay_s=99
    )
    weekly_stats = dated_actions.groupBy(
        *aliased_columns(week=trunc_to_week("time"))
    ).agg(*aliased_columns(n_actions="count(*)", **completeness))
    return weekly_stats.join(percentiles.drop("size", "mean"), "week")


def delivery_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Report action ingestion delays and daily report completeness at each threshold, by week."""
    return compute_ingestion_delays(read_table(spark, source, "actions"))
