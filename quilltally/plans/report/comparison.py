"""Period-over-period comparison of report metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.expressions import literal, aliased_columns, value_if
from quilltally.periods import Period
from quilltally.plans.report.figures import WINDOW_METRICS, read_window_metrics
from quilltally.sources.tables import Source


def compare_periods(metrics: DataFrame, current_period: Period) -> DataFrame:
    """Return one row per metric, with its change from the previous period to ``current_period``."""
    is_current = f"as_of = {literal(current_period.as_of)}"
    return (
        metrics.unpivot("as_of", list(WINDOW_METRICS), "figure", "amount")
        .groupBy("figure")
        .agg(
            *aliased_columns(
                value=f"max({value_if(is_current, 'amount')})",
                previous_value=f"max({value_if(f'NOT {is_current}', 'amount')})",
            )
        )
        .selectExpr(
            "*",
            "value - previous_value AS change",
            "try_divide(value - previous_value, abs(previous_value)) AS relative_change",
        )
    )


def report_changes(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
) -> DataFrame:
    """Compare a period's metrics with those of the preceding period of the same length."""
    period = Period(as_of, days)
    metrics = read_window_metrics(
        spark, source, [Period(period.first_day, days), period]
    )
    return compare_periods(metrics, period)
