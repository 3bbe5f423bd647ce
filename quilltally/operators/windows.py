"""Assignment of facts to report periods without a range join."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from quilltally.functions.expressions import literal, aliased_columns, value_if, total
from quilltally.functions.times import to_time_slot, is_within_period
from quilltally.operators.frames import sum_by_key
from quilltally.periods import PERIOD_KEY, Period, time_slot, enclosing_period

_PERIOD_ARRAY_TYPE = (
    "ARRAY<STRUCT<as_of: DATE, days: INT, first_slot: INT, last_slot: INT>>"
)

# Bucket size for joining windows to slot counts. A 100-year window explodes to roughly 2,000 rows.
_SLOTS_PER_RUN = 32


def explode_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Replicate a small aggregate per period, adding ``as_of, days, first_slot, last_slot``."""
    period_records = [
        {
            "as_of": period.as_of.isoformat(),
            "days": period.days,
            "first_slot": time_slot(period.start),
            "last_slot": time_slot(period.end),
        }
        for period in sorted(set(periods))
    ]
    periods_expr = (
        f"from_json({literal(json.dumps(period_records))}, '{_PERIOD_ARRAY_TYPE}')"
    )
    return df.selectExpr("*", f"inline({periods_expr})")


def build_period_table(spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
    """Return one row per period with ``as_of, days, first_slot, last_slot``."""
    return explode_periods(spark.range(1, numPartitions=1), periods).drop("id")


def assign_periods(
    fact_df: DataFrame, time_column: str, periods: Sequence[Period]
) -> DataFrame:
    """Return each fact once per period containing its timestamp, adding ``as_of`` and ``days``.

    Facts are not shuffled. Aggregating the result by period combines the replicated rows map-side.
    """
    if len(periods) == 1:
        return _with_period_key(
            fact_df.filter(is_within_period(time_column, periods[0])), periods[0]
        )
    candidates = fact_df.filter(
        is_within_period(time_column, enclosing_period(periods))
    )
    slotted_df = candidates.selectExpr("*", f"{to_time_slot(time_column)} AS slot")
    return assign_periods_by_slot(slotted_df, periods).drop("slot")


def assign_periods_by_slot(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Assign periods like :func:`assign_periods`, using ``slot`` instead of a timestamp."""
    if len(periods) == 1:
        (period,) = periods
        in_period = (
            f"slot BETWEEN {time_slot(period.start)} AND {time_slot(period.end)}"
        )
        return _with_period_key(df.filter(in_period), period)
    # Safe to broadcast: two rows per day of each period, regardless of data volume.
    period_slots = build_period_table(df.sparkSession, periods).selectExpr(
        *PERIOD_KEY, "explode(sequence(first_slot, last_slot)) AS slot"
    )
    return df.join(broadcast(period_slots), "slot")


def _with_period_key(df: DataFrame, period: Period) -> DataFrame:
    return df.selectExpr(
        "*", f"{literal(period.as_of)} AS as_of", f"{period.days} AS days"
    )


def count_visits_by_slot(
    events: DataFrame, visitor_column: str, time_column: str, output_column: str
) -> DataFrame:
    """Pre-aggregate visits so that :func:`sum_over_windows` can count distinct visitors.

    Counts visitors as ``output_column`` per ``slot`` and the ``previous_slot`` in which they were
    seen. Only a visitor's first visit in a window has no previous slot inside it, so each visitor
    is counted once. Deduplicating by slot leaves at most two rows per visitor per day.
    """
    previous_slot = f"lag(slot) OVER (PARTITION BY {visitor_column} ORDER BY slot)"
    return (
        events.selectExpr(visitor_column, f"{to_time_slot(time_column)} AS slot")
        .distinct()
        .selectExpr("slot", f"{previous_slot} AS previous_slot")
        .groupBy("slot", "previous_slot")
        .agg(*aliased_columns(**{output_column: "count(*)"}))
    )


def sum_over_windows(slot_counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Sum the measures in ``slot_counts`` over each of the distinct ``windows``.

    Windows have ``first_slot`` and ``last_slot`` and may be numerous, long and overlapping.
    ``slot_counts`` has ``slot``, ``previous_slot`` (null for a plain count) and the columns to sum.
    Its size is bounded by the date range, so the cost does not depend on the number of facts.
    """
    measures = [
        name for name in slot_counts.columns if name not in ("slot", "previous_slot")
    ]
    first_bucket, last_bucket = (
        f"floor({bound}_slot / {_SLOTS_PER_RUN})" for bound in ("first", "last")
    )
    window_buckets = windows.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS run"
    )
    count_condition = """slot BETWEEN first_slot AND last_slot
        AND (previous_slot IS NULL OR previous_slot < first_slot)"""
    window_totals = (
        slot_counts.selectExpr("*", f"floor(slot / {_SLOTS_PER_RUN}) AS run")
        .join(window_buckets, "run")
        .groupBy(*windows.columns)
        .agg(
            *aliased_columns(
                **{name: total(value_if(count_condition, name)) for name in measures}
            )
        )
    )
    return sum_by_key(windows.columns, windows, window_totals)
