"""Ad hoc report requests, whose period length is unvalidated user input."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_KNOWN_LOGIN, IS_SAVE
from quilltally.functions.expressions import aliased_columns, value_if
from quilltally.functions.times import to_midnight, period_label, to_time_slot
from quilltally.operators.frames import union_all
from quilltally.operators.joins import lookup_join
from quilltally.operators.windows import sum_over_windows, count_visits_by_slot
from quilltally.periods import DAILY, EPOCH, PERIOD_KEY, Period
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, open_tables

REJECTED_TABLE = "rejected_requests"
MAX_REQUESTED_DAYS = 36_500


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to invalid requests, and ``as_of`` and ``days`` to valid ones."""
    parsed_days = "try_cast(days_arg AS INT)"
    reason = rf"""CASE
        WHEN launched_at IS NULL THEN 'no launch time'
        WHEN days_arg IS NULL THEN 'no period length'
        WHEN days_arg NOT RLIKE r'\A\+?[0-9]+\z' THEN 'period length is not a plain number'
        WHEN {parsed_days} BETWEEN 1 AND {MAX_REQUESTED_DAYS} THEN NULL
        ELSE 'period length is not from 1 to {MAX_REQUESTED_DAYS}'
    END"""
    is_valid = "reason IS NULL"
    return requests_df.selectExpr("*", f"{reason} AS reason").select(
        "*",
        *aliased_columns(
            as_of=value_if(is_valid, "date(launched_at)"),
            days=value_if(is_valid, parsed_days),
        ),
    )


def compute_request_metrics(
    validated_df: DataFrame, actions_df: DataFrame, jobs_df: DataFrame
) -> DataFrame:
    """Return one row per request with its status and, if valid, its period's headline metrics.

    Fact rows are pre-aggregated once per time slot and the metrics are computed from those
    aggregates, so fact rows do not fan out with the number of requests or their period lengths.
    """
    windows_df = (
        validated_df.filter("reason IS NULL")
        .select(
            *PERIOD_KEY,
            *aliased_columns(
                first_slot=to_time_slot(to_midnight("as_of - days")),
                last_slot=to_time_slot(to_midnight("as_of")),
            ),
        )
        .distinct()
    )
    saves_df = actions_df.filter(IS_SAVE)
    slot_counts_df = union_all(
        count_visits_by_slot(
            actions_df.filter(IS_KNOWN_LOGIN), "user_id", "time", "active_users"
        ),
        saves_df.groupBy(*aliased_columns(slot=to_time_slot("time"))).agg(
            *aliased_columns(save_actions="count(*)")
        ),
        jobs_df.groupBy(*aliased_columns(slot=to_time_slot("started"))).agg(
            *aliased_columns(jobs_started="count(*)")
        ),
    )
    metrics_df = sum_over_windows(slot_counts_df, windows_df)
    return lookup_join(
        validated_df, metrics_df, PERIOD_KEY, "left", spread_by="request_id"
    ).selectExpr(
        "request_id",
        "IF(reason IS NULL, 'ok', 'rejected') AS status",
        *PERIOD_KEY,
        f"{value_if('reason IS NULL', period_label('days'))} AS label",
        f"{to_midnight('as_of - days')} AS window_start",
        "active_users",
        "save_actions",
        "jobs_started",
    )


def requested_reports(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Process all ad hoc report requests and store the rejected ones with their reasons."""
    tables = open_tables(spark, source, "report_requests", "actions", "jobs")
    validated_df = validate_requests(tables.read("report_requests"))
    rejected_df = validated_df.filter("reason IS NOT NULL").drop(*PERIOD_KEY)
    ParquetStore(spark, store).replace(REJECTED_TABLE, rejected_df)
    span_days_expr = "datediff(max(as_of), min(as_of - days))"
    max_as_of, span_days = validated_df.selectExpr("max(as_of)", span_days_expr).first()
    # With no valid requests, no fact rows are needed, so fall back to an arbitrary day.
    span = Period(max_as_of or EPOCH, span_days or DAILY)
    return compute_request_metrics(
        validated_df, tables.read("actions", span), tables.read("jobs", span)
    )
