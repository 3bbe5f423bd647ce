"""Account anomaly detection that reports outliers, with reasons, for administrator review.

Each signal's baseline is fitted on accounts with a nonzero value, using the median and the spread
up to the 90th percentile on a log scale. Both statistics are robust to outliers. An account's
deviation on a signal is the number of standard deviations it lies above the median.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_LOGIN
from quilltally.functions.clients import UNKNOWN_PLATFORM
from quilltally.functions.expressions import (
    literal,
    aliased_columns,
    all_not_null,
    value_if,
    total,
)
from quilltally.functions.jobs import DURATION_MS, IS_EXPORT, IS_FAILED
from quilltally.functions.times import HOUR_MS
from quilltally.operators.clients import with_platform
from quilltally.operators.joins import lookup_join
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_tables

# Maps each signal to the behaviour that a very high value suggests
SIGNALS = {
    "actions": "scripted",
    "actions_per_login": "scripted",
    "actions_per_day": "scripted",
    "hours_per_day": "scripted",
    "peak_hour_actions": "scripted",
    "logins_per_day": "shared",
    "peak_day_platforms": "shared",
    "peak_day_jobs": "abusive",
    "peak_day_exports": "abusive",
    "peak_day_failures": "abusive",
    "peak_day_machine_hours": "abusive",
}

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_P90_Z_SCORE = 1.2816
# Prevents small differences from inflating scores when nearly all accounts have the same value.
_MIN_SPREAD = 0.25


@dataclass(frozen=True)
class SignalBaseline:
    """Baseline statistics for one signal, on the scale ``log1p(value / unit)``."""

    unit: float
    median: float
    spread: float

    def deviation(self, column: str) -> str:
        return f"(log1p({column} / {self.unit}D) - {self.median}D) / {self.spread}D"


def _compute_action_signals(actions: DataFrame) -> DataFrame:
    hourly_counts = (
        actions.filter(all_not_null("user_id", "time"))
        .groupBy("user_id", *aliased_columns(day="date(time)", hour="hour(time)"))
        .agg(*aliased_columns(n="count(*)", logins=f"count_if({IS_LOGIN})"))
    )
    return hourly_counts.groupBy("user_id").agg(
        *aliased_columns(
            actions="sum(n)",
            actions_per_login="sum(n) / (sum(logins) + 1)",
            actions_per_day="sum(n) / count(DISTINCT day)",
            hours_per_day="count(*) / count(DISTINCT day)",
            peak_hour_actions="max(n)",
            logins_per_day="sum(logins) / count(DISTINCT day)",
        )
    )


def _compute_job_signals(jobs: DataFrame, sessions: DataFrame) -> DataFrame:
    daily_aggs = {
        "platforms": f"count(DISTINCT nullif(platform, {UNKNOWN_PLATFORM}))",
        "jobs": "count(*)",
        "exports": f"count_if({IS_EXPORT})",
        "failures": f"count_if({IS_FAILED})",
        "machine_hours": f"{total(value_if('endtime > starttime', DURATION_MS))} / {HOUR_MS}",
    }
    return (
        with_platform(jobs.filter(all_not_null("userid", "started")), sessions)
        .groupBy(*aliased_columns(user_name="userid", day="date(started)"))
        .agg(*aliased_columns(**daily_aggs))
        .groupBy("user_name")
        .agg(
            *aliased_columns(
                **{f"peak_day_{name}": f"max({name})" for name in daily_aggs}
            )
        )
    )


def compute_account_signals(
    actions: DataFrame, jobs: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per account in ``users`` or ``actions``, with its ``status`` and ``SIGNALS``.

    Jobs are joined on the account's current name, so erased accounts have only action signals.
    """
    registered_users = users.selectExpr(
        "user_id", "user_name", "IF(is_active, 'activated', 'not_activated') AS status"
    )
    accounts = registered_users.join(
        _compute_action_signals(actions), "user_id", "full"
    ).fillna("erased", ["status"])
    job_signals = _compute_job_signals(jobs, sessions)
    joined = lookup_join(
        accounts, job_signals, "user_name", "left", spread_by="user_id", keys_like=users
    )
    signal_exprs = {name: f"double(coalesce({name}, 0))" for name in SIGNALS}
    return joined.select(
        "user_id", "user_name", "status", *aliased_columns(**signal_exprs)
    )


def fit_signal_baselines(signals: DataFrame) -> dict[str, SignalBaseline]:
    """Fit a baseline per signal, normalising by the mean so that scores are scale-invariant."""
    nonzero_exprs = {name: f"nullif({name}, 0)" for name in SIGNALS}
    summary_exprs = {
        name: f"struct(avg({value}), percentile_approx({value}, array(0.5, 0.9)))"
        for name, value in nonzero_exprs.items()
    }
    baselines = {}
    for name, (mean, quantiles) in (
        signals.agg(*aliased_columns(**summary_exprs)).first().asDict().items()
    ):
        unit = mean or 1.0
        median, p90 = (math.log1p(value / unit) for value in quantiles or (0, 0))
        baselines[name] = SignalBaseline(
            unit, median, max((p90 - median) / _P90_Z_SCORE, _MIN_SPREAD)
        )
    return baselines


def flag_anomalous_accounts(
    signals: DataFrame, baselines: dict[str, SignalBaseline], threshold: float
) -> DataFrame:
    """Return the accounts whose deviation is at least ``threshold`` on any signal.

    ``score`` is the largest deviation, ``suspicion`` is that signal's category, and ``reasons``
    lists all signals that reach the threshold, in descending order of deviation.
    """
    deviations_sql = ", ".join(
        f"""struct({baseline.deviation(name)} AS deviation,
            {literal(name)} AS signal, {literal(SIGNALS[name])} AS suspicion)"""
        for name, baseline in baselines.items()
    )
    findings_expr = f"sort_array(filter(array({deviations_sql}), d -> d.deviation >= {threshold:f}), false)"
    return (
        signals.selectExpr("*", f"{findings_expr} AS findings")
        .filter("size(findings) > 0")
        .selectExpr(
            "user_id",
            "user_name",
            "status",
            "findings[0].deviation AS score",
            "findings[0].suspicion AS suspicion",
            "array_join(findings.signal, ', ') AS reasons",
            *SIGNALS,
        )
    )


def unusual_account_detection(
    spark: SparkSession, source: Source, threshold: float = 3.5
) -> DataFrame:
    """Fit behaviour baselines and flag accounts that look scripted, shared or abusive."""
    tables = read_tables(spark, source, "actions", "jobs", "session_history", "users")
    signals = materialise(compute_account_signals(*tables))
    return flag_anomalous_accounts(signals, fit_signal_baselines(signals), threshold)
