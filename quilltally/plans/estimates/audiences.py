"""Approximate distinct user counts."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.actions import IS_KNOWN_LOGIN
from quilltally.functions.expressions import literal, aliased_columns, all_not_null
from quilltally.operators.skew import get_shuffle_partitions
from quilltally.operators.windows import build_period_table
from quilltally.periods import PERIOD_KEY, Period, all_periods, enclosing_period
from quilltally.sources.scratch import materialise
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, read_table
from quilltally.sources.versioned import VersionedTable

SKETCHES_TABLE = "daily_login_sketches"

# HyperLogLog with 2**15 registers: 32 KB per day, standard error 0.6 percent
HLL_PRECISION = 15
# Theta sketches of 2**14 hashes: at most 256 KB per job type, standard error 0.8 percent
THETA_PRECISION = 14
TYPES_PER_BLOCK = 16


def login_sketches_table(store: ParquetStore) -> VersionedTable:
    """Return the table holding one HLL ``sketch`` of logged-in users per ``day``."""
    return VersionedTable(store, SKETCHES_TABLE, "day DATE, sketch BINARY")


def refresh_login_sketches(
    actions: DataFrame, first: date, last: date, store: ParquetStore
) -> None:
    """Overwrite the daily sketches from ``first`` to ``last``, leaving other days unchanged."""
    sketches = (
        actions.filter(IS_KNOWN_LOGIN)
        .groupBy(*aliased_columns(day="date(time)"))
        .agg(*aliased_columns(sketch=f"hll_sketch_agg(user_id, {HLL_PRECISION})"))
    )
    replace_predicate = f"day BETWEEN {literal(first)} AND {literal(last)}"
    login_sketches_table(store).replace_where(sketches, replace_predicate)


def estimate_active_users(store: ParquetStore, periods: Sequence[Period]) -> DataFrame:
    """Estimate each period's ``active_users`` using only the stored sketches.

    Sketches have daily granularity, so periods here exclude the midnight at their upper bound.
    """
    period_days = build_period_table(store.spark, periods).selectExpr(
        *PERIOD_KEY, "explode(sequence(as_of - days, as_of - 1)) AS day"
    )
    return (
        period_days.join(login_sketches_table(store).read(), "day", "left")
        .groupBy(*PERIOD_KEY)
        .agg(
            *aliased_columns(
                active_users="hll_sketch_estimate(hll_union_agg(sketch, true))"
            )
        )
    )


def estimate_audience_overlaps(jobs: DataFrame) -> DataFrame:
    """For each pair of job types, estimate the distinct users of each type and their intersection.

    Jobs are first aggregated to one sketch per type. Types are then hashed into blocks, and the
    self-join is partitioned by block pair to distribute it across tasks.
    """
    # Hash user names first because the sketch ignores empty strings.
    sketches = materialise(
        jobs.filter(all_not_null("type", "userid"))
        .groupBy("type")
        .agg(
            *aliased_columns(
                sketch=f"theta_sketch_agg(xxhash64(userid), {THETA_PRECISION})"
            )
        )
    )
    num_blocks = max(math.ceil(sketches.count() / TYPES_PER_BLOCK), 1)
    num_partitions = min(num_blocks**2, get_shuffle_partitions(jobs.sparkSession))
    left, right = (
        sketches.selectExpr(
            f"type AS type_{side}",
            f"sketch AS sketch_{side}",
            f"theta_sketch_estimate(sketch) AS users_{side}",
            f"pmod(hash(type), {num_blocks}) AS block_{side}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_side}",
        ).repartition(num_partitions, "block_a", "block_b")
        for side, other_side in ("ab", "ba")
    )
    pairs = left.join(right.hint("merge"), ["block_a", "block_b"]).filter(
        "type_a < type_b"
    )
    overlap_expr = "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b))"
    return pairs.selectExpr(
        "type_a",
        "type_b",
        "users_a",
        "users_b",
        f"least({overlap_expr}, users_a, users_b) AS users_both",
    )


def active_users_approx(
    spark: SparkSession,
    source: Source,
    first: date = defaults.FIRST_REPORT_DATE,
    last: date = defaults.LAST_REPORT_DATE,
    store: StoreFolder = None,
) -> DataFrame:
    """Store daily login sketches and use them to estimate 1-, 7- and 30-day active users."""
    periods = all_periods(first, last)
    target = ParquetStore(spark, store)
    input_period = enclosing_period(periods)
    actions = read_table(spark, source, "actions", input_period)
    refresh_login_sketches(
        actions, input_period.first_day, last - timedelta(days=1), target
    )
    return estimate_active_users(target, periods)


def feature_overlap_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate user overlap for each pair of job types, to show which features share an audience."""
    return estimate_audience_overlaps(read_table(spark, source, "jobs"))
