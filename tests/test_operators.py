"""Tests for operators against brute-force results and under skew (a third of rows on one key)."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from quilltally.operators.components import connected_components, group_by_shared_tokens
from quilltally.operators.joins import lookup_join
from quilltally.operators.ordered import (
    with_window_measures,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from quilltally.operators.percentiles import exact_percentiles
from quilltally.operators.windows import (
    assign_periods,
    build_period_table,
    sum_over_windows,
    count_visits_by_slot,
)
from quilltally.periods import Period
from tests.support import get_physical_plan, collect_sorted_rows

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def rigid_spark(spark):
    """Return a session with auto-broadcast and AQE disabled, so only the operators handle skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def make_skewed_df(spark, hot_key):
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )


def largest_task_share(df, required_column):
    partition_sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(required_column))
        .collect()
    )
    return max(size for _, size, _ in partition_sizes) / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(rigid_spark, how):
    fact_df = make_skewed_df(rigid_spark, "IF(id % 2 = 0, 7, NULL)")
    dim_df = rigid_spark.range(8000).selectExpr("int(id div 2) AS key", "id AS detail")
    result_df = lookup_join(fact_df, dim_df, "key", how, spread_by="id")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_salts_hot_key(rigid_spark, hot_key):
    fact_df = make_skewed_df(rigid_spark, hot_key)
    dim_df = rigid_spark.range(5000).selectExpr("id AS key", "id AS detail")
    assert largest_task_share(fact_df.join(dim_df, "key", "left"), "detail") > 0.33
    salted_df = lookup_join(fact_df, dim_df, "key", "left", spread_by="id")
    assert largest_task_share(salted_df, "detail") < 0.1


def test_lookup_join_broadcasts_small_dimension_without_salting(spark):
    result_df = lookup_join(
        make_skewed_df(spark, "7"), spark.range(10).toDF("key"), "key", spread_by="id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(result_df)
    assert "_salt" not in get_physical_plan(result_df)


@pytest.mark.parametrize("hot_key", ["7", "id % 5000"])
def test_lookup_join_balances_partitions_without_broadcast(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    fact_df = make_skewed_df(session, hot_key)
    dim_df = session.range(5000).selectExpr("id AS key", "id AS detail")
    expected_df = fact_df.join(dim_df, "key")
    assert "BroadcastHashJoin" in get_physical_plan(expected_df)
    result_df = lookup_join(fact_df, dim_df, "key", spread_by="id", may_broadcast=False)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert largest_task_share(result_df, "detail") < 0.1
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "groups", [["hot"] * 4 + [None] * 2 + ["rare"], [*map(str, range(400))]]
)
def test_window_measures_match_brute_force(spark, groups):
    rng = random.Random(1)
    words = [None, "", "it's", 'a "b"', "back\\slash", "${x}", "\uff5a", "\U0001d4c6"]
    rows = [
        (rng.choice(groups), rng.choice(words), n, n if rng.random() < 0.05 else None)
        for n in range(1500)
    ]
    rows_by_group = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1] or "", row[2])):
        rows_by_group[row[0]].append(row)
    expected = []
    for group_rows in rows_by_group.values():
        for index, row in enumerate(group_rows):
            preceding = [
                other[3] for other in group_rows[:index] if other[3] is not None
            ]
            following = [
                other[3] for other in group_rows[index + 1 :] if other[3] is not None
            ]
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.append((row[2], sum(preceding), sum(following), *nearest))

    key, word, number, amount = zip(*rows, strict=True)
    result_df = with_window_measures(
        make_df(spark, key=key, word=word, number=number, amount=amount),
        ["key"],
        ["word", "number"],
        earlier=sum_before("amount"),
        later=sum_after("amount"),
        previous=last_before("amount"),
        following=first_after("amount"),
    )
    assert collect_sorted_rows(
        result_df, "number", "earlier", "later", "previous", "following"
    ) == sorted(expected)


def test_window_measures_split_hot_key_with_identical_timestamps(rigid_spark):
    df = make_skewed_df(rigid_spark, "7").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-01-01' AS time"
    )
    result_df = with_window_measures(
        df, ["key"], ["time", "id"], earlier=sum_before("1")
    )
    assert largest_task_share(result_df, "earlier") < 0.15


def test_exact_percentiles_match_nearest_rank(cluster_like_spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "ties": [0] * 50 + [1] * 40 + [2] * 10,
        "close": [2**62 + n for n in range(101)],
        "wide": [int(rng.lognormvariate(10, 3)) for _ in range(2000)],
    }
    key, value = zip(
        *((name, n) for name, values in groups.items() for n in [*values, None])
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    df = make_df(cluster_like_spark, key=key, value=value)
    result = exact_percentiles(df, ["key"], "value", **percentiles).toArrow()
    for name, size, mean in collect_sorted_rows(result, "key", "size", "mean"):
        assert (size, mean) == (
            len(groups[name]),
            pytest.approx(sum(groups[name]) / size),
        )
    assert collect_sorted_rows(result, "key", *percentiles) == sorted(
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    )


def test_distinct_visitors_over_arbitrary_windows_match_brute_force(spark):
    rng = random.Random(3)
    visits = [
        (
            rng.randrange(25),
            datetime(1969, 12, 1) + timedelta(hours=8 * rng.randrange(200)),
        )
        for _ in range(150)
    ]
    periods = [
        Period(
            date(1969, 11, 25) + timedelta(days=n),
            rng.choice([1, 2, 30, 900]),
            n % 2 == 0,
        )
        for n in range(90)
    ]
    expected = [
        (
            period.as_of,
            len(
                {
                    visitor_id
                    for visitor_id, timestamp in visits
                    if period.start <= timestamp <= period.end
                }
            ),
        )
        for period in periods
    ]
    events_df = spark.createDataFrame(visits, "who INT, time TIMESTAMP_NTZ")

    slot_counts_df = count_visits_by_slot(events_df, "who", "time", "n")
    window_totals_df = sum_over_windows(
        slot_counts_df, build_period_table(spark, periods)
    )
    assert collect_sorted_rows(window_totals_df, "as_of", "n") == expected
    period_counts_df = (
        assign_periods(events_df, "time", periods)
        .groupBy("as_of")
        .agg(count_distinct("who"))
    )
    assert collect_sorted_rows(period_counts_df) == [
        row for row in expected if row[1] > 0
    ]


def test_connected_components_merge_across_small_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    nodes = random.Random(4).sample(range(10**6), 1200)
    chain = nodes[:500]
    other_chain = nodes[500:800]
    star = sorted(nodes[800:])
    pairs = [
        *zip(chain, chain[1:]),
        *zip(other_chain, other_chain[1:]),
        *((star[-1], leaf) for leaf in star[:-1]),
    ]
    edges_df = make_df(
        session, node=[max(pair) for pair in pairs], hub=[min(pair) for pair in pairs]
    )
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        (node, min(component))
        for component in (chain, other_chain, star)
        for node in component
        if node != min(component)
    )


def test_group_by_shared_tokens_aggregates_members_tokens_and_weight(spark):
    links_df = make_df(
        spark,
        member=["\U0001d4c6", "\uff5a", "\uff5a", "\uff5a", "alone", "nameless"],
        token=[1, 1, 2, 2, 3, None],
        weight=[1, 2, 3, 4, 5, 6],
    )
    assert collect_sorted_rows(
        group_by_shared_tokens(links_df),
        "member",
        "leader",
        "members",
        "tokens",
        "weight",
    ) == [
        ("alone", "alone", 1, 1, 5),
        ("nameless", "nameless", 1, 0, 6),
        ("\uff5a", "\uff5a", 2, 2, 10),
        ("\U0001d4c6", "\uff5a", 2, 2, 10),
    ]


def test_group_by_shared_tokens_does_not_broadcast(spark):
    session = spark.newSession()
    # Make every broadcast fail, including those that AQE introduces at runtime.
    session.conf.set("spark.sql.maxBroadcastTableSize", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = [f"name{n:02d}" for n in range(16)]
    links_df = make_df(
        session,
        member=[*chain, *chain, "alone"],
        token=[*range(16), *range(1, 17), 99],
        weight=[1] * 33,
    )
    assert collect_sorted_rows(
        group_by_shared_tokens(links_df),
        "member",
        "leader",
        "members",
        "tokens",
        "weight",
    ) == [
        ("alone", "alone", 1, 1, 1),
        *((name, "name00", 16, 17, 32) for name in chain),
    ]
