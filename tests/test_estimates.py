"""Compare estimates with exact results, on edge cases and on enough users to fill every sketch."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from quilltally import defaults
from quilltally.periods import Period, all_periods
from quilltally.plans.estimates.audiences import (
    SKETCHES_TABLE,
    active_users_approx,
    estimate_active_users,
    feature_overlap_approx,
    login_sketches_table,
)
from quilltally.plans.estimates.distributions import (
    heavy_savers_approx,
    page_time_quantiles_approx,
)
from tests.awkward import awkward_tables
from tests.support import run_duckdb, collect_sorted_rows, write_source


def crowded_tables():
    rng = random.Random(5)
    days = [f"2024-01-{day:02d} 12:00" for day in range(10, 14)]
    logins = [
        {"user_id": rng.randrange(10**5), "type_id": 2, "time": rng.choice(days)}
        for _ in range(80_000)
    ]
    savers = ["robot"] * 30_000 + ["just in"] * 500 + ["just out"] * 399
    savers += [f"user{n}" for n in range(100_000 - len(savers))]
    rng.shuffle(savers)
    jobs = [
        {
            "userid": f"user{rng.randrange(60_000)}",
            "type": rng.choice("aabbc"),
            "job_impl": "any",
            "state": "FINISHED",
            "started": days[0],
            "starttime": 0,
            "endtime": int(rng.lognormvariate(10, 2)),
            "total_work": rng.randint(1, 9),
        }
        for _ in range(150_000)
    ]
    saves = [{"user_name": name, "type_id": 1, "time": days[0]} for name in savers]
    return {"actions": logins + saves, "jobs": jobs}


@pytest.fixture(scope="module", params=[awkward_tables, crowded_tables, dict])
def source(request, tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("source"), **request.param())


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 2)


def test_active_users_are_within_five_percent(spark, source, store):
    users_by_day = defaultdict(set)
    logins_sql = "SELECT time::DATE, user_id FROM actions WHERE type_id = 2 AND user_id IS NOT NULL"
    for day, user_id in collect_sorted_rows(run_duckdb(source, logins_sql)):
        users_by_day[day].add(user_id)

    result = active_users_approx(spark, source, store=store.folder)
    assert all(SKETCHES_TABLE in file for file in result.inputFiles())
    assert login_sketches_table(store).read().filter("length(sketch) > 33000").isEmpty()
    estimates = collect_sorted_rows(result)
    periods = all_periods(defaults.FIRST_REPORT_DATE, defaults.LAST_REPORT_DATE)
    assert [row[:2] for row in estimates] == [
        (period.as_of, period.days) for period in periods
    ]
    for as_of, days, estimate in estimates:
        exact = len(
            set().union(*(users_by_day[as_of - timedelta(n + 1)] for n in range(days)))
        )
        assert is_close(estimate, exact) if exact else estimate == 0


def test_merges_sketches_from_separate_runs_for_longer_period(spark, store, new_folder):
    visits = [
        (1, "2023-01-10"),
        (2, "2023-01-10"),
        (2, "2023-06-10"),
        (3, "2023-06-10"),
    ]
    logins = [
        {"user_id": user_id, "type_id": 2, "time": time} for user_id, time in visits
    ]
    source = write_source(new_folder(), actions=logins)
    for run_date in (date(2023, 1, 11), date(2023, 6, 11)):
        active_users_approx(spark, source, run_date, run_date, store.folder)
    year = Period(date(2024, 1, 1), 365)
    assert collect_sorted_rows(
        estimate_active_users(store, [year]), "active_users"
    ) == [(3,)]


def test_audiences_and_overlaps_are_within_five_percent(spark, source):
    audiences = defaultdict(set)
    usage_sql = (
        "SELECT type, userid FROM jobs WHERE type IS NOT NULL AND userid IS NOT NULL"
    )
    for job_type, user_name in collect_sorted_rows(run_duckdb(source, usage_sql)):
        audiences[job_type].add(user_name)

    overlaps = collect_sorted_rows(feature_overlap_approx(spark, source))
    assert [row[:2] for row in overlaps] == list(combinations(sorted(audiences), 2))
    for type_a, type_b, users_a, users_b, users_both in overlaps:
        audience_a = audiences[type_a]
        audience_b = audiences[type_b]
        assert is_close(users_a, len(audience_a))
        assert is_close(users_b, len(audience_b))
        assert is_close(
            users_both, len(audience_a & audience_b), scale=len(audience_a | audience_b)
        )
        assert 0 <= users_both <= min(users_a, users_b)


def test_pairs_of_many_job_types_are_distributed_across_tasks(spark, new_folder):
    jobs = [{"type": f"type {n}", "userid": f"user{n % 2}"} for n in range(1000)]
    overlaps = feature_overlap_approx(spark, write_source(new_folder(), jobs=jobs))
    per_task = overlaps.selectExpr(
        "spark_partition_id() AS task", "1 AS pairs", "users_both"
    )
    _, pair_counts, overlap_counts = zip(
        *collect_sorted_rows(per_task.groupBy("task").sum("pairs", "users_both"))
    )
    assert (sum(pair_counts), sum(overlap_counts)) == (1000 * 999 // 2, 500 * 499)
    assert max(pair_counts) < sum(pair_counts) / 4


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    groups = run_duckdb(
        source,
        """SELECT job_impl, date_trunc('week', started)::DATE AS week,
                  list_sort(list((endtime - starttime) / total_work)) AS paces
           FROM jobs
           WHERE state = 'FINISHED' AND total_work > 0 AND endtime >= starttime
             AND started IS NOT NULL AND job_impl IS NOT NULL
           GROUP BY ALL""",
    )
    estimates = collect_sorted_rows(page_time_quantiles_approx(spark, source))
    for actual_row, (job_impl, week, page_times) in zip(
        estimates, collect_sorted_rows(groups), strict=True
    ):
        size = len(page_times)
        assert actual_row[:3] == (job_impl, week, size)
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual_row[3:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size + 1), size)
            assert page_times[min_rank - 1] <= estimate <= page_times[max_rank - 1]


def test_finds_all_heavy_savers_and_excludes_infrequent_savers(spark, source):
    saves = run_duckdb(
        source,
        """SELECT date_trunc('month', time)::DATE AS month, user_name FROM actions
           WHERE type_id = 1 AND user_name IS NOT NULL AND time IS NOT NULL""",
    )
    saves_by_month_user = Counter(collect_sorted_rows(saves))
    saves_by_month = Counter(saves["month"].to_pylist())

    estimates = collect_sorted_rows(heavy_savers_approx(spark, source))
    heavy_hitters = {
        key
        for key, count in saves_by_month_user.items()
        if count >= 0.005 * saves_by_month[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for month, name, estimate, month_saves in estimates:
        assert month_saves == saves_by_month[month]
        assert saves_by_month_user[month, name] >= 0.004 * month_saves
        assert abs(estimate - saves_by_month_user[month, name]) <= 0.001 * month_saves
