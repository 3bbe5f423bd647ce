"""Tests for model accuracy against baselines on held-out data, data leakage and edge cases."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from quilltally import codes
from quilltally.catalog import JOBS_BY_CATEGORY
from quilltally.periods import Period
from quilltally.plans.models import job_outcomes
from quilltally.plans.models.churn import (
    predict_churn_risk,
    build_churn_features,
    user_churn_model,
)
from quilltally.plans.models.forecast import daily_load_forecast
from quilltally.plans.models.job_outcomes import (
    FAILURE_MODEL,
    RUNTIME_MODEL,
    job_failure_model,
    job_runtime_model,
    predict_failure,
    predict_runtime,
)
from quilltally.plans.models.segments import USAGE_FEATURES, user_segments
from quilltally.plans.models.unusual import unusual_account_detection
from quilltally.sources.models import load_model
from tests.awkward import awkward_tables
from tests.support import run_duckdb, collect_sorted_rows, make_source_df, write_source


def as_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def make_edge_case_jobs(spark):
    jobs = [{}, {"job_impl": "NeverSeenJob", "total_work": 2**62, "pages": "x"}]
    return make_source_df(spark, "jobs", jobs).selectExpr("*", "'other' AS platform")


def test_runtime_model_beats_per_implementation_median_baseline(
    spark, test_data, store
):
    source = test_data / "sf0.01"
    jobs_pdf = run_duckdb(
        source,
        """SELECT jobid, job_impl, endtime - starttime AS ms, started < '2024-01-01' AS earlier
           FROM jobs WHERE state = 'FINISHED' AND endtime > starttime AND started IS NOT NULL""",
    ).to_pandas()
    train_pdf = jobs_pdf[jobs_pdf.earlier]
    test_pdf = jobs_pdf[~jobs_pdf.earlier]
    train_medians = train_pdf.groupby("job_impl").ms.median()
    baseline_ms = test_pdf.job_impl.map(train_medians).fillna(train_pdf.ms.median())

    result_pdf = as_pandas(job_runtime_model(spark, source, store=store.folder))
    assert dict(zip(result_pdf.jobid, result_pdf.actual_ms)) == dict(
        zip(test_pdf.jobid, test_pdf.ms)
    )
    error = np.abs(np.log(result_pdf.predicted_ms / result_pdf.actual_ms)).mean()
    assert error <= 0.7 * np.abs(np.log(baseline_ms / test_pdf.ms)).mean()

    scored_df = predict_runtime(
        load_model(store, RUNTIME_MODEL), make_edge_case_jobs(spark)
    )
    assert all(
        0 < predicted < math.inf
        for (predicted,) in collect_sorted_rows(scored_df, "predicted_ms")
    )


@pytest.mark.parametrize(
    ("implementations", "flags"), [(100, 1 << 18), (200, 1 << 18), (3, 3)]
)
def test_runtime_model_learns_weights_for_every_implementation(
    spark, monkeypatch, implementations, flags
):
    monkeypatch.setattr(job_outcomes, "MAX_CODE_FLAGS", flags)
    runs = [
        {
            "job_impl": f"Job{n}",
            "starttime": 0,
            "endtime": 1000 * 3 ** (n % 7),
            "total_work": 1,
        }
        for n in range(implementations)
    ]
    jobs_df = make_source_df(spark, "jobs", runs * 20)
    result_pdf = as_pandas(
        predict_runtime(job_outcomes.fit_runtime_model(jobs_df), jobs_df)
    )
    errors = np.abs(np.log(result_pdf.predicted_ms / result_pdf.endtime))
    # With fewer features than categories some collide, but the model still beats a constant.
    assert errors.max() < 0.05 if flags > implementations else errors.mean() < 0.7


def test_failure_model_meets_auc_and_calibration_thresholds(spark, test_data, store):
    source = test_data / "sf0.01"
    labels_sql = """SELECT jobid, state = 'FAILED' AS failed FROM jobs
               WHERE state IN ('FINISHED', 'FAILED') AND started >= '2024-01-01'"""
    result_pdf = as_pandas(job_failure_model(spark, source, store=store.folder))
    assert sorted(zip(result_pdf.jobid, result_pdf.failed)) == collect_sorted_rows(
        run_duckdb(source, labels_sql)
    )
    assert area_under_roc(result_pdf.failed, result_pdf.risk) >= 0.68
    assert abs(result_pdf.risk.mean() - result_pdf.failed.mean()) <= 0.04

    scored_df = predict_failure(
        load_model(store, FAILURE_MODEL), make_edge_case_jobs(spark)
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(scored_df, "risk"))


def test_churn_model_meets_auc_threshold(spark, test_data):
    result_pdf = as_pandas(user_churn_model(spark, test_data / "sf0.01"))
    assert area_under_roc(result_pdf.churned, result_pdf.risk) >= 0.7


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(job_runtime_model, "predicted_ms"), (job_failure_model, "risk")],
)
def test_job_predictions_ignore_outcomes_after_cutoff(
    spark, new_folder, model, prediction
):
    tables = awkward_tables()
    altered_jobs = [
        (
            {**job, "state": "FINISHED", "starttime": 0, "endtime": 1}
            if job["started"] and job["started"] >= datetime(2024, 1, 1)
            else job
        )
        for job in tables["jobs"]
    ]
    original_df = model(spark, write_source(new_folder(), **tables))
    altered_df = model(
        spark, write_source(new_folder(), **{**tables, "jobs": altered_jobs})
    )
    before, after = (
        dict(collect_sorted_rows(df, "jobid", prediction))
        for df in (original_df, altered_df)
    )
    assert before
    assert all(0 < value < math.inf for value in after.values())
    assert {jobid: after[jobid] for jobid in before} == pytest.approx(before)


def test_actions_after_cutoff_affect_churn_label_but_not_risk(spark, new_folder):
    tables = awkward_tables()
    source = write_source(new_folder(), **tables)
    labels_sql = """SELECT user_id, NOT bool_or(time > '2024-01-02' AND time <= '2024-02-01') AS churned
                FROM actions WHERE type_id = 2 AND user_id IS NOT NULL
                GROUP BY user_id HAVING bool_or(time BETWEEN '2023-12-03' AND '2024-01-02')"""
    result = user_churn_model(spark, source).toArrow()
    assert collect_sorted_rows(result, "user_id", "churned") == collect_sorted_rows(
        run_duckdb(source, labels_sql)
    )

    past_actions = [
        row
        for row in tables["actions"]
        if row["time"] and row["time"] <= datetime(2024, 1, 2)
    ]
    past_only_df = user_churn_model(
        spark, write_source(new_folder(), **{**tables, "actions": past_actions})
    )
    risks = dict(collect_sorted_rows(result, "user_id", "risk"))
    assert dict(collect_sorted_rows(past_only_df, "user_id", "risk")) == pytest.approx(
        risks
    )


def test_churn_features_use_full_login_history(spark):
    logins = [(1, "2024-01-01"), (2, "2024-01-01"), (2, "2023-01-01")]
    actions = [
        {"user_id": user_id, "type_id": 2, "time": timestamp}
        for user_id, timestamp in logins
    ]
    tables = make_source_df(spark, "actions", actions), make_source_df(
        spark, "users", []
    )
    features_df = build_churn_features(*tables, [Period(date(2024, 1, 2), 30)])
    login_days = dict(
        collect_sorted_rows(features_df, "user_id", "login_days_in_history")
    )
    assert login_days[2] > login_days[1]
    with pytest.raises(ValueError, match="known only after 30 days"):
        predict_churn_risk(*tables, date(2024, 1, 2), training_lags=[29])


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, test_data):
    users_pdf = as_pandas(user_segments(spark, test_data / "sf0.01"))
    points = np.log1p(users_pdf[list(USAGE_FEATURES)].to_numpy())
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    within_cluster_sse = ((points - centroids[users_pdf.segment]) ** 2).sum()
    assert within_cluster_sse <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


def test_segments_include_every_user_name_with_tracked_usage(spark, new_folder):
    saves = [{"user_name": name, "type_id": 1} for name in ("a", "a", "b", "b", None)]
    jobs = [
        {"userid": "A", "type": "Create Document", "module_name": "LaModule"},
        {"userid": "A", "module_name": "CITlabHtrAppModule"},
        {"userid": "", "module_name": "KwsModule"},
        {"userid": "exports only", "type": "Export Document"},
    ]
    rows = collect_sorted_rows(
        user_segments(spark, write_source(new_folder(), actions=saves, jobs=jobs))
    )
    assert [row[:-1] for row in rows] == [
        ("", 0, 0, 0, 0, 1),
        ("A", 0, 1, 1, 1, 0),
        ("a", 2, 0, 0, 0, 0),
        ("b", 2, 0, 0, 0, 0),
    ]
    assert rows[2][-1] == rows[3][-1]


def test_forecast_beats_four_week_mean_baseline(spark, test_data):
    source = test_data / "sf0.1"
    baseline_sql = """SELECT job_impl, count(*) / 28 AS per_day FROM jobs
                WHERE started >= '2023-12-25' AND started < '2024-01-22' GROUP BY job_impl"""
    jobs_per_day = dict(collect_sorted_rows(run_duckdb(source, baseline_sql)))
    baseline = {
        engine: sum(map(jobs_per_day.get, names))
        for engine, names in codes.ENGINES.items()
    }
    forecast_pdf = as_pandas(daily_load_forecast(spark, source))
    assert len(forecast_pdf) == 56
    error = (forecast_pdf.forecast_jobs - forecast_pdf.actual_jobs).abs().sum()
    assert (
        error
        <= 0.75
        * (forecast_pdf.engine.map(baseline) - forecast_pdf.actual_jobs).abs().sum()
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark, new_folder
):
    history = [datetime(2024, 1, 22) - timedelta(days=n) for n in range(1, 57)]
    start_times = [
        day for day in history for _ in range(10 if day.weekday() < 5 else 0)
    ]
    start_times += (
        [datetime(2024, 1, 17)] * 300 + [datetime(2024, 1, 22)] * 500 + [None]
    )
    jobs = [{"job_impl": "CITlabHtrJob", "started": started} for started in start_times]
    forecast_df = daily_load_forecast(spark, write_source(new_folder(), jobs=jobs))
    for engine, day, actual, predicted in collect_sorted_rows(forecast_df):
        assert actual == (500 if (engine, day) == ("htr", date(2024, 1, 22)) else 0)
        assert predicted == pytest.approx(
            10 if engine == "htr" and day.weekday() < 5 else 0
        )


def test_forecast_uses_full_job_history(spark, new_folder):
    jobs = [{"job_impl": "CITlabHtrJob", "started": "2023-01-02"}] * 3
    forecast_df = daily_load_forecast(
        spark, write_source(new_folder(), jobs=jobs), horizon_days=1
    )
    assert dict(collect_sorted_rows(forecast_df, "engine", "forecast_jobs"))[
        "htr"
    ] == pytest.approx(3)


def test_only_injected_anomalies_are_flagged_with_expected_reasons(spark, new_folder):
    rng = random.Random(6)
    user_agents = ["Windows", "Macintosh", "Linux", "Android", "iPhone"]
    actions, jobs = [], []
    for user_id in range(1, 101):
        for day in rng.sample(range(1, 29), 5):
            start = datetime(2024, 1, day, rng.randint(8, 17))
            actions.append({"user_id": user_id, "type_id": 2, "time": start})
            actions += [
                {"user_id": user_id, "type_id": 1, "time": start}
            ] * rng.randint(3, 12)
            job = {
                "userid": f"user{user_id}",
                "started": start,
                "session_history_id": 1,
            }
            jobs += [job] * rng.randint(1, 6)
    anomaly_start = datetime(2024, 1, 30)
    actions += [
        {"user_id": 999, "type_id": 1, "time": anomaly_start + timedelta(minutes=n)}
        for n in range(2000)
    ]
    jobs += [
        {"userid": "user2", "started": anomaly_start, "session_history_id": n + 1}
        for n in range(5)
    ]
    jobs += [
        {"userid": "user3", "started": anomaly_start, "type": "Export Document"}
    ] * 400
    source = write_source(
        new_folder(),
        actions=actions,
        jobs=jobs,
        session_history=[{"useragent": user_agent} for user_agent in user_agents],
        users=[{"user_name": f"user{n}", "is_active": n != 3} for n in range(1, 101)],
    )
    assert collect_sorted_rows(
        unusual_account_detection(spark, source), "user_id", "status", "suspicion"
    ) == [
        (2, "activated", "shared"),
        (3, "not_activated", "abusive"),
        (999, "erased", "scripted"),
    ]


@pytest.mark.parametrize(
    "model", JOBS_BY_CATEGORY["Models"], ids=lambda model: model.__name__
)
def test_model_handles_cold_start(spark, new_folder, model):
    first_job = {
        "state": "FINISHED",
        "started": "2024-01-25",
        "starttime": 0,
        "endtime": 9,
    }
    first_login = {"user_id": 1, "type_id": 2, "time": "2024-01-02"}
    source = write_source(new_folder(), jobs=[first_job], actions=[first_login])
    for row in collect_sorted_rows(model(spark, source)):
        assert 0 <= row[-1] < math.inf
