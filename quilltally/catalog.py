"""Registry of the library's jobs, grouped by category."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from quilltally.plans.accounts import engagement, funnel, groups, sessions, spellings
from quilltally.plans.capacity import occupancy, queues, rhythm
from quilltally.plans.documents import lifecycle, recognition, uploads
from quilltally.plans.estimates import audiences, distributions
from quilltally.plans.housekeeping import erasure, retention, unused_images
from quilltally.plans.jobs import consumers, outcomes, quotas, runtimes, sequences
from quilltally.plans.loading import (
    delays,
    extract,
    facts,
    history,
    incremental,
    quality,
    snapshot,
    upsert,
)
from quilltally.plans.models import churn, forecast, job_outcomes, segments, unusual
from quilltally.plans.report import (
    assembly,
    backfill,
    boards,
    comparison,
    evidence,
    figures,
    messages,
    nightly,
    patterns,
    requests,
    restatement,
    schedule,
)
from quilltally.streaming import closed_days, counters, deduplication, job_feed, savers

# Called as job(spark, source, **options)
Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Reports": (
        assembly.usage_report,
        schedule.scheduled_reports,
        nightly.nightly_reports,
        schedule.report_calendar,
        messages.report_text,
        messages.report_outbox,
        requests.requested_reports,
        restatement.report_restatement,
        comparison.report_changes,
        evidence.report_evidence,
        backfill.period_metrics,
        backfill.period_leaderboards,
        boards.user_usage_statements,
    ),
    "Single figures and boards": (
        figures.activity_counters,
        figures.job_counters,
        figures.upload_counters,
        figures.models_created,
        figures.runtime_totals,
        figures.all_time_totals,
        figures.running_totals,
        boards.top_uploaders,
        boards.top_savers,
        boards.top_mobile_uploaders,
        boards.runtime_leaderboards,
        patterns.pattern_runtime,
    ),
    "Loading and data quality": (
        snapshot.source_snapshot,
        extract.extract_period,
        incremental.actions_incremental_load,
        upsert.jobs_upsert,
        history.job_state_history,
        quality.jobs_quarantine,
        quality.orphan_references,
        delays.delivery_delays,
        facts.document_images,
        facts.mobile_images,
        facts.job_facts,
    ),
    "Housekeeping": (
        retention.actions_retention,
        erasure.account_erasure,
        unused_images.reclaimable_images,
    ),
    "Accounts": (
        engagement.rolling_active_users,
        engagement.signup_cohort_retention,
        engagement.weekly_user_flow,
        engagement.dormant_accounts,
        funnel.onboarding_funnel,
        sessions.editing_sessions,
        groups.account_alias_groups,
        groups.collaboration_groups,
        spellings.name_variants,
    ),
    "Jobs": (
        outcomes.job_outcome_rollup,
        outcomes.job_kind_coverage,
        outcomes.client_platform_usage,
        sequences.failed_job_recovery,
        sequences.job_type_transitions,
        runtimes.runtime_percentiles,
        runtimes.engine_cost_fit,
        runtimes.weekly_training_yield,
        consumers.runtime_concentration,
        consumers.leaderboard_movement,
        quotas.quota_breaches,
    ),
    "Capacity": (
        occupancy.peak_job_concurrency,
        occupancy.daily_engine_occupancy,
        queues.job_queue_times,
        rhythm.hourly_activity_profile,
        rhythm.daily_usage_anomalies,
    ),
    "Documents": (
        lifecycle.document_lifecycle,
        recognition.htr_job_pages,
        recognition.htr_page_coverage,
        uploads.upload_reconciliation,
        uploads.mobile_upload_attribution,
        uploads.document_families,
    ),
    "Estimates": (
        audiences.active_users_approx,
        audiences.feature_overlap_approx,
        distributions.page_time_quantiles_approx,
        distributions.heavy_savers_approx,
    ),
    "Models": (
        job_outcomes.job_runtime_model,
        job_outcomes.job_failure_model,
        churn.user_churn_model,
        segments.user_segments,
        forecast.daily_load_forecast,
        unusual.unusual_account_detection,
    ),
    "Streams": (
        counters.daily_action_counters_stream,
        counters.daily_job_counters_stream,
        counters.daily_uploads_stream,
        closed_days.daily_counters_stream,
        savers.sliding_top_savers_stream,
        job_feed.runtime_totals_change_stream,
        job_feed.stalled_jobs_stream,
        deduplication.deduplicated_actions_stream,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}


def get_reference_sql(job: Job) -> str | None:
    """Return the equivalent DuckDB SQL for a job with default options, or None if there is none."""
    sql_file = files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
