"""Report metrics for one or more periods.

Every transformation scans its input once, regardless of the number of periods, so single reports,
catch-up runs and backfills share one definition of each metric.

Accounts, models and uploads also have all-time totals. They are first aggregated into *growth* per
time slot (see :func:`quilltally.periods.time_slot`), which is then summed to get both the period
metrics and the totals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import codes, defaults
from quilltally.functions.expressions import literal, aliased_columns, value_if, total
from quilltally.functions.jobs import DURATION_MS, ENGINE, IS_TIMED, JOB_COUNTS
from quilltally.functions.times import format_duration, to_time_slot
from quilltally.operators.frames import sum_by_key, values_to_dataframe, union_all
from quilltally.operators.joins import lookup_join
from quilltally.operators.uploads import compute_page_weights
from quilltally.operators.windows import explode_periods, build_period_table
from quilltally.periods import (
    DAILY,
    PERIOD_KEY,
    Period,
    dates_between,
    enclosing_period,
)
from quilltally.plans.report.inputs import (
    ReportInputs,
    Uploads,
    assign_actions_to_periods,
    read_inputs,
    read_uploads,
)
from quilltally.sources.schemas import REPORT_TABLES, UPLOAD_TABLES
from quilltally.sources.tables import Source, SourceTables, open_tables, read_table

# Maps each all-time total to the growth column that it sums
CUMULATIVE_METRICS = {
    "total_users": "registrations",
    "total_activated_users": "new_users",
    "total_models": "models",
    "total_images": "image_uploads",
    "total_mobile_images": "mobile_uploads",
}

# Metrics computed over the reporting period
WINDOW_METRICS = (
    "active_users",
    "save_actions",
    "new_users",
    *JOB_COUNTS,
    "image_uploads",
    "mobile_uploads",
    "models",
    "words",
    *(f"{engine}_{measure}" for engine in codes.ENGINES for measure in ("ms", "work")),
)

_UPLOAD_COUNTS = {
    "image_uploads": total("n * listed"),
    "mobile_uploads": total("n * mobile_jobs"),
}
_DISTINCT_UPLOAD_COUNTS = {
    "image_uploads": f"count(DISTINCT {value_if('listed > 0', 'image_id')})",
    "mobile_uploads": f"count(DISTINCT {value_if('mobile_jobs > 0', 'image_id')})",
}


def compute_action_metrics(actions: DataFrame) -> DataFrame:
    """Count distinct logged-in users and all saves, including repeats, per period.

    Expects the output of ``assign_actions_to_periods``.
    """
    return actions.groupBy(*PERIOD_KEY).agg(
        *aliased_columns(
            active_users="count(DISTINCT login)", save_actions="sum(saves)"
        )
    )


def compute_job_metrics(jobs: DataFrame) -> DataFrame:
    """Aggregate job counts and each engine's runtime and pages per period.

    Expects the output of ``assign_jobs_to_periods``. A job's full duration is attributed to the
    period in which it started.
    """
    metric_exprs = {name: total(name) for name in JOB_COUNTS}
    for engine in codes.ENGINES:
        matches_engine = f"engine = {literal(engine)}"
        metric_exprs[f"{engine}_ms"] = total(value_if(matches_engine, "runtime_ms"))
        metric_exprs[f"{engine}_work"] = total(value_if(matches_engine, "work_units"))
    return jobs.groupBy(*PERIOD_KEY).agg(*aliased_columns(**metric_exprs))


def compute_account_growth(users: DataFrame) -> DataFrame:
    """Count all ``registrations`` and the activated ones (``new_users``) per time slot."""
    return users.groupBy(*aliased_columns(slot=to_time_slot("created"))).agg(
        *aliased_columns(registrations="count(*)", new_users="count_if(is_active)")
    )


def compute_model_growth(htr: DataFrame) -> DataFrame:
    """Count new recognition ``models`` and their training ``words`` per time slot."""
    return htr.groupBy(*aliased_columns(slot=to_time_slot("created"))).agg(
        *aliased_columns(models="count(*)", words=total("nr_of_words"))
    )


def _join_page_weights(uploads: Uploads, doc_md: DataFrame) -> DataFrame:
    weights = compute_page_weights(doc_md, uploads.mobile_owners)
    if uploads.itemised is None:
        # Without per-image rows, a document has at most two rows per day, so there is no key skew.
        return uploads.pages.join(weights, "docid")
    new_images = uploads.new_images
    return lookup_join(
        uploads.pages,
        weights,
        "docid",
        spread_by="slot, image_id",
        keys_like=new_images,
    )


def compute_upload_growth(uploads: Uploads, doc_md: DataFrame) -> DataFrame:
    """Count ``image_uploads`` and ``mobile_uploads`` per time slot."""
    return (
        _join_page_weights(uploads, doc_md)
        .groupBy("slot")
        .agg(*aliased_columns(**_UPLOAD_COUNTS))
    )


def compute_platform_growth(
    tables: SourceTables, uploads: Uploads, during: Period | None = None
) -> DataFrame:
    """Count new accounts, models and uploads per time slot. Null timestamps get a null slot."""
    return union_all(
        compute_account_growth(tables.read("users", during)),
        compute_model_growth(tables.read("htr", during)),
        compute_upload_growth(uploads, tables.read("doc_md")),
    )


def compute_growth_metrics(
    growth: DataFrame, periods: Sequence[Period], with_totals: bool = False
) -> DataFrame:
    """Return each time slot's contribution to each period, and optionally to all-time totals."""
    in_period = "slot BETWEEN first_slot AND last_slot"
    contribution_exprs = {
        name: value_if(in_period, name) for name in growth.columns if name != "slot"
    }
    if with_totals:
        contribution_exprs.update(CUMULATIVE_METRICS)
    return explode_periods(growth, periods).select(
        *PERIOD_KEY, *aliased_columns(**contribution_exprs)
    )


def combine_period_metrics(
    periods: Sequence[Period], *metric_dfs: DataFrame
) -> DataFrame:
    """Sum ``metric_dfs`` into exactly one row per period, with zeros for periods without data."""
    period_keys = build_period_table(metric_dfs[0].sparkSession, periods).select(
        *PERIOD_KEY
    )
    return sum_by_key(PERIOD_KEY, period_keys, *metric_dfs)


def compute_report_metrics(inputs: ReportInputs, with_totals: bool) -> DataFrame:
    """Return one row per period with all ``WINDOW_METRICS`` and optionally ``CUMULATIVE_METRICS``.

    When ``with_totals`` is true, ``inputs.uploads`` must cover the full history.
    """
    during = None if with_totals else enclosing_period(inputs.periods)
    growth = compute_platform_growth(inputs.tables, inputs.uploads, during)
    return combine_period_metrics(
        inputs.periods,
        compute_action_metrics(inputs.actions),
        compute_job_metrics(inputs.jobs),
        compute_growth_metrics(growth, inputs.periods, with_totals),
    )


def read_window_metrics(
    spark: SparkSession, source: Source, periods: Sequence[Period]
) -> DataFrame:
    """Return one row of ``WINDOW_METRICS`` per period, reading only the periods' date range."""
    tables = open_tables(spark, source, *REPORT_TABLES)
    uploads = read_uploads(tables, during=enclosing_period(periods))
    metrics = compute_report_metrics(
        read_inputs(tables, periods, uploads), with_totals=False
    )
    return metrics.selectExpr(*PERIOD_KEY, *WINDOW_METRICS)


def activity_counters(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
    activated_only: bool = True,
) -> DataFrame:
    """Count logged-in users, saves and new accounts for one period.

    A new account counts only once activated through its registration link, unless
    ``activated_only`` is false.
    """
    period = Period(as_of, days)
    tables = open_tables(spark, source, "actions", "users")
    metrics = combine_period_metrics(
        [period],
        compute_action_metrics(
            assign_actions_to_periods(tables.read("actions", period), [period])
        ),
        compute_growth_metrics(
            compute_account_growth(tables.read("users", period)), [period]
        ),
    )
    new_users_expr = "new_users" if activated_only else "registrations AS new_users"
    return metrics.selectExpr("active_users", "save_actions", new_users_expr)


def job_counters(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
) -> DataFrame:
    """Count jobs started in one period, in any state: overall, by operation and by module."""
    return read_table(spark, source, "jobs", Period(as_of, days)).agg(
        *aliased_columns(**JOB_COUNTS)
    )


def upload_counters(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
    distinct: bool = False,
) -> DataFrame:
    """Count uploads for one period, overall and through the mobile scanning client.

    Like the report, this counts an image once per page, and as a mobile upload once per page and
    mobile job. With ``distinct`` it counts each image once.
    """
    period = Period(as_of, days)
    tables = open_tables(spark, source, *UPLOAD_TABLES)
    uploads = read_uploads(tables, during=period, itemised=period if distinct else None)
    count_exprs = _DISTINCT_UPLOAD_COUNTS if distinct else _UPLOAD_COUNTS
    return _join_page_weights(uploads, tables.read("doc_md")).agg(
        *aliased_columns(**count_exprs)
    )


def models_created(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
) -> DataFrame:
    """Count the recognition models created in one period and the words they were trained on."""
    growth = compute_model_growth(read_table(spark, source, "htr", Period(as_of, days)))
    return growth.agg(*aliased_columns(models=total("models"), words=total("words")))


def runtime_totals(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
) -> DataFrame:
    """Sum runtime and pages per engine over one period's finished jobs."""
    jobs = read_table(spark, source, "jobs", Period(as_of, days))
    timed_jobs = jobs.filter(IS_TIMED).select(
        *aliased_columns(engine=ENGINE, runtime_ms=DURATION_MS, work_units="total_work")
    )
    totals = sum_by_key(
        ["engine"], timed_jobs, values_to_dataframe(spark, "engine", codes.ENGINES)
    )
    return totals.selectExpr("*", f"{format_duration('runtime_ms')} AS runtime")


def all_time_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count all existing accounts, models and uploads, including those without a timestamp."""
    tables = open_tables(spark, source, "users", "htr", *UPLOAD_TABLES)
    growth = compute_platform_growth(tables, read_uploads(tables))
    return growth.agg(
        *aliased_columns(
            **{name: total(column) for name, column in CUMULATIVE_METRICS.items()}
        )
    )


def running_totals(
    spark: SparkSession,
    source: Source,
    first: date = defaults.BACKFILL_START,
    last: date = defaults.MONTH_END,
) -> DataFrame:
    """Reconstruct the all-time totals as of 00:00 on each date in a range.

    Only creation times are known, so deleted rows and past activation states are not recovered.
    """
    periods = [Period(as_of, DAILY) for as_of in dates_between(first, last)]
    tables = open_tables(spark, source, "users", "htr", *UPLOAD_TABLES)
    growth = compute_platform_growth(tables, read_uploads(tables))
    cumulative_exprs = {
        name: value_if("slot <= last_slot", column)
        for name, column in CUMULATIVE_METRICS.items()
    }
    contributions = explode_periods(growth, periods).select(
        *PERIOD_KEY, *aliased_columns(**cumulative_exprs)
    )
    return combine_period_metrics(periods, contributions).drop("days")
