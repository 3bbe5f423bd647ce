"""Row-level lineage for auditing report metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.actions import IS_KNOWN_LOGIN, IS_SAVE
from quilltally.functions.expressions import literal, aliased_columns, value_if
from quilltally.functions.jobs import (
    JOB_TYPE_CONDITIONS,
    DURATION_MS,
    ENGINE,
    IS_FINISHED,
)
from quilltally.operators.frames import union_all
from quilltally.operators.joins import lookup_join
from quilltally.operators.uploads import (
    join_pages_to_images,
    count_mobile_jobs_by_owner,
    compute_page_weights,
)
from quilltally.periods import Period
from quilltally.plans.report.inputs import read_pages_and_images
from quilltally.sources.schemas import REPORT_TABLES
from quilltally.sources.tables import Source, SourceTables, open_tables


def _contribution_expr(item: str, value: str = "1", extra: str = "NULL") -> str:
    """Build a SQL struct for a row's contribution to a metric. A null ``item`` adds nothing."""
    return f"struct({item} AS item, bigint({value}) AS value, bigint({extra}) AS extra)"


def _build_lineage(
    df: DataFrame,
    table_name: str,
    row_id_col: str,
    user_name_expr: str,
    time_col: str,
    *contributions: str,
) -> DataFrame:
    lineage_columns = aliased_columns(
        source_table=literal(table_name),
        row_id=row_id_col,
        user_name=f"string({user_name_expr})",
        time=time_col,
    )
    return (
        df.selectExpr("*", f"array({', '.join(contributions)}) AS shares")
        .select(*lineage_columns, "shares")
        .selectExpr("* EXCEPT (shares)", "inline(shares)")
        .filter("item IS NOT NULL")
    )


def _build_action_lineage(actions: DataFrame) -> DataFrame:
    first_logins = (
        actions.filter(IS_KNOWN_LOGIN)
        .groupBy("user_id")
        .agg(*aliased_columns(user_name="min(user_name)", time="min(time)"))
    )
    lineage_args = ("actions", "user_id", "user_name", "time")
    return union_all(
        _build_lineage(
            first_logins, *lineage_args, _contribution_expr("'active_users'")
        ),
        _build_lineage(
            actions.filter(IS_SAVE), *lineage_args, _contribution_expr("'save_actions'")
        ),
    )


def _build_job_lineage(jobs: DataFrame) -> DataFrame:
    count_exprs = (
        _contribution_expr(value_if(condition, literal(item)))
        for item, condition in JOB_TYPE_CONDITIONS.items()
    )
    runtime_expr = _contribution_expr(
        value_if(IS_FINISHED, f"{ENGINE} || '_runtime'"), DURATION_MS, "total_work"
    )
    contributions = (_contribution_expr("'jobs_started'"), *count_exprs, runtime_expr)
    return _build_lineage(jobs, "jobs", "jobid", "userid", "started", *contributions)


def _build_upload_lineage(tables: SourceTables, period: Period) -> DataFrame:
    doc_pages, images = read_pages_and_images(tables, period)
    doc_md = tables.read("doc_md")
    mobile_owners = count_mobile_jobs_by_owner(
        tables.read("jobs"), tables.read("session_history")
    )
    documents = compute_page_weights(doc_md, mobile_owners).join(
        doc_md, "docid", "left"
    )
    pages = join_pages_to_images(doc_pages, images)
    weighted_pages = lookup_join(
        pages, documents, "docid", spread_by="pageid", keys_like=doc_pages
    )
    contributions = (
        _contribution_expr(value_if("listed > 0", "'image_uploads'")),
        _contribution_expr(
            value_if("mobile_jobs > 0", "'mobile_uploads'"), "mobile_jobs"
        ),
    )
    return _build_lineage(
        weighted_pages, "doc_pages", "pageid", "uploader", "created", *contributions
    )


def report_evidence(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
) -> DataFrame:
    """List every source row that counts toward a period's metrics, with its contribution.

    Summing ``value`` and ``extra`` by ``item`` reproduces the report's metrics. ``row_id`` is the
    row's key in ``source_table``; actions have no key and use the user ID instead. Logins are
    deduplicated to one row per active user.
    """
    period = Period(as_of, days)
    tables = open_tables(spark, source, *REPORT_TABLES)
    activated_users = tables.read("users", period).filter("is_active")
    model_contribution = _contribution_expr("'models_created'", extra="nr_of_words")
    return union_all(
        _build_action_lineage(tables.read("actions", period)),
        _build_job_lineage(tables.read("jobs", period)),
        _build_upload_lineage(tables, period),
        _build_lineage(
            activated_users,
            "users",
            "user_id",
            "user_name",
            "created",
            _contribution_expr("'new_users'"),
        ),
        _build_lineage(
            tables.read("htr", period),
            "htr",
            "htr_id",
            "NULL",
            "created",
            model_contribution,
        ),
    )
