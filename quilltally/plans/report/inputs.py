"""Report inputs: source rows assigned to periods, with their grouping keys and additive measures.

Metrics and leaderboards only sum these measures, so they give the same results on raw and
pre-aggregated rows. A full report materialises the pre-aggregated rows, so the large tables are
read and joined once for all metrics and leaderboards.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from quilltally.functions.actions import IS_LOGIN, IS_REPORTED, IS_SAVE
from quilltally.functions.expressions import aliased_columns, value_if
from quilltally.functions.jobs import DURATION_MS, ENGINE, IS_TIMED, JOB_FLAGS
from quilltally.operators.frames import sum_by_key
from quilltally.operators.joins import filter_to_key_range
from quilltally.operators.uploads import count_mobile_jobs_by_owner, count_pages_by_slot
from quilltally.operators.windows import assign_periods
from quilltally.parallel import run_concurrently
from quilltally.periods import PERIOD_KEY, Period, enclosing_period
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import SourceTables

_ACTION_KEY = {
    "login": value_if(IS_LOGIN, "user_id"),
    "saver": value_if(IS_SAVE, "user_name"),
}
_ACTION_MEASURES = {"saves": f"int({IS_SAVE})"}

_JOB_KEY = {"engine": value_if(IS_TIMED, ENGINE), "owner": value_if(IS_TIMED, "userid")}
_JOB_MEASURES = {
    **JOB_FLAGS,
    "runtime_ms": value_if(IS_TIMED, DURATION_MS),
    "work_units": value_if(IS_TIMED, "total_work"),
}


def assign_actions_to_periods(
    actions: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return one row per login or save and matching period.

    Logins have the user ID in ``login``; saves have the user name in ``saver`` and 1 in ``saves``.
    """
    period_actions = assign_periods(actions.filter(IS_REPORTED), "time", periods)
    return period_actions.select(
        "*", *aliased_columns(**_ACTION_KEY, **_ACTION_MEASURES)
    )


def assign_jobs_to_periods(jobs: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one row per job and matching period, with the job's measures.

    ``engine`` and ``owner`` are set only for timed jobs.
    """
    return assign_periods(jobs, "started", periods).select(
        "*", *aliased_columns(**_JOB_KEY, **_JOB_MEASURES)
    )


@dataclass(frozen=True)
class Uploads:
    """Upload aggregates built by joining pages, images, jobs and sessions.

    Attributes:
        pages: The result of :func:`~quilltally.operators.uploads.count_pages_by_slot`.
        mobile_owners: The result of
            :func:`~quilltally.operators.uploads.count_mobile_jobs_by_owner`.
        itemised: The period, if any, for which ``pages`` has per-image granularity.
    """

    pages: DataFrame
    mobile_owners: DataFrame
    itemised: Period | None

    @cached_property
    def new_images(self) -> DataFrame:
        """The distinct ``docid, image_id, slot`` rows in the ``itemised`` period."""
        return self.pages.filter("image_id IS NOT NULL").selectExpr(
            "docid", "image_id", "slot"
        )

    def materialised(self) -> "Uploads":
        """Return an eagerly materialised copy for plans that read the uploads more than once."""
        tasks = (partial(materialise, df) for df in (self.pages, self.mobile_owners))
        return Uploads(
            *run_concurrently(self.pages.sparkSession, *tasks), self.itemised
        )


@dataclass(frozen=True)
class ReportInputs:
    """The inputs needed to compute metrics and leaderboards for a set of periods."""

    tables: SourceTables
    periods: Sequence[Period]
    actions: DataFrame
    jobs: DataFrame
    uploads: Uploads

    def materialised(self) -> "ReportInputs":
        """Return a pre-aggregated, eagerly materialised copy of the inputs."""
        actions, jobs, uploads = run_concurrently(
            self.tables.spark,
            partial(
                _pre_aggregate, self.actions, list(_ACTION_KEY), list(_ACTION_MEASURES)
            ),
            partial(_pre_aggregate, self.jobs, list(_JOB_KEY), list(_JOB_MEASURES)),
            self.uploads.materialised,
        )
        return replace(self, actions=actions, jobs=jobs, uploads=uploads)


def _pre_aggregate(rows: DataFrame, key: list[str], amounts: list[str]) -> DataFrame:
    return materialise(
        sum_by_key([*PERIOD_KEY, *key], rows.selectExpr(*PERIOD_KEY, *key, *amounts))
    )


def read_pages_and_images(
    tables: SourceTables, during: Period | None
) -> tuple[DataFrame, DataFrame]:
    """Read pages and images, optionally limited to a period.

    If ``during`` is set, images are filtered by creation time and pages are pruned to those
    images' ID range.
    """
    doc_pages = tables.read("doc_pages")
    images = tables.read("images", during)
    if during is not None:
        doc_pages = filter_to_key_range(doc_pages, images, "image_id")
    return doc_pages, images


def read_uploads(
    tables: SourceTables, during: Period | None = None, itemised: Period | None = None
) -> Uploads:
    """Read uploads for a period or the full history. Mobile jobs are never filtered by date."""
    return Uploads(
        count_pages_by_slot(*read_pages_and_images(tables, during), itemised),
        count_mobile_jobs_by_owner(tables.read("jobs"), tables.read("session_history")),
        itemised,
    )


def read_inputs(
    tables: SourceTables, periods: Sequence[Period], uploads: Uploads
) -> ReportInputs:
    """Read the actions and jobs for ``periods`` and bundle them with ``uploads``."""
    date_range = enclosing_period(periods)
    actions = assign_actions_to_periods(tables.read("actions", date_range), periods)
    jobs = assign_jobs_to_periods(tables.read("jobs", date_range), periods)
    return ReportInputs(tables, periods, actions, jobs, uploads)
