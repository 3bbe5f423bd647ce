"""Joins and aggregations shared by all upload metrics.

::

    images --image_id-- doc_pages --docid-- doc_md
                            \\------docid--- jobs --session_history_id-- session_history

An *upload* is a page that has both an image and a document. A *mobile upload* is a pair of a page
with an image and a mobile job on the page's document, of any type, state or date. To avoid join
fan-out, jobs are counted per document first, and the count is used to weight the document's pages.
"""

from pyspark.sql import DataFrame

from quilltally.functions.clients import IS_MOBILE
from quilltally.functions.expressions import aliased_columns, value_if
from quilltally.functions.times import to_time_slot, is_within_period
from quilltally.operators.frames import sum_by_key
from quilltally.operators.joins import lookup_join
from quilltally.periods import Period

_SESSION_KEY = "session_history_id"


def join_pages_to_images(doc_pages: DataFrame, images: DataFrame) -> DataFrame:
    """Inner join pages to their images on ``image_id``."""
    return lookup_join(doc_pages, images, "image_id", spread_by="pageid")


def count_pages_by_slot(
    doc_pages: DataFrame, images: DataFrame, detail_period: Period | None = None
) -> DataFrame:
    """Count pages as ``n`` per ``docid`` and image creation ``slot``.

    Within ``detail_period``, pages are also grouped by ``image_id``, which is null elsewhere. This
    lets a single join of the two largest tables serve both all-time totals and leaderboards.
    """
    group_keys = aliased_columns(
        slot=to_time_slot("created"),
        image_id=value_if(
            (
                "false"
                if detail_period is None
                else is_within_period("created", detail_period)
            ),
            "image_id",
        ),
    )
    return (
        join_pages_to_images(doc_pages, images)
        .groupBy("docid", *group_keys)
        .agg(*aliased_columns(n="count(*)"))
    )


def count_pages_by_document(doc_pages: DataFrame) -> DataFrame:
    """Count pages as ``n_pages`` per ``docid``, including those without an image."""
    return (
        doc_pages.filter("docid IS NOT NULL")
        .groupBy("docid")
        .agg(*aliased_columns(n_pages="count(*)"))
    )


def count_mobile_jobs_by_owner(jobs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count ``mobile_jobs`` per ``docid`` and ``userid``."""
    session_jobs = jobs.filter(f"docid IS NOT NULL AND {_SESSION_KEY} IS NOT NULL")
    mobile_sessions = sessions.filter(IS_MOBILE).select(_SESSION_KEY)
    return (
        lookup_join(
            session_jobs, mobile_sessions, _SESSION_KEY, "left_semi", spread_by="jobid"
        )
        .groupBy("docid", "userid")
        .agg(*aliased_columns(mobile_jobs="count(*)"))
    )


def count_mobile_jobs_by_document(mobile_jobs_by_owner: DataFrame) -> DataFrame:
    """Roll up per-owner counts into ``mobile_jobs`` and ``mobile_owners`` per ``docid``."""
    return mobile_jobs_by_owner.groupBy("docid").agg(
        *aliased_columns(mobile_jobs="sum(mobile_jobs)", mobile_owners="count(*)")
    )


def compute_page_weights(
    doc_md: DataFrame, mobile_jobs_by_owner: DataFrame
) -> DataFrame:
    """Return each document's per-page weights for uploads (``listed``) and mobile uploads."""
    upload_weights = doc_md.selectExpr("docid", "1 AS listed")
    return sum_by_key(
        ["docid"], upload_weights, mobile_jobs_by_owner.select("docid", "mobile_jobs")
    )
