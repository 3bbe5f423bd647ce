"""Reconcile the report's upload metrics, which count joined rows, with actual uploads."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns, total
from quilltally.operators.clients import with_mobile_flag
from quilltally.operators.components import group_by_shared_tokens
from quilltally.operators.joins import lookup_join
from quilltally.operators.ordered import as_of_join
from quilltally.operators.uploads import (
    join_pages_to_images,
    count_mobile_jobs_by_owner,
    compute_page_weights,
)
from quilltally.sources.schemas import UPLOAD_TABLES
from quilltally.sources.tables import Source, read_table, read_tables


def reconcile_uploads(
    images: DataFrame,
    doc_pages: DataFrame,
    doc_md: DataFrame,
    jobs: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Return the reported upload counts and the underlying distinct image counts per day."""
    weights = compute_page_weights(doc_md, count_mobile_jobs_by_owner(jobs, sessions))
    reported_counts = (
        lookup_join(doc_pages, weights, "docid", spread_by="pageid")
        .groupBy("image_id")
        .agg(*aliased_columns(uploads="sum(listed)", mobile_uploads="sum(mobile_jobs)"))
    )
    return (
        images.join(reported_counts, "image_id", "left")
        .groupBy(*aliased_columns(day="date(created)"))
        .agg(
            *aliased_columns(
                n_images="count(*)",
                reported_uploads=total("uploads"),
                distinct_uploads="count_if(uploads > 0)",
                reported_mobile=total("mobile_uploads"),
                distinct_mobile="count_if(mobile_uploads > 0)",
            )
        )
    )


def attribute_pages_to_jobs(
    images: DataFrame, doc_pages: DataFrame, jobs: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Join each page to the latest job started on its document as of its image's creation time."""
    candidate_jobs = with_mobile_flag(jobs, sessions).select(
        "docid", "started", "jobid", "userid", "mobile"
    )
    attributed_pages = as_of_join(
        join_pages_to_images(doc_pages, images).drop("image_id"),
        candidate_jobs,
        on="docid",
        left_order=("created", "pageid"),
        right_order=("started", "jobid"),
        name="job",
    )
    return attributed_pages.selectExpr(
        "pageid",
        "docid",
        "created",
        "job.jobid",
        "job.userid",
        "coalesce(job.mobile, false) AS mobile",
    )


def group_documents_by_shared_image(doc_pages: DataFrame) -> DataFrame:
    """Group documents into families: connected components linked by shared images."""
    edges = doc_pages.filter("docid IS NOT NULL AND image_id IS NOT NULL").selectExpr(
        "docid AS member", "image_id AS token", "1 AS weight"
    )
    return group_by_shared_tokens(edges).selectExpr(
        "member AS docid",
        "leader AS family_id",
        "members AS family_documents",
        "weight AS family_pages",
        "tokens AS family_images",
    )


def upload_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the report's daily upload counts with distinct image counts."""
    return reconcile_uploads(*read_tables(spark, source, *UPLOAD_TABLES))


def mobile_upload_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each uploaded page to the latest preceding job, so mobile uploads count once."""
    table_names = ("images", "doc_pages", "jobs", "session_history")
    return attribute_pages_to_jobs(*read_tables(spark, source, *table_names))


def document_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents that share images, and show how much each family inflates the totals."""
    return group_documents_by_shared_image(read_table(spark, source, "doc_pages"))
