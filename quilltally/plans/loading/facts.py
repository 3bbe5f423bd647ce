"""Fact tables for drilling down from a metric to its underlying rows."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns
from quilltally.functions.jobs import DURATION_MS, ENGINE, IS_FINISHED
from quilltally.functions.times import format_duration, trunc_to_month
from quilltally.operators.clients import with_mobile_flag
from quilltally.operators.joins import lookup_join
from quilltally.operators.uploads import (
    join_pages_to_images,
    count_mobile_jobs_by_document,
    count_mobile_jobs_by_owner,
    count_pages_by_document,
)
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, read_tables

_PAGE_COLUMNS = ("pageid", "docid", "image_id", "created")


def join_pages_to_documents(
    doc_pages: DataFrame, images: DataFrame, documents: DataFrame
) -> DataFrame:
    """Inner join pages to their images and ``documents``, returning page and document columns."""
    pages = join_pages_to_images(doc_pages, images)
    joined = lookup_join(
        pages, documents, "docid", spread_by="pageid", keys_like=doc_pages
    )
    return joined.selectExpr(*_PAGE_COLUMNS, *documents.drop("docid").columns)


def enrich_jobs(
    jobs: DataFrame, sessions: DataFrame, doc_md: DataFrame, doc_pages: DataFrame
) -> DataFrame:
    """Enrich each job with its engine, duration, client and document attributes."""
    documents = doc_md.join(count_pages_by_document(doc_pages), "docid", "full")
    flagged_jobs = with_mobile_flag(jobs, sessions)
    enriched_jobs = lookup_join(
        flagged_jobs, documents, "docid", "left", spread_by="jobid", keys_like=jobs
    )
    return enriched_jobs.selectExpr(
        "jobid",
        "userid",
        "date(started) AS day",
        f"{ENGINE} AS engine",
        f"coalesce({IS_FINISHED}, false) AS finished",
        f"{DURATION_MS} AS duration_ms",
        f"{format_duration(DURATION_MS)} AS runtime",
        "mobile",
        "uploader",
        "coalesce(n_pages, 0) AS document_pages",
    )


def _write_by_month(
    store: ParquetStore, table: str, df: DataFrame, time_column: str
) -> DataFrame:
    with_month = df.select("*", *aliased_columns(month=trunc_to_month(time_column)))
    return store.replace(table, with_month, ["month"]).drop("month")


def document_images(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Store every uploaded page with its image's upload time and its document's uploader."""
    uploads = join_pages_to_documents(
        *read_tables(spark, source, "doc_pages", "images", "doc_md")
    )
    return _write_by_month(
        ParquetStore(spark, store), "document_images", uploads, "created"
    )


def mobile_images(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Store every page classified as a mobile upload, with the number of times it is counted."""
    doc_pages, images, jobs, sessions = read_tables(
        spark, source, "doc_pages", "images", "jobs", "session_history"
    )
    documents = count_mobile_jobs_by_document(
        count_mobile_jobs_by_owner(jobs, sessions)
    )
    uploads = join_pages_to_documents(doc_pages, images, documents)
    return ParquetStore(spark, store).replace("mobile_images", uploads)


def job_facts(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Store every job with its engine, duration, client and document attributes."""
    tables = read_tables(
        spark, source, "jobs", "session_history", "doc_md", "doc_pages"
    )
    return _write_by_month(
        ParquetStore(spark, store), "job_facts", enrich_jobs(*tables), "day"
    )
