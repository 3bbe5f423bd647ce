"""Find reclaimable images. Documents share images, so deleting one document may not free them."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns
from quilltally.functions.jobs import IS_DELETION, IS_FINISHED
from quilltally.operators.frames import union_all
from quilltally.operators.joins import lookup_join
from quilltally.sources.tables import Source, read_tables


def find_unused_images(
    images: DataFrame, doc_pages: DataFrame, doc_md: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return images not referenced by a live document (one in ``doc_md`` with no finished deletion).

    ``reason`` is ``unplaced`` if no page references the image, ``deleted`` if all its pages belong
    to deleted documents (with the latest deletion as ``unused_since``), and ``orphaned`` otherwise.
    """
    deletions = jobs.filter(f"{IS_DELETION} AND {IS_FINISHED}").select(
        "docid", "started", "jobid"
    )
    documents = (
        union_all(doc_md.select("docid"), deletions)
        .groupBy("docid")
        .agg(*aliased_columns(deleted="count(jobid) > 0", deleted_at="max(started)"))
    )
    pages_with_images = doc_pages.filter("image_id IS NOT NULL")
    pages = lookup_join(
        pages_with_images, documents, "docid", "left", spread_by="pageid"
    )
    reason_expr = """CASE WHEN count(pageid) = 0 THEN 'unplaced'
        WHEN count_if(deleted) = count(pageid) THEN 'deleted' ELSE 'orphaned' END"""
    # Union and aggregate instead of joining, so partial aggregation reduces skew from hot images.
    return (
        union_all(images, pages)
        .groupBy("image_id")
        .agg(
            *aliased_columns(
                created="max(created)",
                n_pages="count(pageid)",
                reason=reason_expr,
                unused_since="IF(count_if(deleted) = count(pageid), max(deleted_at), NULL)",
                is_unused="count_if(pageid IS NULL) > 0 AND count_if(NOT deleted) = 0",
            )
        )
        .filter("is_unused")
        .drop("is_unused")
    )


def reclaimable_images(spark: SparkSession, source: Source) -> DataFrame:
    """List images that no live document references, so their storage can be reclaimed."""
    return find_unused_images(
        *read_tables(spark, source, "images", "doc_pages", "doc_md", "jobs")
    )
