"""Document lifecycle stages, from upload to export."""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns, value_if
from quilltally.functions.jobs import IS_EXPORT, IS_FINISHED, IS_HTR, IS_LAYOUT
from quilltally.operators.joins import lookup_join
from quilltally.sources.tables import Source, read_tables

_MILESTONES = {
    "first_layout": IS_LAYOUT,
    "first_htr": IS_HTR,
    "first_export": IS_EXPORT,
}

_STAGE = """CASE
    WHEN first_export IS NOT NULL THEN 'exported'
    WHEN first_htr IS NOT NULL THEN 'recognised'
    WHEN first_layout IS NOT NULL THEN 'laid_out'
    ELSE 'untouched'
END"""


def build_document_lifecycles(
    doc_md: DataFrame, doc_pages: DataFrame, images: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return each document's size, earliest finished-job start per milestone and furthest stage."""
    stored_images = images.selectExpr("image_id", "created", "true AS is_stored")
    page_stats = (
        lookup_join(doc_pages, stored_images, "image_id", "left", spread_by="pageid")
        .groupBy("docid")
        .agg(
            *aliased_columns(
                n_pages="count(*)",
                n_images=f"count(DISTINCT {value_if('is_stored', 'image_id')})",
                first_upload="min(created)",
            )
        )
    )
    milestone_exprs = {
        name: f"min({value_if(f'{IS_FINISHED} AND {condition}', 'started')})"
        for name, condition in _MILESTONES.items()
    }
    job_stats = jobs.groupBy("docid").agg(
        *aliased_columns(n_jobs="count(*)", **milestone_exprs)
    )
    return (
        doc_md.join(page_stats, "docid", "left")
        .join(job_stats, "docid", "left")
        .fillna(0, ["n_pages", "n_images", "n_jobs"])
        .selectExpr("*", f"{_STAGE} AS stage")
    )


def document_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each document's progress through upload, layout, recognition and export."""
    return build_document_lifecycles(
        *read_tables(spark, source, "doc_md", "doc_pages", "images", "jobs")
    )
