"""Pages submitted for handwriting recognition (HTR), parsed from user-entered page selections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally import defaults
from quilltally.functions.expressions import aliased_columns, value_if, total
from quilltally.functions.jobs import IS_FINISHED, IS_HTR
from quilltally.functions.page_ranges import parse_disjoint_ranges
from quilltally.operators.joins import lookup_join
from quilltally.operators.ordered import with_window_measures, sum_before
from quilltally.operators.uploads import count_pages_by_document
from quilltally.periods import Period
from quilltally.sources.scratch import materialise
from quilltally.sources.tables import Source, read_table, read_tables


def explode_selected_pages(jobs: DataFrame) -> DataFrame:
    """Return one row per job and distinct selected ``page``, without a shuffle."""
    return jobs.selectExpr(
        "jobid", "docid", f"inline({parse_disjoint_ranges('pages')})"
    ).selectExpr("jobid", "docid", "explode(sequence(first_page, last_page)) AS page")


def _get_selection_boundaries(jobs: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """Return each document ``page`` where the number of selecting jobs changes by ``step``.

    Boundaries past the end of a document are clamped to ``n_pages + 1``. Empty selections map
    there too, which keeps their documents in the result.
    """
    jobs_with_page_counts = lookup_join(
        jobs, count_pages_by_document(doc_pages), "docid", spread_by="jobid"
    )
    boundaries_expr = (
        "stack(2, least(first_page, n_pages + 1), 1, least(last_page, n_pages) + 1, -1)"
    )
    return (
        jobs_with_page_counts.selectExpr(
            "docid", "n_pages", f"inline_outer({parse_disjoint_ranges('pages')})"
        )
        .selectExpr("docid", "n_pages", f"{boundaries_expr} AS (page, step)")
        .groupBy("docid", "n_pages", "page")
        .agg(*aliased_columns(step="sum(step)"))
    )


def _threshold_crossing_expr(threshold: int) -> str:
    """Build SQL yielding 1 where the job count drops below ``threshold``, -1 where it reaches it."""
    return f"(int(selected_by >= {threshold}) - int(selected_by + step >= {threshold}))"


def compute_page_coverage(jobs: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """Count the pages of each document selected by at least one job and by multiple jobs.

    Only range boundaries are processed, so a wide range costs no more than a single page.
    """
    boundaries = materialise(_get_selection_boundaries(jobs, doc_pages))
    # `ends` alternates between starts and exclusive ends; format each pair as a page range.
    page_ranges_expr = """transform(ends, (page, i) -> CASE
        WHEN i % 2 = 1 THEN NULL
        WHEN ends[i + 1] = page + 1 THEN string(page)
        ELSE page || '-' || (ends[i + 1] - 1)
    END)"""
    return (
        with_window_measures(
            boundaries, ["docid"], ["page"], selected_by=sum_before("step")
        )
        .groupBy("docid", "n_pages")
        .agg(
            *aliased_columns(
                covered=total(f"page * {_threshold_crossing_expr(1)}"),
                repeated=total(f"page * {_threshold_crossing_expr(2)}"),
                ends=f"sort_array(collect_list({value_if(f'{_threshold_crossing_expr(1)} != 0', 'page')}))",
            )
        )
        .selectExpr(
            "* EXCEPT (ends)",
            "covered / n_pages AS coverage",
            f"array_join({page_ranges_expr}, ',') AS page_ranges",
        )
    )


def htr_job_pages(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.WEEK_END,
    days: int = defaults.WEEK_DAYS,
) -> DataFrame:
    """Expand the page selections of one period's handwriting recognition jobs into page numbers."""
    return explode_selected_pages(
        read_table(spark, source, "jobs", Period(as_of, days)).filter(IS_HTR)
    )


def htr_page_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's recognised pages and how many were recognised more than once."""
    jobs, doc_pages = read_tables(spark, source, "jobs", "doc_pages")
    return compute_page_coverage(jobs.filter(f"{IS_FINISHED} AND {IS_HTR}"), doc_pages)
