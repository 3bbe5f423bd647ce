"""Streaming aggregations for the daily report counts.

Unlike report periods, these days do not overlap: a row at midnight belongs to the day starting then.
"""

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.actions import IS_LOGIN, IS_SAVE
from quilltally.functions.expressions import aliased_columns, value_if
from quilltally.functions.jobs import JOB_COUNTS
from quilltally.functions.times import trunc_to_month
from quilltally.operators.frames import sum_by_key, union_all
from quilltally.operators.joins import lookup_join, filter_to_key_range
from quilltally.operators.uploads import join_pages_to_images
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import read_tables
from quilltally.sources.versioned import VersionedTable
from quilltally.streaming.runner import (
    WEEK_PARTITION,
    AVAILABLE_NOW,
    TriggerConfig,
    SourceFolder,
    run_aggregation,
    run_stream,
    stream_table,
)


def action_counters_table(store: ParquetStore) -> VersionedTable:
    schema = "day DATE, active_users BIGINT, save_actions BIGINT"
    return VersionedTable(store, "daily_action_counters", schema)


def job_counters_table(store: ParquetStore) -> VersionedTable:
    schema = ", ".join(["day DATE", *(f"{name} BIGINT" for name in JOB_COUNTS)])
    return VersionedTable(store, "daily_job_counters", schema)


def uploads_table(store: ParquetStore) -> VersionedTable:
    schema = "day DATE, uploader STRING, image_uploads BIGINT, distinct_images BIGINT"
    return VersionedTable(
        store, "daily_uploads", schema, ("month", trunc_to_month("day"))
    )


def _count_linked_pages(
    images_df: DataFrame, doc_pages_df: DataFrame, doc_md_df: DataFrame
) -> DataFrame:
    """Count ``pages`` per ``image_id``, ``day`` and ``uploader`` for a batch of images."""
    candidate_pages_df = filter_to_key_range(doc_pages_df, images_df, "image_id")
    pages_df = join_pages_to_images(candidate_pages_df, images_df)
    return (
        lookup_join(
            pages_df,
            doc_md_df,
            "docid",
            spread_by="pageid",
            keys_like=candidate_pages_df,
        )
        .groupBy("image_id", "day", "uploader")
        .agg(*aliased_columns(pages="count(*)"))
    )


def daily_action_counters_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain exact daily active user and save counts from the actions stream.

    State is keyed by day and user rather than holding a set of users per day. This avoids skew, and
    each batch updates only the users it contains.
    """
    target = ParquetStore(spark, store)
    result_table = action_counters_table(target)
    daily_users_table = VersionedTable(
        target, "daily_users", "day DATE, user_id BIGINT, saves BIGINT", WEEK_PARTITION
    )
    # Each day's non-login actions are grouped under a null user_id.
    user_counts_df = (
        stream_table(spark, source, "actions", pace)
        .filter("time IS NOT NULL")
        .groupBy(
            *aliased_columns(day="date(time)", user_id=value_if(IS_LOGIN, "user_id"))
        )
        .agg(*aliased_columns(saves=f"count_if({IS_SAVE})"))
    )

    def apply_updates(updates_df: DataFrame) -> None:
        affected_weeks = daily_users_table.upsert(updates_df, ["day", "user_id"])
        aggregates = aliased_columns(
            active_users="count(user_id)", save_actions="sum(saves)"
        )
        result_table.upsert(
            daily_users_table.read(affected_weeks).groupBy("day").agg(*aggregates),
            ["day"],
        )

    run_aggregation(
        user_counts_df, apply_updates, target, "daily_action_counters", pace
    )
    return result_table.read()


def daily_job_counters_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily job counts from the jobs stream."""
    target = ParquetStore(spark, store)
    result_table = job_counters_table(target)
    counts_df = (
        stream_table(spark, source, "jobs", pace)
        .filter("started IS NOT NULL")
        .groupBy(*aliased_columns(day="date(started)"))
        .agg(*aliased_columns(**JOB_COUNTS))
    )

    def apply_updates(updates_df: DataFrame) -> None:
        result_table.upsert(updates_df, ["day"])

    run_aggregation(counts_df, apply_updates, target, "daily_job_counters", pace)
    return result_table.read()


def daily_uploads_stream(
    spark: SparkSession,
    source: SourceFolder,
    store: StoreFolder = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily page and distinct image counts per uploader from the images stream.

    Each image is counted once, with the pages it has when it first matches a document, so even the
    distinct counts are additive across batches. Unmatched images stay pending and are retried on
    every batch, or once per run if there are no batches.
    """
    target = ParquetStore(spark, store)
    result_table = uploads_table(target)
    # The result's metadata points to its step of pending images, so both tables update atomically.
    pending_table = VersionedTable(
        target,
        "unlinked_images",
        "image_id BIGINT, day DATE, step INT",
        ("step", "step"),
    )

    def update_upload_counts(*new_image_dfs: DataFrame, **metadata: int) -> None:
        step = result_table.marks.get("step", 0)
        images_df = union_all(
            pending_table.read([str(step)]).drop("step"), *new_image_dfs
        )
        page_counts_df = _count_linked_pages(
            images_df, *read_tables(spark, source, "doc_pages", "doc_md")
        )
        linked_df = target.replace("staging/daily_uploads", page_counts_df)
        unlinked_df = images_df.join(linked_df, "image_id", "left_anti").selectExpr(
            "*", f"{step + 1} step"
        )
        pending_table.replace(unlinked_df, pending_table.partitions - {str(step)})
        increments_df = linked_df.selectExpr(
            "day", "uploader", "pages image_uploads", "1 distinct_images"
        )
        affected_months = result_table.partitions_of(increments_df)
        merged_df = sum_by_key(
            ["day", "uploader"], result_table.read(affected_months), increments_df
        )
        result_table.replace(
            merged_df, affected_months, marks={**metadata, "step": step + 1}
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if result_table.marks.get("batch") != batch_id:
            update_upload_counts(batch_df, batch=batch_id)

    initial_step = result_table.marks.get("step")
    dated_df = stream_table(spark, source, "images", pace).filter("created IS NOT NULL")
    images_df = dated_df.selectExpr("image_id", "date(created) AS day")
    run_stream(images_df, process_batch, target, "daily_uploads", pace)
    if (
        result_table.marks.get("step") == initial_step
        and str(initial_step) in pending_table.partitions
    ):
        update_upload_counts()
    return result_table.read()
