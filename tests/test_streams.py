"""Test that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quilltally.operators.joins import apply_bloom_filter
from quilltally.streaming.closed_days import daily_counters_stream, late_rows_table
from quilltally.streaming.counters import (
    daily_action_counters_stream,
    daily_job_counters_stream,
    daily_uploads_stream,
    job_counters_table,
)
from quilltally.streaming.deduplication import (
    deduplicated_actions_stream,
    undated_actions_table,
)
from quilltally.streaming.job_feed import (
    runtime_totals_change_stream,
    stalled_jobs_stream,
)
from quilltally.streaming.runner import STATE_SETTINGS, TriggerConfig
from quilltally.streaming.savers import sliding_top_savers_stream
from tests.support import (
    list_data_files,
    append_source_file,
    get_physical_plan,
    collect_sorted_rows,
    fail_after_first_publish,
    write_source,
)

# Maps each stream to its source table.
STREAMS = {
    daily_action_counters_stream: "actions",
    daily_job_counters_stream: "jobs",
    daily_uploads_stream: "images",
    sliding_top_savers_stream: "actions",
    runtime_totals_change_stream: "job_changes",
    stalled_jobs_stream: "job_changes",
    deduplicated_actions_stream: "actions",
}


def test_polling_stream_ingests_new_files_until_stopped(spark, store, new_folder):
    def wait_for_job_count(expected_count):
        deadline = time.monotonic() + 120
        while collect_sorted_rows(job_counters_table(store).read(), "jobs_started") != [
            (expected_count,)
        ]:
            assert not stream_future.done()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    source = write_source(new_folder(), jobs=[{"started": "2024-01-01"}])
    staging_dir = write_source(
        new_folder(), jobs=[{"jobid": 2, "started": "2024-01-01"}]
    )
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(poll_seconds=1)
        stream_future = pool.submit(
            daily_job_counters_stream, spark, source, store.folder, trigger
        )
        try:
            wait_for_job_count(1)
            # Move the file in atomically so the running stream never reads a partial file.
            (staged_file,) = list_data_files(staging_dir / "jobs.parquet")
            staged_file.rename(source / "jobs.parquet" / "later.parquet")
            wait_for_job_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(stream_future.result(), "jobs_started") == [(2,)]


def test_new_file_is_ingested_regardless_of_modification_time(spark, store, new_folder):
    source = write_source(new_folder(), jobs=[{"started": "2024-01-01"}])
    daily_job_counters_stream(spark, source, store.folder)
    append_source_file(source, "jobs", [{"jobid": 2, "started": "2024-01-01"}])
    os.utime(max(list_data_files(source / "jobs.parquet")), (0, 0))
    counters_df = daily_job_counters_stream(spark, source, store.folder)
    assert collect_sorted_rows(counters_df, "jobs_started") == [(2,)]


def test_late_saves_remove_outranked_user_from_affected_leaderboards(
    spark, store, new_folder
):
    def make_save_actions(names, event_time):
        return [{"user_name": name, "type_id": 1, "time": event_time} for name in names]

    source = write_source(
        new_folder(), actions=make_save_actions("abcdef", "2024-01-06 12:00")
    )
    sliding_top_savers_stream(spark, source, store.folder)
    append_source_file(source, "actions", make_save_actions("zz", "2024-01-01"))
    leaderboards_df = sliding_top_savers_stream(spark, source, store.folder)

    def get_ranked_names(day):
        entries = collect_sorted_rows(
            leaderboards_df.filter(f"as_of = '2024-01-{day}'"), "rank", "user_name"
        )
        return "".join(name for _, name in entries)

    assert [get_ranked_names(day) for day in ("01", "08", "09")] == [
        "z",
        "zabcde",
        "abcdef",
    ]


def test_job_updates_and_deletes_retract_previous_runtime(spark, store, new_folder):
    job_fields = {
        "job_impl": "CITlabHtrJob",
        "state": "FINISHED",
        "starttime": 0,
        "endtime": 5,
    }
    source = write_source(
        new_folder(),
        job_changes=[
            {**job_fields, "change_id": 10, "jobid": 1, "started": "2024-01-01"},
            {**job_fields, "change_id": 11, "jobid": 2, "started": "2023-11-01"},
        ],
    )
    assert runtime_totals_change_stream(spark, source, store.folder).count() == 2

    correction = {
        **job_fields,
        "change_id": 12,
        "jobid": 1,
        "started": "2024-02-01",
        "endtime": 7,
    }
    stale_change = {**job_fields, "change_id": 9, "jobid": 2, "started": "2023-10-01"}
    append_source_file(
        source,
        "job_changes",
        [correction, {"change_id": 13, "jobid": 2, "deleted": True}],
    )
    append_source_file(source, "job_changes", [stale_change])
    totals_df = runtime_totals_change_stream(
        spark, source, store.folder, TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_rows(totals_df) == [(date(2024, 2, 1), "htr", 1, 7, 0)]


def test_stalled_job_alerts_use_change_feed_event_time(spark, store, new_folder):
    source = write_source(new_folder())

    def ingest_and_collect_alerts(*changes):
        columns = ("change_id", "jobid", "state", "changed_at")
        append_source_file(
            source, "job_changes", [dict(zip(columns, change)) for change in changes]
        )
        return collect_sorted_rows(
            stalled_jobs_stream(spark, source, store.folder), "jobid", "silent_since"
        )

    assert (
        ingest_and_collect_alerts(
            (2, 1, "RUNNING", "2024-02-05"), (3, 2, "FAILED", "2024-02-05 06:00")
        )
        == []
    )
    assert ingest_and_collect_alerts((4, 3, "FAILED", "2024-02-05 06:01")) == [
        (1, datetime(2024, 2, 5))
    ]
    assert ingest_and_collect_alerts((5, 1, "FINISHED", "2024-02-05 06:01")) == []
    assert ingest_and_collect_alerts((1, 1, "WAITING", "2024-02-04")) == []


def test_null_timestamp_rows_are_written_to_side_output_exactly_once(
    spark, store, new_folder, monkeypatch
):
    dated = {"type_id": 1, "time": "2024-01-01"}
    undated = {"user_id": 7}
    source = write_source(new_folder(), actions=[dated, dated, undated])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_first_publish(patch)
        deduplicated_actions_stream(spark, source, store.folder)
    append_source_file(source, "actions", [{**dated, "loaded_at": "2030-01-01"}])
    deduplicated_df = deduplicated_actions_stream(spark, source, store.folder)
    assert collect_sorted_rows(deduplicated_df) == [
        (None, None, 1, datetime(2024, 1, 1))
    ]
    assert collect_sorted_rows(undated_actions_table(store).read(), "user_id") == [(7,)]


def test_bloom_filter_keeps_matching_keys_with_few_false_positives(cluster_like_spark):
    stored_df = cluster_like_spark.range(1_000_000).selectExpr("nullif(id, 0) AS id")
    candidates_df = apply_bloom_filter(
        stored_df, stored_df.filter("id IS NULL OR id < 10"), ["id"], "0"
    )
    candidate_rows = collect_sorted_rows(candidates_df)
    assert {(None,), *zip(range(1, 10))} <= set(candidate_rows) and len(
        candidate_rows
    ) < 15
    assert "BroadcastHashJoin" in get_physical_plan(candidates_df)


def test_image_that_arrives_before_its_page_counts_once(spark, store, new_folder):
    def run_and_collect_uploads():
        return collect_sorted_rows(daily_uploads_stream(spark, source, store.folder))

    source = write_source(new_folder(), images=[{"created": "2024-01-01"}], doc_md=[{}])
    assert run_and_collect_uploads() == []
    append_source_file(source, "doc_pages", [{"docid": 1, "image_id": 1}] * 2)
    assert run_and_collect_uploads() == [(date(2024, 1, 1), None, 2, 1)]
    append_source_file(source, "images", [{"image_id": 2, "created": "2024-01-01"}])
    assert run_and_collect_uploads() == [(date(2024, 1, 1), None, 2, 1)]


def test_stream_uses_rocksdb_state_store_without_leaking_session_config(
    spark, store, new_folder
):
    source = write_source(new_folder(), jobs=[{"started": "2024-01-01"}])
    daily_job_counters_stream(spark, source, store.folder)
    assert (
        "RocksDB"
        in Path(store.path("_checkpoints/daily_job_counters/offsets/0")).read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_day_is_published_once_and_late_rows_go_to_side_output(
    spark, store, new_folder
):
    def make_login_action(user_id, event_time):
        return {
            "user_id": user_id,
            "type_id": 2,
            "time": event_time,
            "loaded_at": "2024-01-02 02:00",
        }

    def run_and_collect_counters():
        counters_df = daily_counters_stream(spark, source, store.folder, wait_hours=2)
        return collect_sorted_rows(counters_df, "day", "active_users", "jobs_started")

    source = write_source(
        new_folder(),
        actions=[
            make_login_action(1, "2024-01-01"),
            make_login_action(1, "2024-01-02 01:59"),
        ],
        jobs=[{"started": "2024-01-01 09:00"}],
    )
    assert run_and_collect_counters() == []
    append_source_file(
        source,
        "actions",
        [
            make_login_action(1, "2024-01-01 10:00"),
            make_login_action(2, "2024-01-01 23:59"),
        ],
    )
    append_source_file(source, "actions", [make_login_action(1, "9999-01-01")])
    assert run_and_collect_counters() == [(date(2024, 1, 1), 2, None)]
    append_source_file(
        source,
        "actions",
        [make_login_action(3, "2024-01-01 12:00"), make_login_action(4, "2024-01-02")],
    )
    append_source_file(source, "jobs", [{"jobid": 2, "started": "2024-01-02 02:00"}])
    assert run_and_collect_counters() == [(date(2024, 1, 1), 2, 1)]
    assert collect_sorted_rows(late_rows_table(store, "actions").read(), "user_id") == [
        (3,)
    ]


def test_future_dated_job_does_not_advance_watermark(spark, store, new_folder):
    def run_and_collect_counters():
        counters_df = daily_counters_stream(
            spark, source, store.folder, tables=["jobs"]
        )
        return collect_sorted_rows(counters_df, "day", "jobs_started")

    jobs = [
        {"jobid": 1, "started": "2024-01-01 09:00"},
        {"jobid": 2, "started": "9999-01-01"},
    ]
    source = write_source(new_folder(), jobs=jobs)
    assert run_and_collect_counters() == []
    jobs = [
        {"jobid": 3, "started": "2024-01-01 10:00"},
        {"jobid": 4, "started": "2024-01-03"},
    ]
    append_source_file(source, "jobs", jobs)
    assert run_and_collect_counters() == [(date(2024, 1, 1), 2)]
    assert late_rows_table(store, "jobs").read().isEmpty()


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_published_and_late_saves_reconcile_across_restarts(
    spark, store, new_folder, monkeypatch, files_per_batch
):
    def run_stream():
        return daily_counters_stream(
            spark,
            source,
            store.folder,
            TriggerConfig(files_per_batch),
            tables=["actions"],
        )

    source = new_folder()
    for days in ([1, 2, 4], [1, 3, 3, 6], [2, 4, 5, 9]):
        append_source_file(
            source,
            "actions",
            [{"type_id": 1, "time": f"2024-01-0{day}"} for day in days],
        )
    for _ in range(3 if files_per_batch else 2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            fail_after_first_publish(patch)
            run_stream()
    published_days = [
        day.day
        for day, n in collect_sorted_rows(run_stream(), "day", "save_actions")
        for _ in range(n)
    ]
    late_days = [
        event_time.day
        for (event_time,) in collect_sorted_rows(
            late_rows_table(store, "actions").read(), "time"
        )
    ]
    assert late_days == ([1, 2, 4] if files_per_batch else [])
    assert sorted(published_days + late_days) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 6]
