"""Tests for retention, erasure and unused images, with hand-computed expected results."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from quilltally.plans.housekeeping import erasure
from quilltally.plans.housekeeping.retention import (
    actions_retention,
    roll_up_old_actions,
    read_stored_activity,
)
from quilltally.plans.housekeeping.unused_images import reclaimable_images
from quilltally.plans.loading.incremental import load_new_actions
from quilltally.sources.tables import open_tables
from tests.support import (
    list_data_files,
    append_source_file,
    collect_sorted_rows,
    fail_after_first_publish,
    write_source,
)

CUTOFF = date(2024, 1, 2)
TIMES = ["2024-01-01", "2024-01-01", "2024-01-01 23:59", "2024-01-02", None]


def collect_activity(result):
    return collect_sorted_rows(result, "day", "tier", "n_rows", "midnight_rows")


def test_retention_deletes_expired_rows_and_preserves_counts(spark, store, new_folder):
    source = write_source(new_folder(), actions=[{"time": time} for time in TIMES])
    assert collect_activity(actions_retention(spark, source, CUTOFF, store.folder)) == [
        (date(2024, 1, 1), "summary", 3, 2),
        (date(2024, 1, 2), "raw", 1, 1),
        (None, "raw", 1, 0),
    ]
    files = list_data_files(store.path("actions_by_day"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2


def test_rollup_counts_rows_once_after_failure_and_late_arrival(
    spark, store, new_folder, monkeypatch
):
    def load():
        load_new_actions(open_tables(spark, source, "actions"), store)

    source = write_source(new_folder(), actions=[{"time": time} for time in TIMES])
    load()
    raw_partition_files = list_data_files(store.path("actions_by_day/day=2024-01-02"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_first_publish(patch)
        roll_up_old_actions(store, CUTOFF)
    assert collect_activity(read_stored_activity(store))[0] == (
        date(2024, 1, 1),
        "summary",
        3,
        2,
    )

    late_action = {"time": "2024-01-01 12:00", "loaded_at": "2024-04-01"}
    append_source_file(source, "actions", [late_action])
    load()
    for _ in range(2):
        assert collect_activity(read_stored_activity(store))[0] == (
            date(2024, 1, 1),
            "summary",
            4,
            2,
        )
        roll_up_old_actions(store, CUTOFF)
    assert (
        list_data_files(store.path("actions_by_day/day=2024-01-02"))
        == raw_partition_files
    )

    append_source_file(source, "actions", [late_action])
    with pytest.raises(RuntimeError, match="retired"):
        load()


def test_erasure_preserves_shared_names_and_resumes_after_failure(
    cluster_like_spark, store, new_folder, monkeypatch
):
    identities = [
        (1, "former"),
        (7, "former"),
        (7, "gone"),
        (7, "ann"),
        (None, "gone"),
        (None, "guest"),
    ]
    source = write_source(
        new_folder(),
        users=[{"user_name": "ann"}],
        actions=[
            {"user_id": user_id, "user_name": name} for user_id, name in identities
        ],
        jobs=[{"userid": name} for name in ("gone", "Gone", "former")],
        doc_md=[{"uploader": name} for name in ("gone", "ann")],
    )
    original_erase = erasure._without_accounts

    def fail_on_doc_md(table, *args):
        if table == "doc_md":
            raise InterruptedError
        return original_erase(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "_without_accounts", fail_on_doc_md)
        erasure.account_erasure(cluster_like_spark, source, store.folder)
    assert collect_sorted_rows(
        erasure.account_erasure(cluster_like_spark, source, store.folder)
    ) == [
        ("actions", 1, "former", 1),
        ("actions", None, "guest", 1),
        ("actions", None, None, 4),
        ("doc_md", None, "ann", 1),
        ("doc_md", None, None, 1),
        ("jobs", None, "Gone", 1),
        ("jobs", None, "former", 1),
        ("jobs", None, None, 1),
    ]
    for file in list_data_files(store.folder):
        assert not any(
            "gone" in row for row in collect_sorted_rows(pq.ParquetFile(file).read())
        )


def test_only_images_without_a_live_document_can_be_reclaimed(spark, new_folder):
    deletions = [
        (2, "FINISHED", "2024-01-01"),
        (2, "FINISHED", "2024-01-03"),
        (1, "FAILED", None),
    ]
    pages = [(1, 1), (2, 1), (2, 2), (2, 2), (2, 3), (None, 3), (9, 4), (2, 99)]
    source = write_source(
        new_folder(),
        images=[{}] * 5,
        doc_md=[{}] * 2,
        doc_pages=[{"docid": docid, "image_id": image_id} for docid, image_id in pages],
        jobs=[
            {
                "type": "Delete Document",
                "docid": docid,
                "state": state,
                "started": started,
            }
            for docid, state, started in deletions
        ],
    )
    assert collect_sorted_rows(reclaimable_images(spark, source).drop("created")) == [
        (2, 2, "deleted", datetime(2024, 1, 3)),
        (3, 2, "orphaned", None),
        (4, 1, "orphaned", None),
        (5, 0, "unplaced", None),
    ]
