"""Tests for the loading jobs, including idempotency and recovery from interrupted runs."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from quilltally.periods import Period
from quilltally.plans.drills import staged_load, run_merge_scenario
from quilltally.plans.loading.facts import document_images
from quilltally.plans.loading.incremental import actions_by_day, load_new_actions
from quilltally.plans.loading.quality import (
    CLEAN_TABLE,
    QUARANTINE_TABLE,
    jobs_quarantine,
)
from quilltally.plans.loading.snapshot import (
    SNAPSHOT_FOLDER,
    IncompleteCopyError,
    copy_table,
    source_snapshot,
)
from quilltally.plans.loading.upsert import (
    read_current_jobs,
    jobs_upsert,
    merge_changes,
    initialise_jobs_table,
)
from quilltally.sources.files import FileSystemClient
from quilltally.sources.schemas import SchemaMismatchError
from quilltally.sources.tables import open_tables, read_table, read_tables
from tests import week
from tests.awkward import awkward_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    append_source_file,
    get_physical_plan,
    collect_sorted_rows,
    make_source_df,
    write_source,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward_tables(seed=1))


def fail_before_publish(patch):
    """Make the next versioned table update fail after writing its rows, before committing."""

    def raise_interrupted(*_args):
        raise InterruptedError

    patch.setattr(FileSystemClient, "create_text", raise_interrupted)


def test_snapshot_overwrites_previous_copy_and_is_readable_as_source(
    spark, source, store, new_folder
):
    source_snapshot(spark, source, store.folder)
    source_snapshot(
        spark, write_source(new_folder(), **week.INPUT_TABLES), store.folder
    )
    snapshot_path = store.path(SNAPSHOT_FOLDER)
    for table, records in week.INPUT_TABLES.items():
        assert collect_sorted_rows(
            read_table(spark, snapshot_path, table)
        ) == collect_sorted_rows(make_arrow_table(table, records))

    january_df = read_table(spark, snapshot_path, "jobs", Period(week.AS_OF, 5))
    assert january_df.count() == 12
    assert "PartitionFilters: [isnotnull(started_month" in get_physical_plan(january_df)
    with pytest.raises(ValueError, match="overwrite its own source"):
        source_snapshot(spark, f"file:{snapshot_path}/", store.folder)


def test_empty_snapshot_is_readable_as_source(spark, store, new_folder):
    source_snapshot(spark, write_source(new_folder()), store.folder)
    snapshot_path = store.path(SNAPSHOT_FOLDER)
    period = Period(week.AS_OF, 5)
    for df in read_tables(spark, snapshot_path, "jobs", "htr", during=period):
        assert collect_sorted_rows(df) == []


def corrupt_file(path):
    """Simulate corruption by zeroing a file while preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_failed_reruns_preserve_last_successful_output(spark, store, new_folder):
    valid_source = write_source(new_folder(), **week.INPUT_TABLES)
    source_snapshot(spark, valid_source, store.folder)
    jobs_quarantine(spark, valid_source, store.folder)
    clean_rows = collect_sorted_rows(spark.read.parquet(store.path(CLEAN_TABLE)))

    corrupt_source = write_source(new_folder(), users=[{}], jobs=[{}])
    append_source_file(corrupt_source, "jobs", [{"jobid": 2}])
    corrupt_file(max(list_data_files(corrupt_source / "jobs.parquet")))
    for job in (source_snapshot, jobs_quarantine):
        with pytest.raises(Py4JJavaError):
            job(spark, corrupt_source, store.folder)
    for table, records in week.INPUT_TABLES.items():
        stored_df = read_table(spark, store.path(SNAPSHOT_FOLDER), table)
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            make_arrow_table(table, records)
        )
    assert (
        collect_sorted_rows(spark.read.parquet(store.path(CLEAN_TABLE)))
        == clean_rows
        != []
    )


def test_snapshot_writes_nothing_on_schema_mismatch(spark, store, new_folder):
    invalid_source = write_source(
        new_folder(), users=make_arrow_table("users", []).drop_columns("is_active")
    )
    with pytest.raises(SchemaMismatchError):
        source_snapshot(spark, invalid_source, store.folder)
    assert not store.has(SNAPSHOT_FOLDER)


def test_copy_table_raises_on_row_count_mismatch(spark, source, store, monkeypatch):
    monkeypatch.setattr(
        store, "replace", lambda _table, df, *_args, **_kwargs: df.limit(1)
    )
    with pytest.raises(
        IncompleteCopyError, match="stored 1 rows, but the source has 60"
    ):
        copy_table("htr", read_table(spark, source, "htr"), store)


def test_interrupted_and_repeated_loads_ingest_rows_exactly_once(
    spark, source, store, monkeypatch
):
    tables = open_tables(spark, source, "actions")
    assert load_new_actions(tables, store, date(2024, 1, 21))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publish(patch)
        load_new_actions(tables, store)
    assert load_new_actions(tables, store, date(2024, 1, 28))
    assert not load_new_actions(tables, store, date(2024, 1, 28))
    assert load_new_actions(tables, store)
    assert not load_new_actions(tables, store)

    actions_df = tables.read("actions")
    target_table = actions_by_day(store)
    assert collect_sorted_rows(target_table.read().drop("run")) == collect_sorted_rows(
        actions_df
    )
    single_day_df = actions_df.filter("date(time) = '2024-01-21'")
    assert collect_sorted_rows(
        target_table.read(["2024-01-21"]).drop("run")
    ) == collect_sorted_rows(single_day_df)


def test_batch_split_across_files_is_fully_loaded(spark, store, new_folder):
    day1_row, day2_row = (
        {"user_id": 1, "loaded_at": f"2024-01-0{day}"} for day in (1, 2)
    )
    source = new_folder()
    for records in (
        [day1_row],
        [day1_row, {**day1_row, "user_id": None}],
        [day2_row],
        [day1_row, day2_row],
    ):
        append_source_file(source, "actions", records)
        tables = open_tables(spark, source, "actions")
        assert load_new_actions(tables, store)
        assert collect_sorted_rows(
            actions_by_day(store).read().drop("run")
        ) == collect_sorted_rows(tables.read("actions"))
    assert not load_new_actions(tables, store)


def test_staged_load_and_merge_match_reference_sql(spark, source):
    assert_matches_sql(staged_load(spark, source), staged_load, source)
    assert_matches_sql(run_merge_scenario(spark, source), jobs_upsert, source)


def test_merge_is_idempotent_and_order_independent(spark, source, store):
    jobs_df, changes_df = read_tables(spark, source, "jobs", "job_changes")
    initialise_jobs_table(jobs_df, store)
    for batch_filter in (
        "change_id >= 300",
        "change_id < 100",
        "change_id < 350",
        "change_id >= 300",
    ):
        merge_changes(changes_df.filter(batch_filter), store)
    assert_matches_sql(read_current_jobs(store), jobs_upsert, source)


def test_merge_is_atomic_and_reads_only_new_files(
    spark, store, new_folder, monkeypatch
):
    def upsert_and_get_ids():
        return [
            jobid
            for (jobid,) in collect_sorted_rows(
                jobs_upsert(spark, source, store.folder), "jobid"
            )
        ]

    deletions = [
        {"change_id": 100 - n, "jobid": n, "deleted": True} for n in range(1, 12)
    ]
    source = write_source(new_folder(), jobs=[{}] * 100)
    append_source_file(source, "job_changes", deletions[:1])
    assert upsert_and_get_ids() == list(range(2, 101))
    initial_files = set(read_current_jobs(store).inputFiles())

    corrupt_file(max(list_data_files(source / "job_changes.parquet")))
    append_source_file(source, "job_changes", deletions[1:])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_publish(patch)
        upsert_and_get_ids()
    assert read_current_jobs(store).count() == 99

    assert upsert_and_get_ids() == list(range(12, 101))
    merged_files = set(read_current_jobs(store).inputFiles())
    assert (
        initial_files < merged_files
        and spark.read.parquet(*merged_files - initial_files).count() == 10
    )
    assert upsert_and_get_ids() == list(range(12, 101))
    assert set(read_current_jobs(store).inputFiles()) == merged_files


def test_late_change_does_not_restore_deleted_job_after_compaction(spark, store):
    initialise_jobs_table(make_source_df(spark, "jobs", [{}] * 8), store)
    deletions = [
        {"change_id": 10 + n, "jobid": n, "deleted": True} for n in range(1, 8)
    ]
    merge_changes(make_source_df(spark, "job_changes", deletions), store)
    assert all("layer=0" in file for file in read_current_jobs(store).inputFiles())
    merge_changes(
        make_source_df(spark, "job_changes", [{"change_id": 1, "jobid": 1}]), store
    )
    assert collect_sorted_rows(read_current_jobs(store), "jobid") == [(8,)]


def test_each_job_is_either_clean_or_quarantined(spark, source, store):
    jobs_quarantine(spark, source, store.folder)
    clean_df = spark.read.parquet(store.path(CLEAN_TABLE))
    quarantined_df = spark.read.parquet(store.path(QUARANTINE_TABLE))
    assert quarantined_df.filter("size(problems) = 0").isEmpty()
    combined_df = clean_df.unionByName(quarantined_df.drop("problems")).drop("part")
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        read_table(spark, source, "jobs")
    )


def test_fact_table_is_partitioned_by_month_and_fully_overwritten(
    spark, source, store, new_folder
):
    document_images(spark, source, store.folder)
    smaller_source = write_source(
        new_folder(),
        images=[{"created": "2024-01-31 23:59"}, {}],
        doc_pages=[{"docid": 1, "image_id": 1}, {"docid": 1, "image_id": 2}],
        doc_md=[{}],
    )
    assert document_images(spark, smaller_source, store.folder).count() == 2
    files = list_data_files(store.path("document_images"))
    partitions = sorted(
        {file.parent.name for file in files if pq.read_metadata(file).num_rows}
    )
    assert partitions == ["month=2024-01-01", "month=__HIVE_DEFAULT_PARTITION__"]
