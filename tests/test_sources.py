import os
import statistics
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from quilltally.periods import Period
from quilltally.sources import versioned
from quilltally.sources.models import load_model, save_model
from quilltally.sources.schemas import SchemaMismatchError
from quilltally.sources.scratch import (
    materialise,
    new_scratch_path,
    replace_materialised,
)
from quilltally.sources.store import ParquetStore
from quilltally.sources.tables import open_tables, read_table
from quilltally.sources.versioned import VersionedTable
from tests.support import (
    make_arrow_table,
    list_data_files,
    append_source_file,
    get_physical_plan,
    collect_sorted_rows,
    write_source,
)


def numbers_table(store):
    return VersionedTable(
        store, "numbers", "n BIGINT, note STRING", ("tens", "n div 10")
    )


def make_notes_df(spark, note, *values):
    return spark.createDataFrame(pa.table({"n": values, "note": [note] * len(values)}))


def test_missing_column_raises_schema_mismatch(spark, new_folder):
    source = write_source(
        new_folder(), htr=make_arrow_table("htr", [{}]).drop_columns("nr_of_words")
    )
    with pytest.raises(SchemaMismatchError, match="htr: nr_of_words is missing"):
        open_tables(spark, source, "users", "htr")


def test_timezone_aware_timestamp_raises_schema_mismatch(spark, new_folder):
    tz_aware_table = pa.table(
        {"image_id": [1], "created": pa.array([0], pa.timestamp("us", "UTC"))}
    )
    with pytest.raises(
        SchemaMismatchError, match="created is timestamp, not timestamp_ntz"
    ):
        read_table(spark, write_source(new_folder(), images=tz_aware_table), "images")


def test_missing_table_raises_path_not_found(spark, new_folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, new_folder(), "jobs")


def test_read_table_drops_columns_not_in_schema(spark, new_folder):
    wide_table = make_arrow_table("doc_md", [{"uploader": "ann"}]).append_column(
        "title", [["Letters"]]
    )
    source = write_source(new_folder(), doc_md=wide_table)
    assert collect_sorted_rows(read_table(spark, source, "doc_md")) == [(1, "ann")]


def test_read_table_pushes_down_period_filter_and_prunes_columns(spark, new_folder):
    jobs_df = read_table(
        spark, write_source(new_folder()), "jobs", Period(date(2024, 1, 8), 7)
    )
    plan = get_physical_plan(jobs_df.select("state"))
    assert "GreaterThanOrEqual(started,2024-01-01T00:00)" in plan
    assert "ReadSchema: struct<state:string,started:timestamp_ntz>" in plan


def test_read_table_prunes_day_partitions_outside_period(spark, new_folder):
    source = new_folder()
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        partition_dir = source / "images.parquet" / f"created_day={day}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("images", [{"created": day}]),
            partition_dir / "part.parquet",
        )
    # Corrupt the last partition so the read fails unless it is pruned.
    (partition_dir / "part.parquet").write_bytes(b"damaged")
    assert read_table(spark, source, "images", Period(date(2024, 1, 2), 1)).count() == 2


def test_incremental_read_skips_files_older_than_first_file_with_new_rows(
    spark, new_folder
):
    source = new_folder()
    for day in (1, 3, 2, 4):
        append_source_file(
            source, "actions", [{"user_id": day, "loaded_at": f"2024-01-0{day}"}]
        )
    files = sorted(list_data_files(source))
    for mtime_offset, file in enumerate(files):
        os.utime(file, (1000 + mtime_offset, 1000 + mtime_offset))
    tables = open_tables(spark, source, "actions")
    incremental_df = tables.read_after("actions", "loaded_at", datetime(2024, 1, 2))
    # Corrupt the oldest file so the read fails if it is opened again.
    files[0].write_bytes(b"damaged")
    assert collect_sorted_rows(incremental_df, "user_id") == [(3,), (4,)]


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_replace_materialised_deletes_intermediate_files_but_keeps_source(
    spark, new_folder
):
    source = write_source(new_folder(), htr=[{}])
    source_df = read_table(spark, source, "htr")
    step_df = replace_materialised(source_df, source_df.select("htr_id"))
    (file,) = step_df.inputFiles()
    assert collect_sorted_rows(
        replace_materialised(step_df, step_df.selectExpr("htr_id + 1 AS htr_id"))
    ) == [(2,)]
    assert not Path(file.removeprefix("file://")).exists()
    assert source_df.count() == 1


def test_skewed_partition_is_written_by_multiple_tasks_and_small_partitions_by_one(
    spark, new_folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", "IF(id % 1000 <= 20, id % 1000, 0) AS day"
    )
    store = ParquetStore(session, new_folder())
    store.replace("skewed", skewed_df, ["day"])
    skewed_file_count, *other_file_counts = (
        len(list_data_files(store.path(f"skewed/day={day}"))) for day in range(21)
    )
    assert skewed_file_count == 8
    # Use the median: a few small partitions share the skewed key's shuffle partition and are split too.
    assert statistics.median(other_file_counts) == 1


def test_append_ignores_uncommitted_output_of_killed_job(spark, store):
    # Spark stages a finished task's output here until the whole job commits.
    staging_dir = Path(
        store.path("notes/_temporary/0/task_202401010000_0001_m_000000/note=x")
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(pa.table({"n": [1]}), staging_dir / "part-00000.parquet")
    store.append("notes", make_notes_df(spark, "x", 1), ["note"])
    store.append("notes", make_notes_df(spark, "x", 2), ["note"])
    assert collect_sorted_rows(store.read("notes", "n BIGINT, note STRING")) == [
        (1, "x"),
        (2, "x"),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    numbers_table(store).append(make_notes_df(spark, "old", 1, 2, 11, None))
    assert (
        len(numbers_table(store).upsert(make_notes_df(spark, "new", 2, 3, None), ["n"]))
        == 2
    )
    assert collect_sorted_rows(numbers_table(store).read()) == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
        (11, "old"),
        (None, "new"),
    ]
    superseded = [
        Path(folder).parent.name for folder in numbers_table(store).superseded_folders()
    ]
    assert superseded == ["tens=0", "tens=__HIVE_DEFAULT_PARTITION__"]


def test_reader_snapshot_is_isolated_from_later_writes(spark, store):
    table = numbers_table(store)
    table.append(make_notes_df(spark, "old", 1, 11))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("false"), ["0"])
    assert collect_sorted_rows(snapshot_df, "n") == [(1,), (11,)]
    assert collect_sorted_rows(table.read(), "n") == [(11,)]


def test_version_cleanup_deletes_only_versions_from_current_run(
    spark, store, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    numbers_table(ParquetStore(spark, store.folder)).append(
        make_notes_df(spark, "earlier run", 0)
    )
    (previous_run_file,) = list_data_files(store.folder)
    table = numbers_table(store)
    for n in range(1, 5):
        table.replace(make_notes_df(spark, "this run", n))
    assert len(table.superseded_folders()) == 2
    assert (
        table.reclaim()
        == table.superseded_folders()
        == [f"file:{previous_run_file.parent}"]
    )
    assert collect_sorted_rows(table.read(), "n") == [(4,)]


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(spark, store):
    numbers_table(store).append(make_notes_df(spark, "old", 1), marks={"batch": 1})
    failing_df = spark.range(3).selectExpr(
        "id AS n", "string(raise_error('disk full')) AS note"
    )
    with pytest.raises(PySparkException, match="disk full"):
        numbers_table(store).replace(failing_df, marks={"batch": 2})
    assert collect_sorted_rows(numbers_table(store).read()) == [(1, "old")]
    assert numbers_table(store).marks == {"batch": 1}


def test_concurrent_write_from_stale_version_is_rejected(spark, store):
    first_writer = numbers_table(store)
    stale_writer = numbers_table(store)
    first_writer.append(make_notes_df(spark, "first", 1))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_notes_df(spark, "second", 2))
    assert collect_sorted_rows(numbers_table(store).read()) == [(1, "first")]


def test_partition_with_many_appends_is_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 2)
    table = numbers_table(store)
    for n in (1, 2, 3):
        table.append(make_notes_df(spark, "x", n))
    assert collect_sorted_rows(table.read(), "n") == [(1,), (2,), (3,)]
    assert len(table.read().inputFiles()) == 1


def test_load_model_returns_latest_version(store):
    with pytest.raises(FileNotFoundError):
        load_model(store, "example")
    for statement in ("SELECT 1 FROM __THIS__", "SELECT 2 FROM __THIS__"):
        save_model(
            store, "example", PipelineModel([SQLTransformer(statement=statement)])
        )
    assert (
        load_model(store, "example").stages[0].getStatement()
        == "SELECT 2 FROM __THIS__"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
