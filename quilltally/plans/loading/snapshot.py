"""A full snapshot of the report's source tables, partitioned so that reports can prune by month."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import aliased_columns
from quilltally.functions.times import trunc_to_month
from quilltally.operators.profiling import profile_columns
from quilltally.parallel import run_concurrently
from quilltally.sources.folder import month_column
from quilltally.sources.schemas import REPORT_TABLES, TIME_COLUMNS
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, check_source_outside_target, open_tables

# The snapshot's folder within the store. It can itself be used as a source.
SNAPSHOT_FOLDER = "snapshot"
# Snapshots alternate between these subfolders, so the last good one is never overwritten.
SLOTS = ("a", "b")
MONTHLY_TABLES = ("actions", "jobs", "images")


class IncompleteCopyError(RuntimeError):
    """Raised when a stored table's row count does not match its source."""


def copy_table(name: str, rows: DataFrame, store: ParquetStore) -> DataFrame:
    """Overwrite the stored copy of a table, validate its row count, and return it."""
    partition_exprs = (
        {month_column(name): trunc_to_month(TIME_COLUMNS[name])}
        if name in MONTHLY_TABLES
        else {}
    )
    with_partition_columns = rows.select("*", *aliased_columns(**partition_exprs))
    expected_count = rows.count()
    # Exports are roughly sorted by time, so each task holds few months and no shuffle is needed.
    stored = store.replace(
        f"{name}.parquet", with_partition_columns, list(partition_exprs), gather=False
    )
    if (actual_count := stored.count()) != expected_count:
        raise IncompleteCopyError(
            f"{name}: stored {actual_count} rows, but the source has {expected_count}"
        )
    return stored.drop(*partition_exprs)


def source_snapshot(
    spark: SparkSession, source: Source, store: StoreFolder = None
) -> DataFrame:
    """Copy the report's eight source tables into the store, and profile the stored columns.

    All schemas are validated before writing. A rerun replaces the snapshot atomically once all
    eight tables are complete. Until then, or after a failure, readers see the previous snapshot.
    """
    target = ParquetStore(spark, store)
    folder = target.path(SNAPSHOT_FOLDER)
    check_source_outside_target(spark, source, folder)
    tables = open_tables(spark, source, *REPORT_TABLES)
    published_path = target.files.published_version(folder)
    staging_slot = next(name for name in SLOTS if f"{folder}/{name}" != published_path)
    staging_store = ParquetStore(spark, f"{folder}/{staging_slot}")
    copy_tasks = (
        partial(copy_table, name, tables.read(name), staging_store)
        for name in REPORT_TABLES
    )
    copies = run_concurrently(spark, *copy_tasks)
    target.files.publish_version(folder, staging_slot)
    return profile_columns(dict(zip(REPORT_TABLES, copies, strict=True)))
