"""Upsert the change feed into a stored copy of ``jobs`` using merge-on-read.

Each stored row records the change that produced it, if any, and deleted jobs remain as tombstones.
A merge only has to keep the latest version of each job, so it is idempotent and independent of
batch order and boundaries. Batches are appended to a delta layer (``RECENT``), which readers merge
with the base layer (``SETTLED``). The layers are compacted once the delta is large enough.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quilltally.functions.times import midnight_literal
from quilltally.operators.changes import get_latest_job_versions
from quilltally.sources.schemas import INT, JOB_COLUMNS, SCHEMAS
from quilltally.sources.store import ParquetStore, StoreFolder
from quilltally.sources.tables import Source, open_tables
from quilltally.sources.versioned import CommitMetadata, VersionedTable

SETTLED, RECENT = "0", "1"
# Compacting at this delta-to-base ratio rewrites five rows per change, regardless of table size.
MAX_RECENT_SHARE = 0.25


def _table(store: ParquetStore) -> VersionedTable:
    schema = StructType([*SCHEMAS["job_changes"].fields, StructField("layer", INT)])
    return VersionedTable(store, "job_versions", schema, ("layer", "layer"))


def _read_latest_versions(table: VersionedTable) -> DataFrame:
    base, delta = (table.read([layer]).drop("layer") for layer in (SETTLED, RECENT))
    changed_ids = delta.select("jobid")
    matched_base = base.filter("change_id IS NOT NULL").join(
        changed_ids, "jobid", "left_semi"
    )
    unchanged_base = base.join(changed_ids, "jobid", "left_anti")
    return unchanged_base.unionByName(
        get_latest_job_versions(delta.unionByName(matched_base))
    )


def _write_compacted(table: VersionedTable, versions: DataFrame) -> None:
    table.replace(versions.selectExpr("*", f"{SETTLED} AS layer"), gather=False)


def read_current_jobs(store: ParquetStore) -> DataFrame:
    """Read the stored ``jobs`` table as of the last completed merge."""
    return (
        _read_latest_versions(_table(store))
        .filter("NOT deleted")
        .selectExpr(*JOB_COLUMNS)
    )


def initialise_jobs_table(jobs: DataFrame, store: ParquetStore) -> None:
    """Initialise the stored table from an export of ``jobs``."""
    versions = jobs.selectExpr(
        "bigint(NULL) AS change_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "false AS deleted",
        "*",
    )
    _write_compacted(_table(store), versions)


def merge_changes(
    changes: DataFrame, store: ParquetStore, metadata: CommitMetadata | None = None
) -> None:
    """Merge one batch of the change feed. Stored row data is only read during compaction."""
    table = _table(store)
    table.append(
        get_latest_job_versions(changes).selectExpr("*", f"{RECENT} AS layer"), metadata
    )
    if table.read([RECENT]).count() > MAX_RECENT_SHARE * table.read([SETTLED]).count():
        _write_compacted(table, _read_latest_versions(table))


def jobs_upsert(
    spark: SparkSession,
    source: Source,
    store: StoreFolder = None,
    commit_after: Sequence[date] = (),
) -> DataFrame:
    """Merge the job change feed into the stored ``jobs`` table, and return the result.

    The first run initialises the table from the export. Later runs read only unprocessed feed
    files, so late-arriving changes are always applied. Changes are merged in batches that end at
    00:00 on the dates in ``commit_after``; a final batch merges the remainder.
    """
    tables = open_tables(spark, source, "jobs", "job_changes")
    target = ParquetStore(spark, store)
    if not _table(target).exists:
        initialise_jobs_table(tables.read("jobs"), target)
    merged_files = _table(target).marks.get("merged_files", [])
    changes, new_files = tables.read_unseen("job_changes", merged_files)
    checkpoint = {"merged_files": sorted({*merged_files, *new_files})}
    cutoff_filters = [
        "false",
        *(f"changed_at <= {midnight_literal(day)}" for day in sorted(commit_after)),
        "true",
    ]
    for previous_filter, current_filter in (
        pairwise(cutoff_filters) if new_files else ()
    ):
        batch = changes.filter(f"{current_filter} AND NOT {previous_filter}")
        merge_changes(
            batch, target, checkpoint if current_filter == cutoff_filters[-1] else None
        )
    return read_current_jobs(target)
