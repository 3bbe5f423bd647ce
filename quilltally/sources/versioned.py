"""Versioned Parquet tables with atomic commits for crash-safe incremental updates.

Overwriting a partition in place loses it if the job fails mid-commit. That is harmless for a table
that a rerun rebuilds from the sources, but not for a merge target. Instead, every commit writes new
directories and then publishes a small manifest listing the current ones::

    TABLE/day=2024-01-05/commit=c41d.../part-....parquet
    TABLE/_manifests/0000000007.json

A table supports one writer at a time. A run deletes the directories it wrote once they have been
unreferenced for a number of versions, so a long-running stream does not fill the disk. Directories
from earlier runs are left to the storage retention policy; :meth:`VersionedTable.superseded_folders`
lists them.
"""

import json
import logging
from collections import deque
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from quilltally.operators.joins import is_broadcastable, null_safe_anti_join
from quilltally.sources.store import (
    NULL_PARTITION,
    Schema,
    ParquetStore,
    as_struct,
    create_empty_df,
    build_partitioned_writer,
)

logger = logging.getLogger(__name__)

# Single-partition spec for tables that are always read and written in full
_DEFAULT_PARTITION = ("part", "0")

# A partition is compacted into one directory once appends have accumulated this many.
MAX_FOLDERS_PER_PARTITION = 32

# Number of previous versions retained so that in-flight readers can finish
KEPT_VERSIONS = 16

# Values must be JSON-serialisable.
CommitMetadata = Mapping[str, Any]


class VersionedTable:
    """A partitioned table whose changes are committed atomically.

    Args:
        store: The store that holds the table.
        name: The table name within the store.
        schema: The table schema.
        partition: The partition column name and the SQL expression that derives it, which must
            return a date or an integer. Partitions are identified by that value as a string.
    """

    def __init__(
        self,
        store: ParquetStore,
        name: str,
        schema: Schema,
        partition: tuple[str, str] = _DEFAULT_PARTITION,
    ) -> None:
        self._store = store
        self._root = store.path(name)
        self._schema = as_struct(schema)
        self._partition_column, self._partition_value = partition
        self._is_partitioned = partition != _DEFAULT_PARTITION
        self._manifest = {"version": 0, "commits": {}, "marks": {}}
        self._dropped: deque[set[str]] = deque()
        latest_manifest_path = store.files.last_matching(
            f"{self._root}/_manifests/*.json"
        )
        if latest_manifest_path is not None:
            self._manifest = json.loads(store.files.read_text(latest_manifest_path))

    @property
    def exists(self) -> bool:
        return self._manifest["version"] > 0

    @property
    def marks(self) -> CommitMetadata:
        """Progress metadata, such as the last processed batch ID, committed with the data."""
        return dict(self._manifest["marks"])

    @property
    def partitions(self) -> set[str]:
        return set(self._manifest["commits"])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the given partitions (all by default)."""
        folders = self._current_folders(partitions)
        if not folders:
            return create_empty_df(self._store.spark, self._schema)
        reader = self._store.spark.read.schema(self._schema).option(
            "basePath", self._root
        )
        df = reader.parquet(*(f"{self._root}/{folder}" for folder in folders))
        return df.selectExpr(*self._schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        partition_expr = (
            f"coalesce(CAST({self._partition_value} AS STRING), '{NULL_PARTITION}')"
        )
        return {row[0] for row in rows.selectExpr(partition_expr).distinct().collect()}

    def append(self, rows: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append ``rows``, compacting any partition that has reached the directory limit."""
        commits = self._manifest["commits"]
        partitions_to_compact = [
            name for name in commits if len(commits[name]) >= MAX_FOLDERS_PER_PARTITION
        ]
        new_df = rows.selectExpr(*self._schema.names)
        self.replace(
            self.read(partitions_to_compact).unionByName(new_df),
            partitions_to_compact,
            marks,
        )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> set[str]:
        """Upsert ``rows`` by ``key`` and return the affected partitions.

        The key must determine the partition. Key comparison is null-safe.
        """
        affected_partitions = self.partitions_of(rows)
        if not affected_partitions:
            return affected_partitions
        unchanged_df = null_safe_anti_join(self.read(affected_partitions), rows, key)
        if is_broadcastable(rows):
            # The anti join is a broadcast join here, so unchanged rows stay clustered by partition.
            with_partition_df = rows.withColumn(
                "_partition", expr(self._partition_value)
            )
            rebalanced_df = with_partition_df.hint("rebalance", "_partition").drop(
                "_partition"
            )
            self.replace(
                unchanged_df.unionByName(rebalanced_df),
                affected_partitions,
                gather=False,
            )
        else:
            self.replace(unchanged_df.unionByName(rows), affected_partitions)
        return affected_partitions

    def replace_where(self, rows: DataFrame, condition: str) -> None:
        """Replace the stored rows matching ``condition`` with the matching subset of ``rows``.

        This rewrites the whole table, so it is intended for small tables.
        """
        self.replace(
            self.read().filter(f"NOT ({condition})").unionByName(rows.filter(condition))
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        marks: CommitMetadata | None = None,
        gather: bool = True,
    ) -> None:
        """Drop the given partitions (all by default) and add ``rows`` in a single commit.

        See :func:`~quilltally.sources.store.build_partitioned_writer` for ``gather``.
        """
        new_commits = self._write(rows, gather and self._is_partitioned)
        commits = {
            name: list(commit_ids)
            for name, commit_ids in self._manifest["commits"].items()
            if partitions is not None and name not in partitions
        }
        for name, commit_id in new_commits.items():
            commits.setdefault(name, []).append(commit_id)
        version = self._manifest["version"] + 1
        metadata = {**self.marks, **(marks or {})}
        manifest = {"version": version, "commits": commits, "marks": metadata}
        path = f"{self._root}/_manifests/{version:010d}.json"
        self._store.files.create_text(path, json.dumps(manifest))
        previous_folders, self._manifest = set(self._current_folders(None)), manifest
        logger.info("Published version %d of %s", version, self._root)
        self._dropped.append(previous_folders.difference(self._current_folders(None)))
        if len(self._dropped) > KEPT_VERSIONS:
            expired_folders = self._dropped.popleft()
            self._store.files.discard_own(
                f"{self._root}/{folder}" for folder in expired_folders
            )

    def reclaim(self) -> list[str]:
        """Delete superseded directories written by this run and return those from earlier runs."""
        return self._store.files.discard_own(self.superseded_folders())

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories left by earlier versions and uncommitted writes."""
        current_folders = set(self._current_folders(None))
        commit_paths = self._store.files.matching(f"{self._root}/*/commit=*")
        return [
            path
            for path in commit_paths
            if "/".join(path.split("/")[-2:]) not in current_folders
        ]

    def _write(self, rows: DataFrame, gather: bool) -> dict[str, str]:
        """Write ``rows`` to new directories and return the commit ID for each partition written."""
        commit_id = self._store.files.new_name("commit=c").removeprefix("commit=")
        partition_columns = {
            self._partition_column: expr(self._partition_value),
            "commit": lit(commit_id),
        }
        output_df = rows.selectExpr(*self._schema.names).withColumns(partition_columns)
        build_partitioned_writer(output_df, list(partition_columns), gather).mode(
            "append"
        ).parquet(self._root)
        folders = self._store.files.matching(f"{self._root}/*/commit={commit_id}")
        return {path.split("/")[-2].partition("=")[2]: commit_id for path in folders}

    def _current_folders(self, partitions: Collection[str] | None) -> list[str]:
        return [
            f"{self._partition_column}={name}/commit={commit_id}"
            for name, commit_ids in self._manifest["commits"].items()
            if partitions is None or name in partitions
            for commit_id in commit_ids
        ]
