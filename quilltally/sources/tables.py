"""A common interface for reading the platform's tables from Parquet exports or the database."""

import os
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from quilltally.parallel import run_concurrently
from quilltally.periods import Period
from quilltally.sources.database import Database, DatabaseTable
from quilltally.sources.files import FileSystemClient
from quilltally.sources.folder import FolderTable

# A directory of Parquet exports, or the source database
Source = str | os.PathLike | Database


class TableReader(Protocol):
    def read(self, during: Period | None = None) -> DataFrame: ...


@dataclass(frozen=True)
class SourceTables:
    """Source tables that have been resolved and validated."""

    spark: SparkSession
    opened: Mapping[str, FolderTable | DatabaseTable | TableReader]

    def read(self, table: str, during: Period | None = None) -> DataFrame:
        """Read a table's declared columns, optionally filtered to the period ``during``."""
        return self.opened[table].read(during)

    def read_after(self, table: str, column: str, cutoff: datetime) -> DataFrame:
        """Read the rows whose timestamp ``column`` is after ``cutoff``."""
        return self.opened[table].read_after(column, cutoff)

    def read_unseen(
        self, table: str, seen_file_ids: Collection[int]
    ) -> tuple[DataFrame, list[int]]:
        """Return the rows that may be new given ``seen_file_ids``, along with their file IDs."""
        return self.opened[table].read_unseen(seen_file_ids)

    def count_by_day(
        self, table: str, column: str, cutoff: datetime
    ) -> dict[date, int]:
        """Count rows per date of the timestamp ``column``, up to ``cutoff``."""
        return self.opened[table].count_by_day(column, cutoff)


def open_tables(spark: SparkSession, source: Source, *tables: str) -> SourceTables:
    """Open the named tables, raising if any is missing or does not match its declared schema.

    Jobs open all their inputs up front so that they fail before computing or writing anything.
    """
    if isinstance(source, Database):
        reader_factory = partial(DatabaseTable, spark, source)
    else:
        reader_factory = partial(
            FolderTable, spark, resolve_source_folder(spark, source)
        )
    readers = run_concurrently(
        spark, *(partial(reader_factory, table) for table in tables)
    )
    return SourceTables(spark, dict(zip(tables, readers, strict=True)))


def resolve_source_folder(spark: SparkSession, source: str | os.PathLike) -> str:
    """Return the path of the published version, if any (as for a snapshot), else the source path."""
    folder = os.fspath(source).rstrip("/")
    return FileSystemClient(spark, folder).published_version(folder) or folder


def read_table(
    spark: SparkSession, source: Source, table: str, during: Period | None = None
) -> DataFrame:
    """Read a table, validating its schema and optionally filtering to one period."""
    return open_tables(spark, source, table).read(table, during)


def read_tables(
    spark: SparkSession, source: Source, *tables: str, during: Period | None = None
) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    source_tables = open_tables(spark, source, *tables)
    return [source_tables.read(table, during) for table in tables]


def check_source_outside_target(
    spark: SparkSession, source: Source, target: str
) -> None:
    """Raise if the ``target`` directory of a copy is, or contains, the source directory."""
    if isinstance(source, Database):
        return
    source_path, target_path = (
        FileSystemClient(spark, path).qualified(path)
        for path in (os.fspath(source), target)
    )
    if f"{source_path}/".startswith(f"{target_path}/"):
        raise ValueError(f"the copy would overwrite its own source, {source_path}")
