"""Source tables exported as Parquet: one file or folder ``NAME.parquet`` per table."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import literal, aliased_columns, is_in
from quilltally.functions.times import is_within_period
from quilltally.periods import Period
from quilltally.sources.schemas import SCHEMAS, TIME_COLUMNS, check_schema

# Changes when a file is rewritten, even at the same path
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def day_column(table: str) -> str:
    """Return the partition column of a day-partitioned table, such as ``started_day``."""
    return f"{TIME_COLUMNS[table]}_day"


def month_column(table: str) -> str:
    """Return the partition column of a month-partitioned table, such as ``started_month``."""
    return f"{TIME_COLUMNS[table]}_month"


class FolderTable:
    """A Parquet table in a source folder, validated against its declared schema."""

    def __init__(self, spark: SparkSession, folder: str, table: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._table = table
        self._rows = spark.read.parquet(f"{self._folder}/{table}.parquet")
        check_schema(table, self._rows.schema)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to ``period``."""
        df = self._rows
        if period is not None:
            df = df.filter(is_within_period(TIME_COLUMNS[self._table], period))
            # Spark cannot skip row groups on a TIMESTAMP_NTZ filter, but it can prune partitions.
            partition_starts = {
                day_column(self._table): period.first_day,
                month_column(self._table): period.first_day.replace(day=1),
            }
            for partition_column in partition_starts.keys() & self._rows.columns:
                first = literal(partition_starts[partition_column])
                last = literal(period.as_of)
                df = df.filter(f"{partition_column} BETWEEN {first} AND {last}")
        return df.selectExpr(*SCHEMAS[self._table].names)

    def read_after(self, column: str, cutoff: datetime) -> DataFrame:
        """Read rows where ``column`` is after ``cutoff``.

        A single-column scan finds the oldest file with matching rows. Older files, which make up
        nearly all of an append-only table, are then skipped.
        """
        recent_df = self._rows.filter(f"{column} > {literal(cutoff)}")
        mtime_expr = "unix_micros(_metadata.file_modification_time)"
        (min_mtime,) = recent_df.selectExpr(f"min({mtime_expr})").first()
        df = recent_df.filter(
            "false" if min_mtime is None else f"{mtime_expr} >= {min_mtime}"
        )
        return df.selectExpr(*SCHEMAS[self._table].names)

    def read_unseen(
        self, seen_file_ids: Collection[int]
    ) -> tuple[DataFrame, list[int]]:
        """Return the rows and IDs of new files. Files in ``seen_file_ids`` are not opened."""
        df = (
            self._rows.filter(f"NOT {is_in(_FILE_ID, seen_file_ids)}")
            if seen_file_ids
            else self._rows
        )
        new_file_ids = [row[0] for row in df.selectExpr(_FILE_ID).distinct().collect()]
        return df.selectExpr(*SCHEMAS[self._table].names), new_file_ids

    def count_by_day(self, column: str, cutoff: datetime) -> dict[date, int]:
        """Count rows per date of ``column``, up to and including ``cutoff``."""
        filtered_df = self._rows.filter(f"{column} <= {literal(cutoff)}")
        return dict(
            filtered_df.groupBy(*aliased_columns(day=f"date({column})"))
            .count()
            .collect()
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up new files as they arrive."""
        # By default Spark ignores files more than a week older than the newest one.
        reader = self._spark.readStream.schema(SCHEMAS[self._table]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file if the path is a glob pattern.
        return reader.parquet(
            f"{self._folder}/{{{self._table}.parquet}}", recursiveFileLookup=True
        )
