"""The reporting store: a directory where each job writes its tables under fixed names."""

import logging
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from quilltally.functions.times import matches_any_period
from quilltally.periods import Period
from quilltally.sources.files import FileSystemClient
from quilltally.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Root directory for a job's tables. If None, a new scratch directory is used.
StoreFolder = str | os.PathLike | None
Schema = StructType | str

# Partition columns shared by all tables partitioned by reporting period
PERIOD_PARTITION_COLUMNS = ("days", "as_of")

# Spark's directory name for a null partition value
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TINY_PARTITION_WRITERS = 8


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that Spark optimises out of any query plan that uses it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def build_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], gather: bool = True
) -> DataFrameWriter:
    """Build a writer that rebalances to limit small files and split skewed partitions across tasks.

    Rebalancing requires a shuffle. Pass ``gather=False`` if ``df`` is already clustered by partition.
    """
    if partition_by and gather:
        df = df.hint("rebalance", *partition_by)
    return df.write.partitionBy(*partition_by)


class ParquetStore:
    """Plain Parquet tables that any tool can read, written through Spark's commit protocol."""

    def __init__(self, spark: SparkSession, folder: StoreFolder = None) -> None:
        self.spark = spark
        self.folder = (
            new_scratch_path(spark) if folder is None else os.fspath(folder).rstrip("/")
        )
        self.files = FileSystemClient(spark, self.folder)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def has(self, table: str) -> bool:
        return self.files.exists(self.path(table))

    def read(self, table: str, schema: Schema, **options: str) -> DataFrame:
        """Read the ``schema`` columns of a table, or return an empty DataFrame if it is missing."""
        read_schema = as_struct(schema)
        if not self.has(table):
            return create_empty_df(self.spark, read_schema)
        df = (
            self.spark.read.schema(read_schema)
            .options(**options)
            .parquet(self.path(table))
        )
        return df.selectExpr(*read_schema.names)

    def read_periods(
        self, table: str, schema: Schema, periods: Sequence[Period]
    ) -> DataFrame:
        """Read the given periods from a table partitioned by ``PERIOD_PARTITION_COLUMNS``."""
        return self.read(table, schema).filter(matches_any_period(periods))

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` under a unique value of a trailing ``run`` partition column.

        Spark's append mode would also commit staged files left behind by a killed job.
        """
        with_run_id_df = df.selectExpr("*", f"'r{uuid.uuid4().hex}' AS run")
        self.replace_partitions(table, with_run_id_df, [*partition_by, "run"])

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored data.

        A failed job leaves the table unchanged. Spark stages only partitioned writes, so an
        unpartitioned table is written to the single partition ``part=0``.
        """
        output_df = df if partition_by else df.selectExpr("*", "0 AS part")
        partition_columns = partition_by or ["part"]
        gather = gather and bool(partition_by)
        partition_glob = "".join(f"/{name}=*" for name in partition_columns)
        schema = output_df.drop(*partition_columns).schema
        with self._replacing(
            self.files.matching(self.path(table) + partition_glob), schema
        ):
            self._swap_in(
                table, build_partitioned_writer(output_df, partition_columns, gather)
            )
        if self.files.last_matching(self.path(table) + partition_glob) is None:
            # Write an empty file so that readers can still infer the schema of an empty table.
            folder = self.path(table) + partition_glob.replace("*", NULL_PARTITION)
            create_empty_df(self.spark, schema).write.parquet(folder)
        logger.info("Replaced %s", self.path(table))
        return self.read(table, df.schema)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        tiny: bool = False,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark stages the new files and commits them at the end, so a failed job changes nothing.
        Set ``tiny`` when no partition can exceed a few dozen rows. Directory creation then dominates
        the cost, so partitions are distributed across tasks by key instead of by size.
        """
        if tiny:
            df = df.repartition(_TINY_PARTITION_WRITERS, *partition_by)
        self._swap_in(
            table, build_partitioned_writer(df, partition_by, gather=not tiny)
        )

    def replace_periods(
        self,
        table: str,
        df: DataFrame,
        periods: Sequence[Period],
        *,
        tiny: bool = False,
    ) -> DataFrame:
        """Overwrite the partitions for ``periods`` with ``df`` and return their stored data."""
        partition_paths = [
            f"{table}/days={period.days}/as_of={period.as_of}" for period in periods
        ]
        with self._replacing(
            map(self.path, partition_paths), df.drop(*PERIOD_PARTITION_COLUMNS).schema
        ):
            self.replace_partitions(table, df, PERIOD_PARTITION_COLUMNS, tiny=tiny)
        logger.info("Replaced %d periods of %s", len(periods), self.path(table))
        return self.read_periods(table, df.schema, periods)

    def _swap_in(self, table: str, writer: DataFrameWriter) -> None:
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table), "overwrite"
        )

    @contextmanager
    def _replacing(
        self, partition_paths: Iterable[str], schema: StructType
    ) -> Iterator[None]:
        """Clear stale partitions after a write, as dynamic overwrite skips those with no new rows."""
        old_files = {
            folder: self.files.last_matching(f"{folder}/part-*")
            for folder in partition_paths
        }
        yield
        for folder, file in old_files.items():
            if file is not None and self.files.exists(file):
                create_empty_df(self.spark, schema).write.parquet(folder, "overwrite")
