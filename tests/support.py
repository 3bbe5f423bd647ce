"""Test helpers for building small source directories and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quilltally.catalog import Job, get_reference_sql
from quilltally.sources.files import FileSystemClient
from quilltally.sources.schemas import SCHEMAS, TIMESTAMP_NTZ

Record = Mapping[str, Any]

_KEYED_TABLES = set(SCHEMAS) - {"actions"}
_NON_NULL_DEFAULTS = {
    "loaded_at": "2024-03-01",
    "changed_at": "2024-02-05",
    "deleted": False,
}


def make_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with a source table's schema.

    Timestamps may be ISO strings. Omitted keys auto-increment, and other omitted
    columns are null unless listed in `_NON_NULL_DEFAULTS`.
    """
    schema = SCHEMAS[table_name]
    rows = []
    for row_number, record in enumerate(records, start=1):
        assert set(record) <= set(schema.names)
        key = {schema.names[0]: row_number} if table_name in _KEYED_TABLES else {}
        row = {**_NON_NULL_DEFAULTS, **key, **record}
        for column in schema:
            if column.dataType == TIMESTAMP_NTZ and isinstance(
                row.get(column.name), str
            ):
                row[column.name] = datetime.fromisoformat(row[column.name])
        rows.append(row)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_source_df(
    spark: SparkSession, table_name: str, records: Iterable[Record]
) -> DataFrame:
    """Build a DataFrame with the table's declared schema, using `make_arrow_table` defaults."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def append_source_file(
    source: Path, table_name: str, records: Iterable[Record] | pa.Table
) -> None:
    """Append one Parquet file to a source table."""
    table_dir = source / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(table_name, records)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_source(source: Path, **tables: Iterable[Record] | pa.Table) -> Path:
    """Write the given tables to a source directory, creating all other tables empty."""
    for table_name in SCHEMAS:
        append_source_file(source, table_name, tables.get(table_name, []))
    return source


def run_duckdb(source: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in a source directory."""
    # Without this setting DuckDB would spill into the working directory.
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_name in SCHEMAS:
            path = source / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is None, cell) for cell in row]
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in ascending order with nulls last, optionally selecting only some columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return _sort_rows(zip(*column_values, strict=True))


def _cells_equal(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-6)
    return one == other


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.column_names == expected.column_names
    assert table.schema.types == expected.schema.types
    assert table.num_rows == expected.num_rows
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(
            collect_sorted_rows(table), collect_sorted_rows(expected), strict=True
        )
        if not all(map(_cells_equal, actual_row, expected_row))
    ]
    assert mismatches[:5] == []


def assert_matches_sql(result: DataFrame | pa.Table, job: Job, source: Path) -> None:
    assert_tables_equal(result, run_duckdb(source, get_reference_sql(job)))


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]


def fail_after_first_publish(patch):
    """Make a batch fail after publishing one table, before Spark commits the batch."""
    publish = FileSystemClient.create_text

    def publish_and_fail(*args):
        publish(*args)
        raise InterruptedError

    patch.setattr(FileSystemClient, "create_text", publish_and_fail)


def list_data_files(directory: str | Path) -> set[Path]:
    """List the Parquet files under a directory recursively. Spark never reuses a file name."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}
