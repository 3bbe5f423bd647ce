"""Parallel JDBC reads of source tables from a relational database.

Period, numeric and null predicates are pushed down, and unused columns are pruned. Strings are
compared in Spark, because database collations often ignore case or padding.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampType,
)

from quilltally.periods import Period
from quilltally.sources.schemas import (
    BIGINT,
    BOOLEAN,
    SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    TIME_COLUMNS,
    check_schema,
)

# Reads are partitioned on each table's key (its first column). Actions have no key and use load time.
_PARTITION_COLUMNS = {table: schema.names[0] for table, schema in SCHEMAS.items()}
_PARTITION_COLUMNS["actions"] = "loaded_at"

_READ_OPTIONS = {"fetchsize": "10000"}

_ALL_ROWS_PREDICATE = "1 = 1"


@dataclass(frozen=True)
class Database:
    """Connection and read parallelism settings for the platform's database.

    Attributes:
        url: The JDBC URL.
        properties: Connection properties, such as ``user``, ``password`` and ``fetchsize``.
        table_names: Overrides that map a logical table name to its name in the database, or to
            an aliased subquery that supplies the declared columns.
        pieces: The number of range partitions per table read.
        max_connections: The maximum number of partitions read concurrently.
        quote: The database's quote character for column identifiers.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    pieces: int = 8
    max_connections: int = 4
    quote: str = '"'

    def __post_init__(self) -> None:
        if self.pieces < 1 or self.max_connections < 1:
            raise ValueError("pieces and max_connections must be at least 1")


class DatabaseTable:
    """A JDBC table validated against its declared schema. Column names are case-insensitive."""

    def __init__(self, spark: SparkSession, database: Database, table: str) -> None:
        self._spark = spark
        self._database = database
        self._table = table
        self._relation = database.table_names.get(table, table)
        source_df = self._fetch(self._relation, {})
        quote = database.quote
        self._quoted = {
            name.lower(): f"{quote}{name}{quote}" for name in source_df.columns
        }
        self._casts = _build_schema_casts(table, source_df.schema)
        check_schema(table, source_df.selectExpr(*self._casts).schema)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the declared columns, pushing the optional ``period`` filter down to the database."""
        if period is None:
            return self._read_where(_ALL_ROWS_PREDICATE)
        column = self._quoted[TIME_COLUMNS[self._table]]
        start = _to_jdbc_literal(period.start)
        end = _to_jdbc_literal(period.end)
        return self._read_where(f"{column} BETWEEN {start} AND {end}")

    def read_after(self, column: str, cutoff: datetime) -> DataFrame:
        """Read rows where ``column`` is after ``cutoff``, pushing the filter down to the database."""
        return self._read_where(f"{self._quoted[column]} > {_to_jdbc_literal(cutoff)}")

    def read_unseen(
        self, seen_file_ids: Collection[int]
    ) -> tuple[DataFrame, list[int]]:
        """Read the full table, since file-based change tracking does not apply to a database."""
        return self.read(), [0]

    def count_by_day(self, column: str, cutoff: datetime) -> dict[date, int]:
        """Count rows per date of ``column`` in the database, up to and including ``cutoff``."""
        quoted_column = self._quoted[column]
        query = (
            f"(SELECT CAST({quoted_column} AS DATE) AS dated, COUNT(*) AS counted FROM {self._relation} "
            f"WHERE {quoted_column} <= {_to_jdbc_literal(cutoff)} GROUP BY CAST({quoted_column} AS DATE)) counts"
        )
        counts_df = self._fetch(query, {"dated": TIMESTAMP_NTZ, "counted": BIGINT})
        return dict(
            counts_df.groupBy(counts_df["dated"].cast("date")).sum("counted").collect()
        )

    def _read_where(self, predicate: str) -> DataFrame:
        partition_column = _PARTITION_COLUMNS[self._table]
        range_filters = _build_partition_predicates(
            self._quoted[partition_column],
            self._cut_points(partition_column, predicate),
        )
        column_types = {column.name: column.dataType for column in SCHEMAS[self._table]}
        df = self._fetch(
            self._relation,
            column_types,
            [f"{predicate} AND {range_filter}" for range_filter in range_filters],
        )
        return df.selectExpr(*self._casts).coalesce(self._database.max_connections)

    def _cut_points(self, column: str, predicate: str) -> list[int] | list[datetime]:
        """Return evenly spaced partition boundaries between the filtered column's min and max."""
        is_timestamp = SCHEMAS[self._table][column].dataType == TIMESTAMP_NTZ
        quoted_column = self._quoted[column]
        query = (
            f"(SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest "
            f"FROM {self._relation} WHERE {predicate}) bounds"
        )
        bounds = self._fetch(
            query,
            {"lowest": TIMESTAMP_NTZ, "highest": TIMESTAMP_NTZ} if is_timestamp else {},
        ).first()
        if bounds[0] is None:
            return []
        lower_bound, upper_bound = map(
            datetime.fromisoformat if is_timestamp else int, bounds
        )
        num_partitions = self._database.pieces
        return sorted(
            {
                lower_bound + (upper_bound - lower_bound) * i // num_partitions
                for i in range(1, num_partitions)
            }
        )

    def _fetch(
        self,
        relation: str,
        column_types: Mapping[str, DataType],
        predicates: list[str] | None = None,
    ) -> DataFrame:
        properties = {**_READ_OPTIONS, **self._database.properties}
        # Fetch timestamps as strings, since JDBC timestamps are shifted by the JVM time zone. Fetch
        # integers as their declared type, since a cast would prevent predicate pushdown.
        custom_schema = [
            f"`{name}` {(STRING if data_type == TIMESTAMP_NTZ else data_type).simpleString()}"
            for name, data_type in column_types.items()
            if data_type == TIMESTAMP_NTZ or isinstance(data_type, IntegralType)
        ]
        if custom_schema:
            properties["customSchema"] = ", ".join(custom_schema)
        return self._spark.read.jdbc(
            self._database.url, relation, predicates=predicates, properties=properties
        )


def _build_schema_casts(table: str, actual_schema: StructType) -> list[str]:
    """Build a cast for each declared column present. Incompatible columns keep their source type."""
    actual_types = {column.name.lower(): column.dataType for column in actual_schema}
    casts = []
    for declared_field in SCHEMAS[table]:
        name = declared_field.name
        declared_type = declared_field.dataType
        if name in actual_types:
            target_type = (
                declared_type
                if _is_compatible_type(actual_types[name], declared_type)
                else actual_types[name]
            )
            # Spark only pushes down predicates on bare columns, so concat keeps string filters in Spark.
            column_expr = (
                f"concat(`{name}`, '')" if target_type == STRING else f"`{name}`"
            )
            casts.append(
                f"CAST({column_expr} AS {target_type.simpleString()}) AS `{name}`"
            )
    return casts


def _is_compatible_type(actual_type: DataType, declared_type: DataType) -> bool:
    """Check for a database-specific equivalent of an integer, boolean or TIMESTAMP_NTZ type."""
    if isinstance(declared_type, IntegralType) or declared_type == BOOLEAN:
        return isinstance(actual_type, IntegralType) or (
            isinstance(actual_type, DecimalType) and actual_type.scale == 0
        )
    return declared_type == TIMESTAMP_NTZ and actual_type == TimestampType()


def _build_partition_predicates(
    column: str, boundaries: list[int] | list[datetime]
) -> list[str]:
    """Build range predicates so that every row, including nulls, matches exactly one."""
    if not boundaries:
        return [_ALL_ROWS_PREDICATE]
    literals = [_to_jdbc_literal(boundary) for boundary in boundaries]
    return [
        f"({column} < {literals[0]} OR {column} IS NULL)",
        *(
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(literals)
        ),
        f"{column} >= {literals[-1]}",
    ]


def _to_jdbc_literal(value: int | datetime) -> str:
    return (
        f"{{ts '{value.isoformat(sep=' ')}'}}"
        if isinstance(value, datetime)
        else str(value)
    )
