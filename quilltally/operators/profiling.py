"""Exact column statistics for many tables at once."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

from quilltally.functions.expressions import literal, aliased_columns, total
from quilltally.operators.frames import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts and the maximum string length per table and column.

    All columns of one type are unpivoted into ``(column_no, value)`` and aggregated together. Each
    value is read once, partial aggregation combines duplicates before the shuffle, and the distinct
    values of even the largest column are distributed across all tasks.
    """
    metadata_rows: list[str] = []
    dfs_by_type: dict[DataType, list[DataFrame]] = defaultdict(list)
    for table_name, df in tables.items():
        for field in df.schema:
            column_no = len(metadata_rows)
            metadata_rows.append(
                f"({column_no}, {literal(table_name)}, {literal(field.name)})"
            )
            dfs_by_type[field.dataType].append(
                df.selectExpr(f"{column_no} AS column_no", f"`{field.name}` AS value")
            )

    statistics = [
        _compute_column_statistics(union_all(*dfs), data_type)
        for data_type, dfs in dfs_by_type.items()
    ]
    metadata_df = statistics[0].sparkSession.sql(
        f"VALUES {', '.join(metadata_rows)} AS listed(column_no, table_name, column_name)"
    )
    profile = metadata_df.join(union_all(*statistics), "column_no", "left").drop(
        "column_no"
    )
    return profile.fillna(0, ["n_rows", "n_null", "n_distinct"])


def _compute_column_statistics(
    unpivoted_df: DataFrame, data_type: DataType
) -> DataFrame:
    return (
        unpivoted_df.groupBy("column_no", "value")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                n_null=total("IF(value IS NULL, n, 0)"),
                n_distinct="count(value)",
                max_length=(
                    "max(length(value))" if data_type == StringType() else "int(NULL)"
                ),
            )
        )
    )
