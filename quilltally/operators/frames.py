"""Helpers for combining aggregates and building date spines that retain days with no activity."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quilltally.functions.expressions import Constant, literal, aliased_columns, total


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    combined, *remaining = dfs
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column by key across all DataFrames, defaulting to 0.

    Replaces a chain of null-safe full outer joins with a single aggregation.
    """
    combined = union_all(*dfs)
    sum_exprs = {
        name: total(f"`{name}`") for name in combined.columns if name not in keys
    }
    return combined.groupBy(*keys).agg(*aliased_columns(**sum_exprs))


def build_date_range(
    spark: SparkSession, column_name: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date`` inclusive, in ``column_name``."""
    if end_date < start_date:
        raise ValueError(
            f"the last date, {end_date}, lies before the first, {start_date}"
        )
    return spark.sql(
        f"SELECT explode(sequence({literal(start_date)}, {literal(end_date)})) AS {column_name}"
    )


def values_to_dataframe(
    spark: SparkSession, column_name: str, values: Iterable[Constant]
) -> DataFrame:
    """Create a DataFrame with one row per value, in ``column_name``."""
    return explode_values(spark.range(1, numPartitions=1), column_name, values).select(
        column_name
    )


def explode_values(
    df: DataFrame, column_name: str, values: Iterable[Constant]
) -> DataFrame:
    """Repeat every row once per value, adding the value as ``column_name``."""
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(literal, values))})) AS {column_name}"
    )
