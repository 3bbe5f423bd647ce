"""Shared helpers for the text operators: column names, row keys and Arrow batches."""

import pickle
from collections.abc import Callable, Iterator
from itertools import count, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of rows from an Arrow batch held as Python objects at a time.
UNPACK_BATCH_SIZE = 128


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text``.

    The key distinguishes documents even if ids are null or duplicated. Identical rows share a key.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def make_arrow_udf(
    row_func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise Python function in a UDF that runs on Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), UNPACK_BATCH_SIZE):
            values = (
                column.slice(start, UNPACK_BATCH_SIZE).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(row_func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return process_batch


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model and its code, deserialised once per worker for all tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (self._pickled,)


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``row_sizes`` total at most ``target_size`` plus one row."""
    slice_ids = np.cumsum(row_sizes.to_numpy(), dtype=np.int64) // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    return (batch.slice(start, stop - start) for start, stop in pairwise(boundaries))
