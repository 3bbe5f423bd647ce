"""Sample-based detection of hot keys, which have too many rows for one task.

Sampling only affects how rows are partitioned. Query results never depend on it.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from quilltally.functions.expressions import aliased_columns, is_in

logger = logging.getLogger(__name__)

# A key is hot once it has about half as many rows as an average shuffle partition.
SAMPLES_PER_PARTITION = 16
HOT_KEY_MIN_SAMPLES = 8
MAX_SAMPLES = 32_768

_SAMPLE_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, list[Row]]] = (
    WeakKeyDictionary()
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression hashing ``keys``. Colliding keys just share their skew handling."""
    return f"xxhash64({', '.join(keys)})"


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> list[Row]:
    """Sample up to ``MAX_SAMPLES`` rows uniformly in one pass and return those with hot keys.

    Each sample has a ``key_hash`` field and a ``json`` field holding that hash and ``columns``.
    Samples are cached, so a DataFrame joined repeatedly on the same key is sampled only once.
    """
    cache = _SAMPLE_CACHE.setdefault(df, {})
    cache_key = (tuple(keys), tuple(columns))
    if cache_key not in cache:
        cache[cache_key] = _collect_hot_key_samples(df, keys, columns)
    return cache[cache_key]


def _collect_hot_key_samples(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> list[Row]:
    sample_size = min(
        SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SAMPLES
    )
    fields = ["key_hash", *columns]
    # Assign rows to `sample_size` random buckets and keep the lowest random value in each.
    samples = (
        df.selectExpr(
            f"{key_hash(keys)} AS key_hash",
            *columns,
            f"rand(0) * {sample_size} AS ticket",
        )
        .groupBy(*aliased_columns(lottery="int(ticket)"))
        .agg(*aliased_columns(**{name: f"min_by({name}, ticket)" for name in fields}))
        .selectExpr("key_hash", f"to_json(struct({', '.join(fields)})) AS json")
        .collect()
    )
    key_counts = Counter(sample.key_hash for sample in samples)
    hot_key_samples = [
        sample
        for sample in samples
        if key_counts[sample.key_hash] >= HOT_KEY_MIN_SAMPLES
    ]
    logger.info(
        "%d of %d rows drawn have a hot %s",
        len(hot_key_samples),
        len(samples),
        ", ".join(keys),
    )
    return hot_key_samples


def is_hot_key(keys: Sequence[str], samples: Sequence[Row]) -> str:
    """Return a SQL predicate for whether a row's key hash appears in ``samples``."""
    return is_in(key_hash(keys), sorted({sample.key_hash for sample in samples}))
