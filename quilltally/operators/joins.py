"""Join operators that minimise shuffling and handle key skew."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quilltally.functions.expressions import aliased_columns
from quilltally.operators.skew import (
    sample_hot_keys,
    is_hot_key,
    key_hash,
    get_shuffle_partitions,
)

# Bloom filter size limits: the number of sections and of 64-bit words per section.
FILTER_SECTIONS, WORDS_PER_SECTION = 32, 1 << 15


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``fact_df`` to a dimension with few rows per key. Equivalent to ``DataFrame.join``.

    If either side is within Spark's broadcast threshold, skew is harmless and a plain join is
    used. Otherwise the hot keys of ``fact_df`` are salted: their rows are distributed across all
    shuffle partitions, and only their dimension rows are replicated. Null counts as a key, since a
    left join sends all null keys to one task. Adaptive query execution alone is not enough, because
    it does not split a skewed join whose other side is an aggregate, as most dimensions here are.

    Args:
        spread_by: Columns of ``fact_df`` to hash into the salt. They should vary within a join
            key, as a row id does.
        keys_like: A cheaper DataFrame to sample for hot keys, with a key distribution like that of
            ``fact_df``. Usually its source table.
        may_broadcast: If false, both sides are shuffled regardless of estimated size, so neither
            passes through the driver. Hot keys are then salted unless ``fact_df`` is small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df if may_broadcast else df.hint("merge")

    if (may_broadcast and is_broadcastable(dim_df)) or is_broadcastable(fact_df):
        return fact_df.join(apply_join_hint(dim_df), join_keys, how)

    hot_key_samples = sample_hot_keys(
        fact_df if keys_like is None else keys_like, join_keys
    )
    if not hot_key_samples:
        return fact_df.join(apply_join_hint(dim_df), join_keys, how)

    def salt_count_expr(columns: Sequence[str]) -> str:
        return f"IF({is_hot_key(columns, hot_key_samples)}, {_salts_per_hot_key(fact_df)}, 1)"

    # Cast to the fact key types, because equal numbers of different widths hash differently.
    cast_keys = [
        f"try_cast({key} AS {fact_df.schema[key].dataType.simpleString()})"
        for key in join_keys
    ]
    salted_df = fact_df.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {salt_count_expr(join_keys)})) AS _salt"
    )
    replicated_df = dim_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr(cast_keys)} - 1)) AS _salt"
    )
    return salted_df.join(
        apply_join_hint(replicated_df), [*join_keys, "_salt"], how
    ).drop("_salt")


def filter_to_key_range(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Pre-filter ``df`` to the numeric key range of ``other_df``, unless ``df`` is broadcastable.

    Ids increase over time, so when ``other_df`` is recent the scan of ``df`` skips most row groups.
    """
    if is_broadcastable(df):
        return df
    min_key, max_key = other_df.selectExpr(f"min({key})", f"max({key})").first()
    return df.filter(
        "false" if min_key is None else f"{key} BETWEEN {min_key} AND {max_key}"
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other_df``, treating nulls as equal."""
    join_condition = expr(
        " AND ".join(f"kept.{name} <=> other.{name}" for name in keys)
    )
    return df.alias("kept").join(other_df.alias("other"), join_condition, "left_anti")


def apply_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], section: str
) -> DataFrame:
    """Filter ``df`` to the keys in ``other_df`` without shuffling it, allowing false positives.

    The keys of ``other_df`` are broadcast as the non-zero words of a bounded-size Bloom filter.
    ``section`` is a numeric expression, such as a day number, that must be determined by the key.
    A section with very many keys then raises the false positive rate for that section only.
    """
    hash_expr = key_hash(keys)
    bloom_columns = aliased_columns(
        _word=f"""pmod({section}, {FILTER_SECTIONS}) * {WORDS_PER_SECTION}
            + pmod({hash_expr}, {WORDS_PER_SECTION})""",
        _bits=" | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift})))"
            for shift in (40, 48, 56)
        ),
    )
    bloom_filter = (
        other_df.select(*bloom_columns)
        .groupBy("_word")
        .agg(*aliased_columns(_set="bit_or(_bits)"))
    )
    candidates = df.select("*", *bloom_columns).join(broadcast(bloom_filter), "_word")
    return candidates.filter("_bits & _set = _bits").select(*df.columns)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _salts_per_hot_key(fact_df: DataFrame) -> int:
    """Return the salt count, with a minimum so that salts hash evenly across few partitions."""
    return max(get_shuffle_partitions(fact_df.sparkSession), 128)
