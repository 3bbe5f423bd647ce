"""Exact percentiles without sorting or collecting an entire group."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from quilltally.functions.expressions import aliased_columns, value_if
from quilltally.operators.frames import explode_values
from quilltally.operators.joins import lookup_join
from quilltally.sources.scratch import materialise

# Log-scale bins are 0.2 percent wide, so about 22,000 of them cover all 64-bit values.
BINS_PER_E_FOLD = 512


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return one row per group with its ``size``, ``mean`` and each named percentile.

    Uses the nearest-rank method: percentile p is the smallest ``value`` with at least p percent of
    rows at or below it. Values must be non-negative and keys non-null; null values are ignored.
    The first pass builds a histogram to locate each target rank, and the second shuffles only the
    bins that contain those ranks.
    """
    binned_df = rows.filter(f"{value} IS NOT NULL").selectExpr(
        *keys, value, f"floor(log1p({value}) * {BINS_PER_E_FOLD}) AS bin"
    )
    target_bins = materialise(
        _find_percentile_bins(binned_df, keys, value, set(percentiles.values()))
    )
    bin_window = f"OVER (PARTITION BY {', '.join(keys)}, percent ORDER BY {value})"
    percentile_exprs = {
        name: f"min({value_if(f'percent = {percent}', value)})"
        for name, percent in percentiles.items()
    }
    return (
        lookup_join(binned_df, target_bins, [*keys, "bin"], spread_by=value)
        .groupBy(*target_bins.columns, value)
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr("*", f"sum(n) {bin_window} AS reached")
        .filter("reached >= rank_in_bin")
        .groupBy(*keys, "size", "mean")
        .agg(*aliased_columns(**percentile_exprs))
    )


def _find_percentile_bins(
    binned_df: DataFrame, keys: Sequence[str], value: str, percentiles: Collection[int]
) -> DataFrame:
    """Find the ``bin`` containing each percentile of each group, and its rank within that bin."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    histogram = (
        binned_df.groupBy(*keys, "bin")
        .agg(*aliased_columns(n="count(*)", amount=f"sum(double({value}))"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({partition_clause} ORDER BY bin) - n AS below",
            f"sum(n) OVER ({partition_clause}) AS size",
            f"sum(amount) OVER ({partition_clause}) / sum(n) OVER ({partition_clause}) AS mean",
        )
    )
    return (
        explode_values(histogram, "percent", percentiles)
        .selectExpr("*", "(size * percent + 99) div 100 - below AS rank_in_bin")
        .filter("rank_in_bin BETWEEN 1 AND n")
        .selectExpr(*keys, "size", "mean", "percent", "bin", "rank_in_bin")
    )
