"""Skew-tolerant window functions.

``Window.partitionBy(key)`` sorts all rows of a key in one task. :func:`with_window_measures` gives
the same results, but range-partitions each hot key into blocks. The window is evaluated within each
block, and a one-row summary per block propagates sums and values across block boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, from_json, lit, sort_array

from quilltally.functions.expressions import aliased_columns
from quilltally.operators.frames import union_all
from quilltally.operators.skew import sample_hot_keys, is_hot_key, key_hash
from quilltally.sources.scratch import materialise


@dataclass(frozen=True)
class WindowMeasure:
    """A window aggregate over the preceding or following rows, excluding the current row."""

    value: str
    summed: bool
    looks_back: bool

    def over(
        self, value: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> str:
        # Reverse the sort order to aggregate following rows: an UNBOUNDED FOLLOWING frame would
        # make Spark rescan the rest of the partition for every row.
        direction = "ASC" if self.looks_back else "DESC"
        agg_expr = f"sum({value})" if self.summed else f"last({value}, true)"
        return f"""{agg_expr} OVER (
            PARTITION BY {", ".join(partition_by)}
            ORDER BY {", ".join(f"{column} {direction}" for column in order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

    def of_block(self, order_by: Sequence[str]) -> str:
        """Return the aggregate expression that summarises a block for use by other blocks."""
        if self.summed:
            return f"sum({self.value})"
        agg_function = "max_by" if self.looks_back else "min_by"
        sort_key = f"IF({self.value} IS NULL, NULL, struct({', '.join(order_by)}))"
        return f"{agg_function}({self.value}, {sort_key})"

    def combined(self, *partials_nearest_first: str) -> str:
        if self.summed:
            return " + ".join(
                f"coalesce({partial}, 0)" for partial in partials_nearest_first
            )
        return f"coalesce({', '.join(partials_nearest_first)})"


def sum_before(value: str) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, or 0 if there are none."""
    return WindowMeasure(value, summed=True, looks_back=True)


def sum_after(value: str) -> WindowMeasure:
    """Return a measure for the sum over following rows, or 0 if there are none."""
    return WindowMeasure(value, summed=True, looks_back=False)


def last_before(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(value, summed=False, looks_back=True)


def first_after(value: str) -> WindowMeasure:
    """Return a measure for the first non-null value after the current row."""
    return WindowMeasure(value, summed=False, looks_back=False)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys``.

    ``order_by`` lists ascending sort expressions, which must have no ties within a group. ``df`` is
    read up to three times, so pass a table scan or a materialised DataFrame.
    """
    order_exprs = {
        f"_order_{index}": expression for index, expression in enumerate(order_by)
    }
    order_columns = list(order_exprs)
    sortable_df = df.select("*", *aliased_columns(**order_exprs))
    hot_key_samples = sample_hot_keys(sortable_df, keys, order_columns)
    if not hot_key_samples:
        window_exprs = {
            name: measure.combined(measure.over(measure.value, keys, order_columns))
            for name, measure in measures.items()
        }
        return sortable_df.select(*df.columns, *aliased_columns(**window_exprs))

    blocks_df = _assign_range_blocks(sortable_df, keys, order_columns, hot_key_samples)
    block_key = [*keys, "_block"]
    within_block_exprs = {}
    summary_exprs = {}
    cross_block_exprs = {}
    result_exprs = {}
    for name, measure in measures.items():
        within_block_exprs[f"_inside_{name}"] = measure.over(
            measure.value, block_key, order_columns
        )
        summary_exprs[f"_block_{name}"] = measure.of_block(order_columns)
        cross_block_exprs[f"_outside_{name}"] = measure.over(
            f"_block_{name}", keys, ["_block"]
        )
        result_exprs[name] = measure.combined(f"_inside_{name}", f"_outside_{name}")

    # Joining on a struct lets null keys match.
    block_id = aliased_columns(_block_id=f"struct({', '.join(block_key)})")
    cross_block_df = (
        blocks_df.filter("_block >= 0")
        .groupBy(*block_key)
        .agg(*aliased_columns(**summary_exprs))
        .select(*block_id, *aliased_columns(**cross_block_exprs))
    )
    # Safe to broadcast: there is about one block per sample, and at most MAX_SAMPLES samples.
    return (
        blocks_df.select(*df.columns, *block_id, *aliased_columns(**within_block_exprs))
        .join(broadcast(cross_block_df), "_block_id", "left")
        .select(*df.columns, *aliased_columns(**result_exprs))
    )


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], samples: Sequence[Row]
) -> DataFrame:
    """Add ``_block``: the number of samples at or before the row for hot keys, otherwise -1."""
    fields = ", ".join(
        f"{name}: {df.schema[name].dataType.simpleString()}" for name in order_by
    )
    samples_json = lit(f"[{','.join(sample.json for sample in samples)}]")
    boundaries = sort_array(
        from_json(samples_json, f"ARRAY<STRUCT<key_hash: BIGINT, {fields}>>")
    )
    sort_key = f"struct({key_hash(keys)} AS key_hash, {', '.join(order_by)})"
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(samples).bit_length()))
    )
    binary_search = f"""aggregate(array({steps}), 0, (passed, step) ->
        IF(get(_cuts, passed + step - 1) <= {sort_key}, passed + step, passed))"""
    block_expr = f"IF({is_hot_key(keys, samples)}, {binary_search}, -1) AS _block"
    return df.withColumn("_cuts", boundaries).selectExpr("* EXCEPT (_cuts)", block_expr)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    name: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Each order tuple names a timestamp column and a unique id; ties go to the highest right id. The
    match is added as the struct column ``name``, null if there is none. Null keys and timestamps
    never match. Both sides are unioned into one timeline per key to avoid a many-to-many join.
    """
    probes = left.select(
        "*", *aliased_columns(_at=left_order[0], _is_probe="true", _id=left_order[1])
    )
    candidates = right.filter(
        f"{on} IS NOT NULL AND {right_order[0]} IS NOT NULL"
    ).select(
        on,
        *aliased_columns(
            _at=right_order[0], _is_probe="false", _id=right_order[1], _row="struct(*)"
        ),
    )
    timeline = materialise(union_all(probes, candidates))
    matched_df = with_window_measures(
        timeline, [on], ["_at", "_is_probe", "_id"], _match=last_before("_row")
    )
    return matched_df.filter("_is_probe").selectExpr(*left.columns, f"_match AS {name}")
