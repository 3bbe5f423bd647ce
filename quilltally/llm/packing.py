"""Bin-pack documents into training sequences, with a lower bound to measure the optimality gap.

Pieces are hash-partitioned into partitions of bounded size, and each is packed with best-fit
decreasing. Dual feasible functions give a lower bound on a partition's sequence count. Partitions
that meet their bound are optimal and final; the rest are paired and repacked together. The
functions are surveyed in Clautiaux, Alves and Valério de Carvalho, *A survey of
dual-feasible and superadditive functions* (2010).
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quilltally.functions.expressions import aliased_columns
from quilltally.llm.rows import split_batch_by_size, unique_column_name, sanitize_text
from quilltally.llm.tokens import BYTES_PER_CALL, broadcast_encoder
from quilltally.operators.frames import union_all
from quilltally.sources.scratch import materialise

logger = logging.getLogger(__name__)

SEQUENCE_CAPACITY = 2048
PIECES_PER_PARTITION = 16_384
# Partitions are paired within groups of about this size, so no single task has to rank them all.
PARTITIONS_PER_EXCHANGE_GROUP = 1024

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_PLACED_COLUMNS = ("slot", "length", *PLACEMENT_COLUMNS)
_PLACED_SCHEMA = ", ".join(f"`{name}` long" for name in _PLACED_COLUMNS)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). A null or empty text produces one piece
    containing only ``eos_token_id``. Every row is treated as a document, including duplicates and
    rows with a null id. Empty input produces no pieces, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch_by_size(
                batch, pc.binary_length(batch["text"]), BYTES_PER_CALL
            ):
                token_ids = encoder.value.encode(sub_batch["text"])
                yield _split_into_pieces(
                    sub_batch["doc_id"], token_ids, capacity, eos_token_id
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    max_rounds: int = 4,
) -> DataFrame:
    """Assign every row of ``pieces``, by its ``length``, to a sequence of ``capacity`` tokens.

    Adds ``sequence_id``, ``offset`` (pieces are contiguous within a sequence), ``partition``,
    ``partition_sequences`` (the partition's sequence count) and ``partition_bound`` (a lower bound
    on that count). Existing columns with these names are replaced. Duplicate rows are placed
    separately, and equal-length pieces are processed in input order. Raises ``ValueError`` if a
    length is null, below 1 or above ``capacity``.

    Rebalancing stops when a round saves no sequences, or after ``max_rounds``. It uses only the
    lengths; the other columns are shuffled once, in the final join.
    """
    row_id_col = unique_column_name(pieces, "slot")
    indexed_df = materialise(
        pieces.drop(*PLACEMENT_COLUMNS).selectExpr(
            "*", f"monotonically_increasing_id() AS {row_id_col}"
        )
    )
    num_rows, num_valid = indexed_df.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if num_valid < num_rows:
        raise ValueError(
            f"{num_rows - num_valid} pieces do not have a length from 1 to {capacity}"
        )

    num_partitions = max(1, math.ceil(num_rows / pieces_per_partition))
    partition_expr = f"pmod(xxhash64({row_id_col}), {num_partitions})"
    partitioned_df = indexed_df.select(
        *aliased_columns(
            slot=row_id_col, length="bigint(length)", partition=partition_expr
        )
    )
    packed_df = partitioned_df.groupBy("partition").applyInArrow(
        lambda table: _pack_partition(table, capacity), _PLACED_SCHEMA
    )
    placements_df = _rebalance_partitions(materialise(packed_df), capacity, max_rounds)
    return indexed_df.join(
        placements_df.select(
            placements_df["slot"].alias(row_id_col), *PLACEMENT_COLUMNS
        ),
        row_id_col,
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one row per sequence.

    Returns ``sequence_id``, ``ids`` without padding, and the ``doc_ids`` and ``offsets`` of its
    pieces, from which a trainer builds the attention mask.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed_df.groupBy("sequence_id")
        .agg(*aliased_columns(pieces=sorted_pieces_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, assigning items longest first to the fullest bin they fit in."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[index] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function f maps lengths that fit in a bin to values that fit in f(capacity), so
    their sum divided by f(capacity) is a bound. Uses the tightest bound from three families of f.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -(-int(mapped_sizes @ counts) // int(mapped_capacity))
        for mapped_sizes, mapped_capacity in _dual_feasible_values(sizes, capacity)
    )


def _dual_feasible_values(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    yield sizes, capacity
    is_large = 2 * sizes > capacity
    is_half = 2 * sizes == capacity
    for unit in sizes[~is_large]:
        # Martello and Toth: ignore sizes below the unit, and round up those above capacity - unit.
        yield np.where(
            sizes > capacity - unit, capacity, sizes * (sizes >= unit)
        ), capacity
        # Carlier, Clautiaux and Moukrim: count whole units, or displaced units for large sizes.
        units = np.where(
            is_large, capacity // unit - (capacity - sizes) // unit, sizes // unit
        )
        yield np.where(is_half, capacity // unit, 2 * units), 2 * (capacity // unit)
    for steps in range(1, 21):
        # Fekete and Schepers: round down to whole 1 / (steps + 1) bin fractions, each worth 1 / steps.
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        yield np.where(
            remainder == 0, sizes * steps, quotient * capacity
        ), steps * capacity


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy()
    flat_tokens = np.insert(
        token_ids.values.to_numpy(), offsets[1:], eos_token_id
    ).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    piece_bytes = [
        piece.tobytes()
        for piece in np.split(flat_tokens, np.cumsum(piece_lengths)[:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.array(piece_bytes, pa.binary()),
        }
    )


def _rebalance_partitions(
    placements_df: DataFrame, capacity: int, max_rounds: int
) -> DataFrame:
    """Pair and repack partitions above their lower bound until the sequence count stops falling."""
    optimal_dfs, previous_sequences = [], math.inf
    for round_index in range(max_rounds):
        stats_df = placements_df.select(
            "partition", "partition_sequences", "partition_bound"
        )
        bounds_df = stats_df.distinct().toDF("partition", "used", "bound")
        current_sequences, num_above_bound, sequences_to_repack = bounds_df.selectExpr(
            "sum(used)", "count_if(used > bound)", "sum(IF(used > bound, used, 0))"
        ).first()
        logger.info(
            "After %d exchanges, %d partitions exceed their bound",
            round_index,
            num_above_bound,
        )
        if num_above_bound < 2 or current_sequences == previous_sequences:
            break
        group_expr = f"pmod(xxhash64(partition, {round_index}), {-(-num_above_bound // PARTITIONS_PER_EXCHANGE_GROUP)})"
        rank_expr = f"row_number() OVER (PARTITION BY {group_expr} ORDER BY hash(partition, {round_index}))"
        pairs_df = bounds_df.filter("used > bound").selectExpr(
            "partition", f"{group_expr} AS market", f"({rank_expr} - 1) DIV 2 AS pair"
        )
        optimal_dfs.append(
            placements_df.filter("partition_sequences = partition_bound")
        )
        grouped_pairs = placements_df.join(pairs_df, "partition").groupBy(
            "market", "pair"
        )
        placements_df = materialise(
            grouped_pairs.applyInArrow(
                lambda table: _repack_partition_pair(table, capacity), _PLACED_SCHEMA
            )
        )
        previous_sequences = sequences_to_repack
    return union_all(*optimal_dfs, placements_df)


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by("slot")
    bins = best_fit_decreasing(table["length"].to_numpy(), capacity)
    return _build_placement_table(table, bins, table["partition"][0].as_py(), capacity)


def _repack_partition_pair(table: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions together without increasing the sequence count, then split them again.

    The first partition gets the fuller sequences, so it usually meets its lower bound. Free space
    accumulates in the second, where the next round can consolidate it to eliminate sequences.
    """
    table = table.sort_by("slot")
    lengths = table["length"].to_numpy()
    current_bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)[1]
    in_underfilled_bin = np.bincount(current_bins, lengths)[current_bins] < capacity
    partial_repack = current_bins.copy()
    partial_repack[in_underfilled_bin] = len(table) + best_fit_decreasing(
        lengths[in_underfilled_bin], capacity
    )
    packings = (current_bins, partial_repack, best_fit_decreasing(lengths, capacity))
    bins = min(packings, key=lambda packing: len(np.unique(packing)))

    fill_order = np.argsort(-np.bincount(bins, lengths), kind="stable")
    piece_counts = np.bincount(bins)[fill_order]
    partition_ids = np.unique(table["partition"].to_numpy())
    bin_to_partition = np.empty_like(fill_order)
    bin_to_partition[fill_order] = partition_ids[
        np.minimum(np.cumsum(piece_counts) - piece_counts, len(table) - 1)
        * len(partition_ids)
        // len(table)
    ]
    partition_masks = (
        (partition_id, bin_to_partition[bins] == partition_id)
        for partition_id in np.unique(bin_to_partition[bins])
    )
    return pa.concat_tables(
        _build_placement_table(
            table.filter(mask), bins[mask], int(partition_id), capacity
        )
        for partition_id, mask in partition_masks
    )


def _build_placement_table(
    table: pa.Table, bins: np.ndarray, partition_id: int, capacity: int
) -> pa.Table:
    """Build one partition's placement rows, including its sequence count and lower bound."""
    order = np.argsort(bins, kind="stable")
    lengths = table["length"].to_numpy()[order]
    _, first_indices, sequence_indices = np.unique(
        bins[order], return_index=True, return_inverse=True
    )
    offsets = np.cumsum(lengths) - lengths
    partition_stats = (
        partition_id,
        len(first_indices),
        bin_count_lower_bound(lengths, capacity),
    )
    columns = [
        table["slot"].take(order),
        lengths,
        (partition_id << 32) + sequence_indices,
        offsets - offsets[first_indices][sequence_indices],
        *(np.full(len(table), value, np.int64) for value in partition_stats),
    ]
    return pa.table(columns, names=_PLACED_COLUMNS)
