"""SimHash near-duplicate detection with no false negatives within the Hamming radius.

Candidates are generated with the covering family of Pagh, *Locality-sensitive hashing without false
negatives* (2016). Oversized buckets are split by reapplying the covering to the bits that are not
yet fixed, which handles skew from many similar fingerprints without missing a pair.
"""

from collections.abc import Iterator
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from quilltally.functions.expressions import aliased_columns
from quilltally.llm.rows import (
    make_arrow_udf,
    row_key,
    split_batch_by_size,
    unique_column_name,
    sanitize_text,
)
from quilltally.operators.components import connected_components, find_component_roots
from quilltally.operators.frames import union_all
from quilltally.operators.joins import lookup_join
from quilltally.sources.scratch import materialise

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42
# Fingerprints are compared pairwise in buckets up to this size. Larger buckets are split first.
BUCKET_SIZE = 1024

_SHINGLE_BATCH_SIZE = 65_535
_FINGERPRINT_BATCH_SIZE = 16_384


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A bit is set if it is set
    in the XXH64 hash of more than half the shingles, including duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    fingerprint_udf = make_arrow_udf(
        lambda utf8: _compute_fingerprint(utf8, shingle_words), "long"
    )
    return fingerprint_udf(sanitize_text(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Returns one row per row of ``docs``, including duplicates, with ``doc_id``, ``fingerprint`` and
    ``component_id``. The component id is the group's lowest id, and is null only if all its ids are
    null. Texts with no words form one group, and empty input yields empty output. Other columns are
    ignored.
    """
    grouped_df = _with_leaders(docs, shingle_words, radius)
    return grouped_df.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Deduplicate to one row per :func:`group_near_duplicates` group, preserving all columns.

    Keeps the row with the lowest id. Ties between rows with that id and the same text are broken
    arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    leaders_df = _select_group_leaders(
        _cluster_fingerprints(_fingerprint_documents(docs, shingle_words), radius)
    )
    distinct_df = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    # Avoid a semi join: Spark would push it below dropDuplicates and shuffle the text twice.
    return distinct_df.join(
        leaders_df.selectExpr(f"leader AS {key_col}"), key_col
    ).drop(key_col)


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return a covering family of bit masks, each of which includes ``fixed_mask``.

    For any ``radius`` bits outside ``fixed_mask``, at least one mask excludes them all. Each free
    bit is assigned a binary vector of length ``radius + 1``, and each non-zero vector selects the
    bits whose vectors are not orthogonal to it. Any ``radius`` vectors have a non-zero vector
    orthogonal to all of them, so that vector's mask contains none of their bits.
    """
    # Unit vectors come first so that every mask fixes an additional bit even when few are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    assignments = list(zip(free_bits, cycle(vectors)))
    free_masks = (
        sum(
            1 << bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    )
    return sorted(
        {_to_signed_int64(fixed_mask | free_mask) for free_mask in free_masks}
    )


def build_hamming_edges(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Build ``(node, hub)`` edges with the same connectivity as all pairs within ``radius`` bits.

    ``fingerprints_df`` must contain distinct ``fingerprint`` values. Each bucket emits at most one
    edge per member rather than all pairs. ``bucket_size`` affects performance, not connectivity.
    """
    if not 0 <= radius <= 6:
        raise ValueError(f"the radius must be from 0 to 6 bits, not {radius}")
    entries_df, masks, bucket_dfs = (
        fingerprints_df.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        when_clauses = " ".join(
            f"WHEN {mask}L THEN array({', '.join(f'{m}L' for m in covering_masks(radius, mask))})"
            for mask in masks
        )
        entries_df = entries_df.selectExpr(
            "fingerprint", f"explode(CASE mask {when_clauses} END) AS mask"
        )
        entries_df = entries_df.selectExpr("*", "fingerprint & mask AS bucket")
        oversized_df = materialise(
            entries_df.groupBy("mask", "bucket")
            .agg(*aliased_columns(crowd="count(*)"))
            .filter(f"crowd > {max(bucket_size, 2**radius)}")
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            flagged_df = lookup_join(
                entries_df,
                oversized_df,
                ["mask", "bucket"],
                "left",
                spread_by="fingerprint",
            )
            bucket_dfs.append(flagged_df.filter("crowd IS NULL").drop("crowd"))
            # Deduplicate, since two oversized buckets may be split into the same sub-bucket.
            entries_df = (
                flagged_df.filter("crowd > 0").select("fingerprint", "mask").distinct()
            )
            entries_df = materialise(entries_df)
    members_df = (
        union_all(*bucket_dfs, entries_df)
        .groupBy("mask", "bucket")
        .agg(*aliased_columns(members="collect_set(fingerprint)"))
        .filter("size(members) > 1")
    )
    return members_df.select("members").mapInArrow(
        lambda batches: _build_bucket_edges(batches, radius), "node long, hub long"
    )


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def _compute_fingerprint(utf8: bytes, shingle_words: int) -> int:
    words = utf8.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.list_value_length(batch["members"]), _FINGERPRINT_BATCH_SIZE
        ):
            bucket_sizes = pc.list_value_length(chunk["members"]).to_numpy()
            fingerprints = chunk["members"].flatten().to_numpy()
            remaining_in_bucket = (
                np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
                - np.arange(len(fingerprints))
                - 1
            )
            active_idx = np.arange(len(fingerprints))
            src_idx = []
            dst_idx = []
            for offset in range(1, bucket_sizes.max()):
                active_idx = active_idx[remaining_in_bucket[active_idx] >= offset]
                differing_bits = (
                    fingerprints[active_idx] ^ fingerprints[active_idx + offset]
                ).view(np.uint64)
                src_idx.append(active_idx[np.bitwise_count(differing_bits) <= radius])
                dst_idx.append(src_idx[-1] + offset)
            roots = fingerprints[
                find_component_roots(
                    len(fingerprints), np.concatenate(src_idx), np.concatenate(dst_idx)
                )
            ]
            edges = np.stack([fingerprints, roots])[:, fingerprints != roots]
            yield pa.record_batch({"node": edges.max(axis=0), "hub": edges.min(axis=0)})


def _min_row_key(key_col: str) -> str:
    return f"min(struct({key_col}.doc_id IS NULL, {key_col} AS key)).key"


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words)
    return materialise(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return each distinct fingerprint's minimum row key (``first``) and component ``root``."""
    distinct_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(
            *aliased_columns(first=_min_row_key("key"))
        )
    )
    components_df = connected_components(
        build_hamming_edges(distinct_df.select("fingerprint"), radius)
    )
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.selectExpr(
        "fingerprint", "first", "coalesce(hub, fingerprint) AS root"
    )


def _select_group_leaders(clusters_df: DataFrame) -> DataFrame:
    return clusters_df.groupBy("root").agg(
        *aliased_columns(leader=_min_row_key("first"))
    )


def _with_leaders(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    fingerprints_df = _fingerprint_documents(docs, shingle_words)
    clusters_df = materialise(_cluster_fingerprints(fingerprints_df, radius))
    leaders_df = lookup_join(
        clusters_df, _select_group_leaders(clusters_df), "root", spread_by="fingerprint"
    )
    return lookup_join(
        fingerprints_df,
        leaders_df.select("fingerprint", "leader"),
        "fingerprint",
        spread_by="key",
    )
