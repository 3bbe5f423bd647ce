"""Benchmark decontamination: detect evaluation data that has leaked into training documents.

Uses a word-level version of the algorithm from Wu and Manber, *A fast algorithm for multi-pattern
searching* (1994). The patterns are all sliding word windows (n-grams) of the benchmark items.
The lookup tables are broadcast to avoid shuffling the documents.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode, size

from quilltally.functions.expressions import aliased_columns, total
from quilltally.llm.rows import (
    make_arrow_udf,
    row_key,
    share,
    unique_column_name,
    sanitize_text,
)
from quilltally.operators.frames import union_all
from quilltally.sources.scratch import materialise

WINDOW_WORDS = 13
# A document is contaminated if at least 1/N of its words are covered by benchmark windows.
CONTAMINATION_DENOMINATOR = 20
# Approximate bytes of windows per matcher. Larger benchmarks are split into shards.
SHARD_BYTES = 32 << 20

_BYTES_PER_ENTRY = 64
_WINDOWS_PER_RUN = 256
# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to a space
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class WuManber:
    """Multi-pattern matcher for word sequences. The shortest pattern limits the maximum shift."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        """Each pattern is one or more words joined by single spaces."""
        self._span = min(pattern.count(b" ") for pattern in patterns) + 1
        self._block = min(3, (self._span + 2) // 3)
        max_shift = min(self._span - self._block + 1, 255)
        self._mask = (1 << (32 * len(patterns)).bit_length()) - 1
        self._shifts = bytearray([max_shift]) * (self._mask + 1)
        self._buckets: dict[tuple[int, bytes], list[tuple[int, bytes]]] = {}
        for pattern in patterns:
            words = pattern.split()
            for end in range(self._block, self._span + 1):
                block_hash = (
                    crc32(b" ".join(words[end - self._block : end])) & self._mask
                )
                self._shifts[block_hash] = min(
                    self._shifts[block_hash], self._span - end
                )
            # Include the first word in the key to keep buckets small for common suffixes.
            self._buckets.setdefault((block_hash, words[0]), []).append(
                (len(words), pattern)
            )
        for bucket in self._buckets.values():
            bucket.sort()

    def occurrences(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, end, pattern)`` for every match, with half-open word offsets."""
        shifts = self._shifts
        mask = self._mask
        block_size = self._block
        end = self._span
        while end <= len(words):
            block_hash = crc32(b" ".join(words[end - block_size : end])) & mask
            if not (shift := shifts[block_hash]):
                start = end - self._span
                if bucket := self._buckets.get((block_hash, words[start])):
                    yield from self._confirmed(bucket, words, start)
            end += shift or 1

    @staticmethod
    def _confirmed(
        bucket: Sequence[tuple[int, bytes]], words: Sequence[bytes], start: int
    ) -> Iterator[tuple[int, int, bytes]]:
        """Verify candidates by binary search, since items from one template all share a bucket."""
        index = 0
        while index < len(bucket):
            length = bucket[index][0]
            candidate = b" ".join(words[start : start + length])
            if bucket[bisect(bucket, (length, candidate)) - 1] == (length, candidate):
                yield start, start + length, candidate
            index = bisect(bucket, (length + 1, b""))


class _ShardMatcher:
    """Matches a shard's windows, grouped by length so short patterns don't slow down long ones."""

    def __init__(self, item_ids_by_window: Mapping[bytes, Sequence[str]]) -> None:
        windows_by_length = defaultdict(list)
        for window in item_ids_by_window:
            windows_by_length[(window.count(b" ") + 1).bit_length()].append(window)
        self._tables = [WuManber(windows) for windows in windows_by_length.values()]
        self._items_of = item_ids_by_window

    def overlap(self, text_bytes: bytes) -> tuple[int, list[int], list[str]]:
        words = _words(text_bytes)
        hit_positions = set()
        matched_windows = set()
        for matcher in self._tables:
            for start, end, window in matcher.occurrences(words):
                hit_positions.update(range(start, end))
                matched_windows.add(window)
        item_ids = {
            item_id for window in matched_windows for item_id in self._items_of[window]
        }
        return len(words), sorted(hit_positions), sorted(item_ids)


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "overlap",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace the struct ``output_col`` with each document's overlap with ``benchmark``.

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter but non-empty.
    The struct contains ``n_words`` (the document's word count), ``hit_words`` (word positions
    covered by a matched window) and ``item_ids`` (the matched items as sorted, distinct strings).

    Texts are not truncated, and null or empty texts have no words. Items with a null id still match
    but are omitted from ``item_ids``, duplicate items count once, and an empty benchmark matches
    nothing. All rows and columns of ``docs`` are preserved, including duplicates; it may be empty.

    If the windows fit in ``shard_bytes``, documents are scanned once with no shuffle. Otherwise they
    are scanned once per shard and the matches are joined back, producing the same result.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    windows_df = materialise(_build_benchmark_windows(benchmark, window_words))
    entry_size_expr = (
        f"length(window) + coalesce(octet_length(item_id), 0) + {_BYTES_PER_ENTRY}"
    )
    num_shards = max(
        1,
        math.ceil(
            windows_df.selectExpr(total(entry_size_expr)).first()[0] / shard_bytes
        ),
    )

    def compute_overlap(shard_id: int) -> Column:
        return _compute_shard_overlap(
            windows_df.filter(f"pmod(run, {num_shards}) = {shard_id}")
        )

    if num_shards == 1:
        return docs.withColumn(output_col, compute_overlap(0))

    join_key = unique_column_name(docs, "key")
    merged_col = unique_column_name(docs, "found")
    partial_dfs = (
        materialise(
            docs.select(
                row_key().alias(join_key), compute_overlap(shard_id).alias("part")
            )
        )
        for shard_id in range(num_shards)
    )
    merge_expr = """named_struct('n_words', max(part.n_words),
        'hit_words', sort_array(array_distinct(flatten(collect_set(part.hit_words)))),
        'item_ids', sort_array(array_distinct(flatten(collect_set(part.item_ids)))))"""
    overlaps_df = (
        union_all(*partial_dfs)
        .groupBy(join_key)
        .agg(expr(merge_expr).alias(merged_col))
    )
    joined_df = docs.withColumn(join_key, row_key()).join(overlaps_df, join_key)
    return joined_df.withColumn(output_col, col(merged_col)).drop(join_key, merged_col)


def is_contaminated(
    overlap: Column, one_word_in: int = CONTAMINATION_DENOMINATOR
) -> Column:
    hit_count = size(overlap["hit_words"]).cast("long")
    return (hit_count > 0) & (hit_count * one_word_in >= overlap["n_words"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_word_in: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged, including null and empty texts."""
    overlap_col = unique_column_name(docs, "overlap")
    overlaps_df = with_benchmark_overlap(docs, benchmark, overlap_col, window_words)
    return overlaps_df.filter(~is_contaminated(col(overlap_col), one_word_in)).drop(
        overlap_col
    )


def _words(text_bytes: bytes) -> list[bytes]:
    return text_bytes.translate(_BYTE_NORMALIZATION_TABLE).split()


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Explode items into windows. Adjacent windows share most blocks, so they share a ``run`` key."""

    def extract_windows(text_bytes: bytes) -> list[bytes]:
        words = _words(text_bytes)
        starts = range(max(len(words) - window_words, 0) + 1) if words else ()
        return [b" ".join(words[start : start + window_words]) for start in starts]

    windows = make_arrow_udf(extract_windows, "array<binary>")(
        sanitize_text().cast("binary")
    )
    item_cols = aliased_columns(
        item_id="string(item_id)", item="xxhash64(item_id, text)"
    )
    return (
        benchmark.select(*item_cols, posexplode(windows))
        .select(
            "item_id",
            *aliased_columns(
                window="col", run=f"xxhash64(item, pos DIV {_WINDOWS_PER_RUN})"
            ),
        )
        .distinct()
    )


def _compute_shard_overlap(shard_df: DataFrame) -> Column:
    windows: pa.Table = shard_df.select("window", "item_id").toArrow()
    item_ids_by_window: dict[bytes, list[str]] = {}
    for window, item_id in zip(
        *(column.to_pylist() for column in windows.columns), strict=True
    ):
        item_ids = item_ids_by_window.setdefault(window, [])
        if item_id is not None:
            item_ids.append(item_id)
    broadcast_matcher = share(shard_df.sparkSession, _ShardMatcher(item_ids_by_window))
    overlap_udf = make_arrow_udf(
        lambda text_bytes: broadcast_matcher.value.overlap(text_bytes),
        "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>",
    )
    return overlap_udf(sanitize_text().cast("binary"))
