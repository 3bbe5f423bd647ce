"""Document fingerprints guaranteed to detect any sufficiently long shared passage.

Implements Schleimer, Wilkerson and Aiken, *Winnowing: local algorithms for document
fingerprinting* (2003): hash every n-gram of ``gram`` code points and select the minimum of every
``window`` consecutive hashes, the rightmost on ties. Texts that share a passage of
``gram + window - 1`` code points share a selected hash within it, and matches shorter than ``gram``
are never detected.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    format_string,
    lit,
    size,
    try_divide,
    xxhash64,
)

from quilltally.llm.characters import code_points
from quilltally.llm.rows import make_arrow_udf, sanitize_text

NGRAM_LENGTH = 16
WINDOW_SIZE = 25
# Hashes are 48 bits. The other 16 bits of a uint64 store the position while computing minima.
POSITION_BITS = 16
# Odd multipliers for the rolling hash and its mixing step
HASH_BASE = 0x9E3779B97F4A7C15
HASH_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9

_BLOCK_SIZE = 1 << POSITION_BITS


def winnow(
    text: Column | str, gram: int = NGRAM_LENGTH, window: int = WINDOW_SIZE
) -> Column:
    """Fingerprint the full text as a struct of the selected n-grams' ``positions`` and ``hashes``.

    Positions are ascending, zero-based code point offsets. Text is not normalised, so normalise
    case or whitespace first if needed. A text shorter than a window yields one hash, one shorter
    than an n-gram is hashed whole, and a null or empty text yields none. The result depends only on
    the text, not on other rows or columns, so duplicate rows get the same fingerprint.
    """
    if min(gram, window) < 1 or gram + window > _BLOCK_SIZE // 2:
        raise ValueError(
            f"gram and window must be positive, and at most {_BLOCK_SIZE // 2} together"
        )
    fingerprint_udf = make_arrow_udf(
        Winnower(gram, window).marks,
        "struct<positions: array<int>, hashes: array<long>>",
    )
    return fingerprint_udf(sanitize_text(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the start positions of the n-grams in ``left`` whose hashes are also in ``right``."""

    def match_positions(
        left_positions: list[int], left_hashes: list[int], right_hashes: list[int]
    ) -> np.ndarray:
        return np.array(left_positions, np.int32)[np.isin(left_hashes, right_hashes)]

    match_udf = make_arrow_udf(match_positions, "array<int>")
    return match_udf(left["positions"], left["hashes"], right["hashes"])


def fingerprint_digest(fingerprint: Column) -> Column:
    """Return a 32-character hex digest of a fingerprint, for storage or equality checks."""
    hashes = fingerprint["hashes"]
    positions = fingerprint["positions"]
    return format_string("%016x%016x", xxhash64(hashes), xxhash64(positions, hashes))


class Winnower:
    """Selects fingerprint hashes block by block to limit memory use on long texts."""

    def __init__(self, gram: int, window: int) -> None:
        self._gram, self._window = gram, window
        self._powers = np.cumprod(np.full(_BLOCK_SIZE, HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(_BLOCK_SIZE, pow(HASH_BASE, -1, 2**64), np.uint64)
        )

    def marks(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        gram = min(self._gram, len(text))
        window = min(self._window, len(text) - gram + 1)
        overlap = gram + window - 2
        positions = [np.empty(0, np.int32)]
        hashes = [np.empty(0, np.int64)]
        last_position = -1
        for start in (
            range(0, len(text) - overlap, _BLOCK_SIZE - overlap) if text else ()
        ):
            keys = _window_minima(
                self.gram_hashes(text[start : start + _BLOCK_SIZE], gram), window
            )
            block_positions = (
                start + _BLOCK_SIZE - 1 - (keys % _BLOCK_SIZE).astype(np.int32)
            )
            # A block's first selected position may duplicate the previous block's last.
            num_skipped = int(block_positions[0] == last_position)
            positions.append(block_positions[num_skipped:])
            hashes.append((keys[num_skipped:] >> POSITION_BITS).view(np.int64))
            last_position = block_positions[-1]
        return np.concatenate(positions), np.concatenate(hashes)

    def gram_hashes(self, block: str, gram: int) -> np.ndarray:
        """Return the Karp-Rabin hash of every n-gram, mixed so that the ordering is pseudorandom.

        The rolling hash uses prefix sums: each hash is the rescaled difference of two entries.
        """
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            (code_points(block) + 1) * self._inverses[: len(block)], out=prefix_sums[1:]
        )
        rolling_hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * self._powers[
            gram - 1 : len(block)
        ]
        return (rolling_hashes ^ rolling_hashes >> 32) * np.uint64(
            HASH_MIX_MULTIPLIER
        ) >> POSITION_BITS


def _window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct sliding-window minima in order, with reversed positions in the low bits.

    Reversing the positions breaks ties in favour of the rightmost hash.
    """
    reversed_positions = _BLOCK_SIZE - 1 - np.arange(len(hashes), dtype=np.uint64)
    keys = hashes << POSITION_BITS | reversed_positions
    span = 1
    while span < window:
        step = min(span, window - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
