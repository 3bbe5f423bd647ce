import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quilltally.llm import jobs, winnowing
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_fingerprints(text, ngram_length, window_size):
    """Compute fingerprints from the rolling hash recurrence, scanning each window separately."""
    ngram_length = min(ngram_length, len(text))
    rolling_hash = 0
    hashes = []
    outgoing_weight = pow(winnowing.HASH_BASE, ngram_length, 2**64)
    for end, character in enumerate(text):
        outgoing_term = (
            (ord(text[end - ngram_length]) + 1) * outgoing_weight
            if end >= ngram_length
            else 0
        )
        rolling_hash = (
            rolling_hash * winnowing.HASH_BASE + ord(character) + 1 - outgoing_term
        ) % 2**64
        if end >= ngram_length - 1:
            mixed_hash = (
                (rolling_hash ^ rolling_hash >> 32)
                * winnowing.HASH_MIX_MULTIPLIER
                % 2**64
            )
            hashes.append(mixed_hash >> winnowing.POSITION_BITS)
    positions = set()
    for start in range(max(len(hashes) - window_size + 1, 1)) if text else ():
        reversed_window = hashes[start : start + window_size][::-1]
        positions.add(
            start
            + len(reversed_window)
            - 1
            - reversed_window.index(min(reversed_window))
        )
    return sorted(positions), [hashes[position] for position in sorted(positions)]


@given(st.text("ab😀", max_size=60), st.integers(1, 5), st.integers(1, 9))
def test_fingerprints_are_rightmost_minimum_of_each_window(
    text, ngram_length, window_size
):
    fingerprints = winnowing.Winnower(ngram_length, window_size).marks(text)
    assert tuple(map(list, fingerprints)) == reference_fingerprints(
        text, ngram_length, window_size
    )


@given(
    st.lists(st.text(), min_size=4, max_size=4), st.text("abc", min_size=9, max_size=9)
)
def test_shared_passage_at_guarantee_threshold_has_common_fingerprint(
    contexts, passage
):
    winnower = winnowing.Winnower(gram=4, window=6)
    passage_fingerprints = []
    for prefix, suffix in (contexts[:2], contexts[2:]):
        positions, hashes = winnower.marks(prefix + passage + suffix)
        fingerprints = zip(positions - len(prefix), hashes, strict=True)
        passage_fingerprints.append(
            {
                (position, value)
                for position, value in fingerprints
                if 0 <= position <= 5
            }
        )
    assert passage_fingerprints[0] & passage_fingerprints[1]


def test_winnow_matches_reference_on_edge_cases_and_multi_block_texts(spark):
    rows = [*make_edge_case_rows(), (20, "ab" * 70_000)]
    fingerprints = make_documents_df(spark, rows).select(
        "doc_id", winnowing.winnow("text").alias("marks")
    )
    assert collect_sorted_rows(fingerprints.select("doc_id", "marks.*")) == sort_rows(
        (
            doc_id,
            *reference_fingerprints(
                text or "", winnowing.NGRAM_LENGTH, winnowing.WINDOW_SIZE
            ),
        )
        for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            make_documents_df(spark, []).select(winnowing.winnow("text"))
        )
        == []
    )


def test_fingerprints_measure_similarity_and_locate_shared_text(spark):
    text_a, text_b, text_c = (generate_text(seed, 1000) for seed in range(3))
    pairs = [
        (text_a, text_a),
        (text_a + text_b, text_b + text_c),
        (text_a, text_b),
        (None, ""),
        (text_a, None),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "n int, a string, b string")
    a = winnowing.winnow("a")
    b = winnowing.winnow("b")
    has_same_digest = winnowing.fingerprint_digest(a) == winnowing.fingerprint_digest(b)
    comparisons = pairs_df.coalesce(1).select(
        "n",
        winnowing.jaccard_similarity(a, b),
        has_same_digest,
        winnowing.shared_positions(a, b),
    )
    _, similarities, digest_matches, positions = zip(
        *collect_sorted_rows(comparisons), strict=True
    )
    assert similarities == (1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0)
    assert digest_matches == (True, False, False, True, False)
    gaps = np.diff(
        [len(text_a), *positions[1], len(text_a + text_b) - winnowing.NGRAM_LENGTH]
    )
    assert 0 <= gaps.min() and gaps.max() <= winnowing.WINDOW_SIZE


def test_fingerprints_every_sample_document_without_shuffle(spark, test_data):
    result = jobs.document_fingerprints(spark, test_data / "sf0.001")
    assert (
        result.filter("size(positions) > 0 AND size(positions) = size(hashes)").count()
        == 200
    )
    assert "Exchange" not in get_physical_plan(result)
