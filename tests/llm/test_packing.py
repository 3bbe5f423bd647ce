import os
import random
import struct
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quilltally.llm import jobs, packing, tokens
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import collect_sorted_rows


def load_tokenizer(name=tokens.DEFAULT_VOCABULARY):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_chunks(rows, capacity):
    encodings = load_tokenizer().encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = [*encoding.ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_and_count_sequences(packed, capacity):
    """Validate the packing and return the number of sequences.

    Sequences must be contiguous and within capacity, and each certificate must report the correct
    sequence count and lower bound.
    """
    token_counts = defaultdict(int)
    lengths = defaultdict(list)
    sequence_ids = defaultdict(set)
    for sequence_id, offset, *certificate, length in collect_sorted_rows(
        packed, *packing.PLACEMENT_COLUMNS, "length"
    ):
        assert offset == token_counts[sequence_id] <= capacity - length
        token_counts[sequence_id] += length
        lengths[*certificate].append(length)
        sequence_ids[*certificate].add(sequence_id)
    for certificate, chunk_lengths in lengths.items():
        bound = packing.bin_count_lower_bound(np.array(chunk_lengths), capacity)
        assert certificate[1:] == (len(sequence_ids[certificate]), bound)
    return len(token_counts)


def find_min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted((*loads[:index], load + first, *loads[index + 1 :])))
        for index, load in enumerate((*loads, 0))
    }
    return min(
        find_min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_sample_documents_are_encoded_exactly_and_packed_near_optimally(
    spark, test_data
):
    chunks = list(
        reference_chunks(
            read_sample_rows(test_data, "documents", "doc_id", "text"), 2048
        )
    )
    plan = jobs.packing_plan(spark, test_data / "sf0.01").toArrow()
    actual = collect_sorted_rows(
        plan, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == [(*chunk[:-1], crc32(chunk[-1])) for chunk in chunks]
    assert (
        validate_and_count_sequences(plan, 2048)
        <= sum(chunk[3] for chunk in chunks) / 2048 + 2
    )


def test_edge_case_rows_round_trip_through_packing(cluster_like_spark):
    chunks_df = packing.tokenize_into_pieces(
        make_documents_df(cluster_like_spark, make_edge_case_rows()), capacity=100
    )
    packed_df = packing.pack_pieces(
        chunks_df.selectExpr("*", "1 AS _slot_0", "'old' AS offset"), 100, 500
    )
    expected = sort_rows(reference_chunks(make_edge_case_rows(), 100))
    assert (
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    validate_and_count_sequences(packed_df, 100)
    unpacked = [
        (doc_id, token_ids[4 * start : 4 * stop])
        for _, token_ids, doc_ids, offsets in collect_sorted_rows(
            packing.assemble_sequences(packed_df)
        )
        for doc_id, start, stop in zip(
            doc_ids, offsets, [*offsets[1:], 100], strict=True
        )
    ]
    assert sort_rows(unpacked) == sort_rows((chunk[0], chunk[-1]) for chunk in expected)


def test_exchanges_reduce_sequence_count_and_preserve_chunks(cluster_like_spark):
    rng = random.Random(3)
    rows = [(number, rng.randint(15, 60)) for number in range(1500)]
    chunks_df = cluster_like_spark.createDataFrame(
        rows, "number long, length int"
    ).coalesce(1)
    baseline, exchanged = (
        packing.pack_pieces(chunks_df, 100, 100, limit).toArrow() for limit in (0, 3)
    )
    assert collect_sorted_rows(exchanged, "number", "length") == rows
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.integers(20, 25))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins = packing.best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = packing.bin_count_lower_bound(np.array(lengths), capacity)
    assert bound <= find_min_bin_count(lengths, capacity) <= bins.max() + 1


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70] * 6 + [35] * 6, 9)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert packing.bin_count_lower_bound(np.array(lengths), 100) == bound


def test_best_fit_assigns_chunk_to_fullest_feasible_bin():
    assert packing.best_fit_decreasing(np.array([1, 7, 4, 5]), 10).tolist() == [
        1,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("name", [tokens.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    tokenizer = load_tokenizer(name)
    encoder = tokens.Encoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [*"  \n\x1c\x85\u00a0e\u0301Σ1!", "'s", "<|endoftext|>"]
    )

    @settings(deadline=None, max_examples=200)
    @given(st.lists(st.lists(fragments | st.text()).map("".join), min_size=2))
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
        ]
        assert encoder.encode(pa.array(texts).slice(1)).to_pylist() == expected

    assert_matches_tokenizer()


def test_empty_input_produces_no_chunks(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(make_documents_df(spark, []))
        ).count()
        == 0
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.createDataFrame([(0,), (None,), (11,), (10,)], "length int"), 10
        )
