import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import format_string
from xxhash import xxh64_intdigest

from quilltally.llm import jobs, simhash
from quilltally.operators.components import connected_components
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, 1)) if words else ()
    shingles = [" ".join(words[start : start + 3]).encode() for start in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, radius=2):
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_result(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = reference_groups(value for _, value in fingerprints)

    def get_min_doc_id(value):
        doc_ids = (
            doc_id
            for doc_id, other in fingerprints
            if other in groups[value] and doc_id is not None
        )
        return min(doc_ids, default=None)

    return sort_rows(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )


def test_sample_groups_match_all_pairs_reference(spark, test_data):
    expected = reference_result(
        read_sample_rows(test_data, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(jobs.simhash_groups(spark, test_data / "sf0.01"))
        == expected
    )


def test_edge_case_and_near_duplicate_groups_match_all_pairs_reference(
    cluster_like_spark,
):
    rows = [
        *make_edge_case_rows(),
        *((100 + n, generate_text(1, 1000 + 3 * n)) for n in range(60)),
    ]
    groups_df = simhash.group_near_duplicates(
        make_documents_df(cluster_like_spark, rows)
    )
    hex_df = groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
    expected = reference_result(rows)
    assert collect_sorted_rows(hex_df) == expected
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = simhash.covering_masks(radius)
    for fixed_bits, mask_family in [
        (0, masks),
        (masks[0], simhash.covering_masks(radius, masks[0])),
    ]:
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert all(mask & fixed_bits == fixed_bits for mask in mask_family)
        for flipped_bits in combinations(free_bits, radius):
            assert any(not mask & sum(flipped_bits) for mask in mask_family)


@pytest.mark.parametrize("bucket_size", [40, simhash.BUCKET_SIZE])
def test_splitting_oversized_buckets_preserves_connected_components(
    cluster_like_spark, bucket_size
):
    rng = random.Random(1)
    bits = [-(2**63), *(1 << bit for bit in range(0, 63, 3))]
    fingerprints = {
        12345 ^ sum(rng.sample(bits, rng.randint(3, 7))) for _ in range(900)
    }
    fingerprints_df = cluster_like_spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    components_df = connected_components(
        simhash.build_hamming_edges(fingerprints_df, bucket_size=bucket_size)
    )
    groups = reference_groups(fingerprints)
    expected = sorted(
        (value, min(group)) for value, group in groups.items() if value > min(group)
    )
    assert collect_sorted_rows(components_df) == expected
    assert 100 < len(expected) < 800


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    cluster_like_spark,
):
    rows = [
        *make_edge_case_rows(),
        (10, generate_text(5, 70_000).upper() + " end"),
        (0, generate_text(7, 40)),
    ]
    docs_df = make_documents_df(cluster_like_spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)]", get_physical_plan(deduplicated_df)
    )
    assert (
        sum(
            int(num_columns) >= len(docs_df.columns)
            for num_columns in shuffle_column_counts
        )
        == 1
    )
    expected_rows = [rows[index] for index in (0, 3, 4, 5, 8, 9, 11, 12, 14)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "key") == sort_rows(
        (*row, "extra") for row in expected_rows
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.group_near_duplicates(make_documents_df(spark, [])).count() == 0
