import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quilltally.llm import decontamination, jobs
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BENCHMARK_ITEMS = [
    (10, generate_text(6, 40)),
    (9, generate_text(6, 20).upper().replace(" ", ", ")),
    (9, generate_text(6, 20)),
    (11, "word"),
    (12, "😀\u0301 日本語"),
    (13, " ".join(generate_text(5, 70_000).split()[-5:])),
    (None, generate_text(9, 14)),
    (14, None),
    (15, "?!"),
]


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    )


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_overlaps(rows, items):
    """Compute overlaps by brute force, checking every benchmark n-gram at every position."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, reference_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1)) if words else ():
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = reference_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_sample_overlaps_match_brute_force_reference(spark, test_data):
    rows = read_sample_rows(test_data, "documents", "doc_id", "text")
    expected = []
    for doc_id, num_words, positions, item_ids in reference_overlaps(
        rows, read_sample_rows(test_data, "benchmark")
    ):
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(positions),
                len(item_ids),
                digest,
                0 < 20 * len(positions) >= num_words,
            )
        )
    result_df = jobs.benchmark_contamination(spark, test_data / "sf0.01")
    assert collect_sorted_rows(result_df) == expected
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("shard_bytes", [2500, decontamination.SHARD_BYTES])
def test_edge_case_overlaps_match_reference_for_any_shard_size(
    cluster_like_spark, shard_bytes
):
    docs_df = make_documents_df(cluster_like_spark, make_edge_case_rows())
    benchmark_df = make_benchmark_df(cluster_like_spark, BENCHMARK_ITEMS)
    result_df = decontamination.with_benchmark_overlap(
        docs_df, benchmark_df, shard_bytes=shard_bytes
    )
    assert result_df.columns == docs_df.columns
    expected = sort_rows(reference_overlaps(make_edge_case_rows(), BENCHMARK_ITEMS))
    assert collect_sorted_rows(result_df.select("doc_id", "overlap.*")) == expected


word_strategy = st.sampled_from([b"a", b"b", b"cc"])


@given(
    st.sets(
        st.lists(word_strategy, min_size=1, max_size=8).map(tuple),
        min_size=1,
        max_size=5,
    ),
    st.lists(word_strategy, max_size=30),
)
def test_wu_manber_shifts_never_skip_a_match(patterns, filler_words):
    words = [*filler_words, *max(patterns), *filler_words[:3], *min(patterns)]
    matcher = decontamination.WuManber([b" ".join(pattern) for pattern in patterns])
    assert sorted(matcher.occurrences(words)) == sorted(
        (start, start + len(pattern), b" ".join(pattern))
        for pattern in patterns
        for start in range(len(words))
        if tuple(words[start : start + len(pattern)]) == pattern
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = generate_text(1, 13)
    rows = [
        (1, f"{generate_text(2, 247)} {passage}"),
        (2, f"{generate_text(2, 248)} {passage}"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, passage)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[1:]


def test_empty_tables(spark):
    drop = decontamination.drop_contaminated
    assert drop(
        make_documents_df(spark, make_edge_case_rows()), make_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())
    assert (
        drop(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )


def test_finds_all_templated_items_in_skewed_bucket():
    questions = [b"what is %d plus one in all" % n for n in range(60_000)]
    longer_pattern = questions[2] + b" what"
    matcher = decontamination.WuManber([longer_pattern, *questions[::2]])
    expected = [(7 * n, 7 * n + 7, questions[n]) for n in range(0, len(questions), 2)]
    matches = matcher.occurrences(b" ".join(questions).split())
    assert list(matches) == sorted([*expected, (14, 22, longer_pattern)])
