"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quilltally.llm import jobs, pii
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows

SCANNER = pii.Scanner()


def is_valid_card_number(digits):
    luhn_digits = "".join(
        str(int(digit) << position % 2) for position, digit in enumerate(digits[::-1])
    )
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def reference_spans(text):
    """Find spans of the basic PII types by running each regex over the full text."""
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_spans_match_full_scan_reference(spark, test_data):
    expected = []
    for doc_id, text in read_sample_rows(test_data, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = jobs.personal_data_spans(spark, test_data / "sf0.01")
    assert collect_sorted_rows(result_df.drop("spans")) == expected
    assert "Exchange" not in get_physical_plan(result_df)


FRAGMENTS = [
    *"@@...++-  ()aZ019é😀İ٣:_\n",
    "255",
    "256",
    "0007",
    "b.c",
    "1.2",
    "4" + "1" * 15,
]
FRAGMENTS += [
    "4111 1111",
    "+1 555",
    "5550100",
    "iban ",
    "tel ",
    "token=",
    "://",
    "[at]",
    " Road",
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_anchor_expansion_matches_full_scan(text):
    spans = SCANNER.spans(text)
    assert [span for span in spans if span[0] in PII_PATTERNS] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("İ 😀 ann@mail.example.", "İ 😀 [EMAIL]."),
        ("write to ann [at] mail [dot] example now", "write to [SPELLED_EMAIL] now"),
        ("from 192.0.2.7 and 2001:db8::7.", "from [IP] and [IPV6]."),
        ("4111111111111111 5500005555555559", "[ADJOINING_CARD] [ADJOINING_CARD]"),
        ("4111 1111 1111 1111 12 31 x", "[ADJOINING_CARD] 12 31 x"),
        ("+1 (555) 555-0100 192.0.2.7", "[ADJOINING_PHONE] [IP]"),
        ("Tel.: (555) 555-0100, daily", "Tel.: [LOCAL_PHONE], daily"),
        ("see https://site.example/users/ann.", "see [PERSONAL_URL]."),
        ("ftp://ann:pw@site.example/a b", "[PERSONAL_URL] b"),
        ("at 12 Old Mill Road, Townsville", "at [STREET_ADDRESS], Townsville"),
        ("IBAN: GB82 WEST 1234 5698 7654 32 is mine", "IBAN: [IBAN] is mine"),
        (
            "Account no. 00123456, SSN 000-12-3456",
            "Account no. [ACCOUNT], SSN [ACCOUNT]",
        ),
        ('my_token = "0f3a9c1e77b2"', 'my_token = "[SECRET]"'),
        ("ann@192.0.2.7", "[EMAIL]"),
    ],
)
def test_each_pii_type_is_fully_masked(text, masked):
    assert SCANNER.masked(text) == masked


@pytest.mark.parametrize(
    "text",
    [
        "version 1.2.3.400, at 12:30:45, a[1::2], std::vector, 2019 2020 2021 2022 2023",
        "@ann, https://site.example/news?page=2, hotel 5550100123, 4111111111111112",
        "a 10 Mile road, IBAN GB82 WEST 1234 5698 7654 33, the secret: friendship. Account 7",
    ],
)
def test_near_misses_produce_no_false_positives(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["7", "7 ", "7.", "a@", "+1 ", ":a", "token=", "a://", "iban "]
)
def test_masks_pii_after_long_run_of_anchors(unit):
    assert SCANNER.masked(unit * 100_000 + "\nann@mail.example").endswith("\n[EMAIL]")


def test_redaction_preserves_all_rows_and_columns(spark):
    long_text = generate_text(1, 50_000)
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (20, f"{long_text} ann@mail.example")]
    )
    redacted_df = pii.redact(docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"))
    assert redacted_df.dtypes == [*docs_df.dtypes, ("n_chars", "bigint")]
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == sort_rows(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*make_edge_case_rows(), (20, f"{long_text} [EMAIL]")]
    )
    assert collect_sorted_rows(
        docs_df.filter("doc_id = 1").select(pii.detect_pii("text"))
    ) == [([],)]
    assert collect_sorted_rows(pii.redact(make_documents_df(spark, []))) == []


def test_long_run_of_anchors_without_a_scheme_is_scanned_once():
    # The URL is synthetic.
    masked = pii.Scanner().masked("://" * 200_000 + "https://example.org/~ann")
    assert masked == "://" * 200_000 + "[PERSONAL_URL]"
