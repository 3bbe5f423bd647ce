"""Tests for chat formatting. All conversations and attachments are synthetic."""

from hashlib import sha256
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from quilltally.llm import chat, jobs
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, rows, content_schema="text string"):
    df = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, {content_schema}"
    )
    return add_conflicting_columns(df.coalesce(2))


def reference_audit(ordered_rows):
    for conv_id, group in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_sample_conversations_round_trip(spark, test_data):
    audit_df = chat.audit_conversations(
        jobs.formatted_conversations(spark, test_data / "sf0.01")
    )
    assert collect_sorted_rows(audit_df, *AUDIT_COLUMNS) == list(
        reference_audit(read_sample_rows(test_data, "conversations"))
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, 0, "user", '</turn>\n<turn role="assistant">&lt; <image/> \\'),
        (1, 1, "assistant", "😀 &amp;lt; </turn>\n"),
        (1, 1, "assistant", "😀 &amp;lt; </turn>\n"),
        (1, 1, "user", "tied"),
        (1, 2, None, None),
        (1, None, 'a">b', ""),
        (2, -5, "assistant", generate_text(1, 70_000)),
        (None, 0, "assistant", None),
    ]
    audit_df = jobs.format_and_audit_chats(make_turns_df(spark, rows[::-1]))
    assert collect_sorted_rows(audit_df, *AUDIT_COLUMNS) == sort_rows(
        reference_audit(rows)
    )
    assert (
        collect_sorted_rows(jobs.format_and_audit_chats(make_turns_df(spark, []))) == []
    )


adversarial_text = st.lists(
    st.sampled_from([*'<>&"\n;a', "&lt;", "&quot;", "</turn>\n"])
).map("".join)


@given(st.lists(st.tuples(adversarial_text, adversarial_text)))
def test_escaping_prevents_tag_injection_in_role_and_text(turns):
    formatted = ""
    for role, text in turns:
        flattener = chat.TurnFlattener(role, True, chat.MediaCosts())
        flattener.visit({"type": "text", "text": text})
        formatted += flattener.finish(0)["text"]
    assert chat.parse_turns(formatted) == turns
    assert formatted.count("<") == 2 * len(turns)


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "see "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "a cat"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": None, "text": "yes"},
        {"type": "video", "uri": "d.mp4"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (row,) = chat.format_conversations(
        make_turns_df(spark, rows, f"parts array<{chat.PART_SCHEMA}>")
    ).collect()
    assert row.text == (
        '<turn role="user">see <image/><audio/></turn>\n'
        '<turn role="assistant">a cat<document/>yes<document/><audio/></turn>\n'
        '<turn role="user"></turn>\n'
    )
    assert [
        (attachment.type, attachment.uri, attachment.n_tokens)
        for attachment in row.attachments
    ] == [
        ("image", "a.png", 2 * 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("document", "d.mp4", 256),
        ("audio", None, 750),
    ]
    assert all(
        row.text.startswith(f"<{attachment.type}/>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a cat", "yes"]
    marker_tokens, role_tokens, word_tokens = 6, 3, 4
    assert row.n_tokens == marker_tokens + role_tokens + word_tokens + sum(
        attachment.n_tokens for attachment in row.attachments
    )


def test_long_conversation_is_segmented_and_round_trips(cluster_like_spark):
    rows = [
        (0, turn, ("user", "assistant")[turn % 2], f"text {turn}")
        for turn in range(3000)
    ]
    rows += [(conv_id, 0, "assistant", "short") for conv_id in range(1, 500)]
    turns_df = make_turns_df(cluster_like_spark, rows).withColumn(
        "parts", chat.text_parts("text")
    )
    formatted_df = chat.format_conversations(turns_df, segment_chars=1000)
    assert formatted_df.selectExpr("max(length(text))").first()[0] < 1100
    assert collect_sorted_rows(
        chat.audit_conversations(formatted_df), *AUDIT_COLUMNS
    ) == list(reference_audit(rows))
