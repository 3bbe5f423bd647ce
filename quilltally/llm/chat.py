"""Format multimodal conversations (text, images, audio and documents) for training.

Each turn is rendered as ``<turn role="user">What is on <image/>?</turn>`` followed by a newline.
Texts and roles are XML-escaped, so every ``<`` in the output comes from the template and any text
round-trips losslessly. The n-th placeholder in a conversation refers to its n-th attachment.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Any
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from quilltally.functions.expressions import aliased_columns
from quilltally.llm.rows import split_batch_by_size, sanitize_text
from quilltally.llm.tokens import BYTES_PER_CALL, broadcast_encoder
from quilltally.operators.ordered import with_window_measures, sum_before
from quilltally.sources.scratch import materialise

# Each part only requires the fields relevant to its type.
PART_SCHEMA = """struct<type: string, text: string, uri: string,
    width: int, height: int, seconds: double, pages: int>"""
# Segment size in code points. The first turn past each multiple of this size starts a new row.
SEGMENT_CHARS = 1 << 20

_TURN_PATTERN = re.compile(r'<turn role="([^"]*)">(.*?)</turn>\n', re.DOTALL)
_MARKERS_PER_TURN = 2
_RENDERED_SCHEMA = """text string, n_tokens long, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<type: string, uri: string, start: long, n_tokens: long>>"""
_AUDIT_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_tokens long, n_attachments long"""

Part = Mapping[str, Any]


@dataclass(frozen=True)
class MediaCosts:
    """Token costs of the model's media encoders, and default attachment sizes."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1


class TurnFlattener:
    """Visitor that renders a turn's parts in order, tracking loss spans and attachment offsets."""

    def __init__(self, role: str, include_in_loss: bool, costs: MediaCosts) -> None:
        self._trained = include_in_loss
        self._costs = costs
        role = escape(role, {'"': "&quot;"})
        self._written, self._length = [], 0
        self._plain = [role, " "]
        self._loss_spans = []
        self._attachments = []
        self._write(f'<turn role="{role}">')

    def visit(self, part: Part) -> None:
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        fallback = self.visit_document if part.get("uri") else self.visit_text
        visitors.get(part.get("type"), fallback)(part)

    def visit_text(self, part: Part) -> None:
        text = escape(part.get("text") or "")
        if self._trained and text:
            self._loss_spans.append(
                {"start": self._length, "end": self._length + len(text)}
            )
        self._plain.append(text)
        self._write(text)

    def visit_image(self, part: Part) -> None:
        dimensions = (
            _get_size_or_default(part, field, self._costs.default_pixels)
            for field in ("width", "height")
        )
        n_patches = math.prod(
            math.ceil(pixels / self._costs.patch_pixels) for pixels in dimensions
        )
        self._attach("image", part, n_patches)

    def visit_audio(self, part: Part) -> None:
        seconds = _get_size_or_default(part, "seconds", self._costs.default_seconds)
        self._attach("audio", part, math.ceil(seconds * self._costs.tokens_per_second))

    def visit_document(self, part: Part) -> None:
        n_pages = _get_size_or_default(part, "pages", self._costs.default_pages)
        self._attach("document", part, math.ceil(n_pages * self._costs.tokens_per_page))

    def plain_text(self) -> str:
        """Return the tokenizer input, which excludes turn markers and attachment placeholders."""
        return "".join(self._plain)

    def finish(self, n_text_tokens: int) -> dict[str, Any]:
        n_attachment_tokens = sum(
            attachment["n_tokens"] for attachment in self._attachments
        )
        return {
            "text": "".join([*self._written, "</turn>\n"]),
            "n_tokens": n_text_tokens + _MARKERS_PER_TURN + n_attachment_tokens,
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
        }

    def _attach(self, media_type: str, part: Part, n_tokens: int) -> None:
        attachment = {"type": media_type, "uri": part.get("uri"), "start": self._length}
        self._attachments.append({**attachment, "n_tokens": n_tokens})
        self._plain.append(" ")
        self._write(f"<{media_type}/>")

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only turn, treating null as an empty string."""
    return array(struct(lit("text").alias("type"), sanitize_text(text).alias("text")))


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    costs: MediaCosts = MediaCosts(),
    vocabulary: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply the chat template to rows with ``conv_id``, ``turn``, ``role`` and a ``parts`` array.

    Returns ``conv_id``, ``start``, ``text``, ``n_turns``, ``n_tokens`` (including attachment tokens
    and one token per marker), ``loss_spans`` (the text parts of ``trained_roles``) and
    ``attachments`` (type, URI, placeholder offset and token count). Span and placeholder offsets
    are in code points, relative to the row's text. Each conversation is one row with ``start`` 0
    unless it exceeds ``segment_chars``. Longer ones are split into rows at turn boundaries, so
    they are never collected in a single task.

    Turns are sorted by ascending number, nulls last, with ties broken by role and then content
    hash. Duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form one
    conversation. Null roles, parts and texts are treated as empty. A part of unknown type is
    treated as a document if it has a ``uri`` and as text otherwise. Missing or non-positive sizes
    fall back to their defaults. Empty input produces empty output, and extra columns are ignored.
    """
    rendered_df = _render_turns(turns_df, frozenset(trained_roles), costs, vocabulary)
    rendered_df = materialise(
        rendered_df.select("*", *aliased_columns(row="monotonically_increasing_id()"))
    )
    sort_keys = ["turn IS NULL", "turn", "role", "xxhash64(text, attachments)", "row"]
    with_offsets_df = with_window_measures(
        rendered_df, ["conv_id"], sort_keys, at=sum_before("length(text)")
    )
    segments_df = with_offsets_df.groupBy(
        "conv_id", expr(f"at DIV {segment_chars}")
    ).agg(
        *aliased_columns(
            first="min(at)",
            n_turns="count(*)",
            n_tokens="sum(n_tokens)",
            turns="sort_array(collect_list(struct(at, text, loss_spans, attachments)))",
        )
    )
    return segments_df.selectExpr(
        "conv_id",
        "first AS start",
        "array_join(turns.text, '') AS text",
        "n_turns",
        "n_tokens",
        """flatten(transform(turns, t -> transform(t.loss_spans, s -> named_struct(
            'start', s.start + t.at - first, 'end', s.end + t.at - first)))) AS loss_spans""",
        """flatten(transform(turns, t -> transform(t.attachments, a -> named_struct(
            'type', a.type, 'uri', a.uri, 'start', a.start + t.at - first, 'n_tokens', a.n_tokens
        )))) AS attachments""",
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into an unescaped ``(role, content)`` pair for each turn."""
    turns = _TURN_PATTERN.findall(text)
    return [
        (unescape(role, {"&quot;": '"'}), unescape(content)) for role, content in turns
    ]


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums to verify that no data was lost.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each turn's role and
    content, both newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text
    in the loss spans), ``formatted_chars``, ``n_tokens`` and ``n_attachments``. SHA-256 must be
    computed sequentially, so a single task streams through each conversation one row at a time.
    """
    schema = DataType.fromDDL(
        f"conv_id {dict(formatted_df.dtypes)['conv_id']}, {_AUDIT_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        conversations = groupby(rows, itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id, **_digest_segments(segments)}
            for conv_id, segments in conversations
        )
        for chunk in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "start"
    )
    return sorted_df.mapInArrow(audit_partition, schema)


def _get_size_or_default(part: Part, field: str, default: float) -> float:
    size = part.get(field)
    return size if size is not None and 0 < size < 2**31 else default


def _render_turns(
    turns_df: DataFrame,
    trained_roles: frozenset[str],
    costs: MediaCosts,
    vocabulary: str | None,
) -> DataFrame:
    encoder = broadcast_encoder(turns_df.sparkSession, vocabulary)
    input_df = turns_df.select(
        "conv_id", "turn", sanitize_text("role").alias("role"), "parts"
    )
    key_columns_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in input_df.dtypes[:-1]
    )
    schema = DataType.fromDDL(f"{key_columns_ddl}, {_RENDERED_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def flatten_turn(turn: Mapping[str, Any]) -> TurnFlattener:
        flattener = TurnFlattener(turn["role"], turn["role"] in trained_roles, costs)
        for part in filter(None, turn["parts"] or ()):
            flattener.visit(part)
        return flattener

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            avg_row_bytes = pa.repeat(batch.nbytes // max(len(batch), 1), len(batch))
            for rows in (
                chunk.to_pylist()
                for chunk in split_batch_by_size(batch, avg_row_bytes, BYTES_PER_CALL)
            ):
                flattened_turns = [flatten_turn(row) for row in rows]
                token_ids = encoder.value.encode(
                    pa.array([turn.plain_text() for turn in flattened_turns])
                )
                for row, turn, tokens in zip(
                    rows, flattened_turns, token_ids, strict=True
                ):
                    row.update(turn.finish(len(tokens)))
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return input_df.mapInArrow(render_partition, schema)


def _digest_segments(segments: Iterable[Mapping[str, Any]]) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter(n_turns=0, loss_chars=0)
    for segment in segments:
        text = segment["text"]
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
        totals["n_tokens"] += segment["n_tokens"]
        totals["n_attachments"] += len(segment["attachments"])
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
