"""PII detection and redaction using anchor-based matching.

A single Aho-Corasick pass over the text finds the anchors: at-signs, URL schemes, numeric prefixes
and context keywords. Each anchor triggers a parser that inspects only the surrounding text to find
the value's boundaries and validate it. The cost is nearly independent of the number of keywords,
and no shuffle is required.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from itertools import product

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, make_valid_utf8

from quilltally.llm.rows import make_arrow_udf, sanitize_text

# PII types that are detected by format alone
BASIC_PII_TYPES = ("email", "ip", "card", "phone")
# PII types that need context, or a second pass over a digit sequence that is invalid as a whole
EXTENDED_PII_TYPES = (
    "spelled_email",
    "ipv6",
    "adjoining_card",
    "adjoining_phone",
    "local_phone",
    "personal_url",
    "street_address",
    "iban",
    "account",
    "secret",
)
PII_TYPES = BASIC_PII_TYPES + EXTENDED_PII_TYPES

# Anchors, in lower case
SCHEME_SEPARATORS = ("://",)
OBFUSCATED_AT_SIGNS = ("[at]", "(at)", "{at}")
PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
STREET_KEYWORDS = (" street", " avenue", " road", " lane", " boulevard", " drive")
ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "passport",
    "ssn",
    "social security",
    "customer",
    "routing",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
)

_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_SCHEME_CHARS = frozenset(string.ascii_letters + string.digits + "+")

# Patterns for the text following an anchor. These are only ever matched at a fixed position.
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++", re.I
)
_IPV4_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_SUFFIX_PATTERN = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_URL_SUFFIX_PATTERN = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)]")
_KEYWORD_SEPARATOR = r"(?: (?:number|no|nr|id))?\b[ .:#=]{1,4}"
_LOCAL_PHONE_PATTERN = re.compile(
    _KEYWORD_SEPARATOR + r"(\(?[0-9][ ()./0-9-]{5,20}[0-9])(?![0-9])", re.I
)
_ACCOUNT_PATTERN = re.compile(
    _KEYWORD_SEPARATOR + r"([A-Z]{0,3}[0-9][0-9-]{4,24}[0-9])\b", re.I
)
_IBAN_PATTERN = re.compile(
    _KEYWORD_SEPARATOR + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})", re.I
)
_SECRET_PATTERN = re.compile(r"[\"']? ?[:=] ?[\"']?([A-Za-z0-9_+/=.~!@#$%^&*-]{8,})")

# Patterns searched for within a value, or in a short window before a keyword
_EMBEDDED_CARD_PATTERN = re.compile(
    r"\b(?:[0-9]{14,19}|[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
)
_PERSONAL_URL_PATTERN = re.compile(
    r"^[^/?#@]+@|/(?:~|@|(?:users?|profile|people)/)\w"
    r"|[?&](?:e?mail|user(?:name|_?id)?|token|password|session(?:_?id)?|api_?key)=[^&#]",
    re.I,
)
_STREET_PREFIX_PATTERN = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]*){1,3}\Z")

Span = tuple[str, int, int]
# A parser takes the text, its anchor's start and end offsets, and the offset it has consumed up to
# (`read`). It returns the new consumed offset, which may advance past an invalid value too, and
# the spans it found.
ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]


def detect_pii(text: Column | str) -> Column:
    """Return the PII spans in the full text as an array of ``(kind, start, end)``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start offset, then in
    ``PII_TYPES`` order. Spans of the same type never overlap; spans of different types may. Null or
    empty text yields no spans. Each of the ``BASIC_PII_TYPES`` uses leftmost-longest matching:

    - ``email``: a local part, ``@`` and a domain of two or more labels.
    - ``ip``: four dot-separated numbers, each at most 255.
    - ``card``: 14 to 19 digits that pass the Luhn check, allowing single spaces or hyphens between.
    - ``phone``: ``+`` and 10 to 15 digits, allowing spaces, parentheses, dots or hyphens between.
    """
    scanner = Scanner()
    spans_udf = make_arrow_udf(
        scanner.spans, "array<struct<kind: string, start: int, end: int>>"
    )
    return spans_udf(sanitize_text(text))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the :func:`detect_pii` spans in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's type. All rows are
    preserved, including duplicates, and empty input yields empty output. Null text stays null.
    ``n_chars``, if present, is updated to the redacted length. Other columns are unchanged.
    """
    redact_udf = make_arrow_udf(Scanner().masked, "string")
    redacted_df = docs.withColumn("text", redact_udf(make_valid_utf8("text")))
    if "n_chars" not in docs.columns:
        return redacted_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(length, "n_chars"))


class Scanner:
    """PII scanner that finds anchors with Aho-Corasick and dispatches each to its parser."""

    def __init__(self) -> None:
        digits = string.digits
        anchors_by_parser: dict[Parser, Iterable[str]] = {
            _parse_email: "@",
            _parse_obfuscated_email: OBFUSCATED_AT_SIGNS,
            _parse_ipv4: map(".".join, product(digits, digits)),
            _parse_ipv6: map("".join, product(":", "0123456789abcdef:")),
            _parse_card: digits,
            _parse_phone: map("".join, product("+", digits)),
            _parse_local_phone: PHONE_KEYWORDS,
            _parse_personal_url: SCHEME_SEPARATORS,
            _parse_street_address: STREET_KEYWORDS,
            _parse_iban: ("iban",),
            _parse_account: ACCOUNT_KEYWORDS,
            _parse_secret: SECRET_KEYWORDS,
        }
        self._parsers = list(anchors_by_parser)
        self._automaton = ahocorasick.Automaton()
        for parser_id, anchors in enumerate(anchors_by_parser.values()):
            for anchor in anchors:
                self._automaton.add_word(anchor, (parser_id, len(anchor)))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        offsets, all_spans = [0] * len(self._parsers), []
        # Lowercase only ASCII letters to preserve character offsets.
        for last, (parser_id, length) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            if (start := last + 1 - length) >= offsets[parser_id]:
                offsets[parser_id], spans = self._parsers[parser_id](
                    text, start, last + 1, offsets[parser_id]
                )
                all_spans += spans
        return sorted(all_spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))

    def masked(self, text: str | None) -> str | None:
        if text is None:
            return None
        parts, offset = [], 0
        for pii_type, start, end in self.spans(text):
            if start >= offset:
                parts += [text[offset:start], f"[{pii_type.upper()}]"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])


def _expand_left(
    text: str, offset: int, allowed_chars: frozenset[str], min_offset: int
) -> int:
    while offset > min_offset and text[offset - 1] in allowed_chars:
        offset -= 1
    return offset


def _count_digits(value: str) -> int:
    return sum(map(value.count, string.digits))


def _is_valid_card_number(value: str) -> bool:
    if not 14 <= _count_digits(value) <= 19:
        return False
    digits = [int(char) for char in reversed(value) if char in _DIGITS]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _match_after_keyword(
    pattern: re.Pattern, text: str, start: int, end: int
) -> re.Match | None:
    """Match ``pattern`` right after a keyword, unless the keyword is a suffix of a longer word."""
    return None if text[start - 1 : start].isalpha() else pattern.match(text, end)


def _parse_email(text: str, start: int, end: int, read: int) -> ParseResult:
    span_start = _expand_left(text, start, _EMAIL_LOCAL_CHARS, read)
    domain = _DOMAIN_PATTERN.match(text, end)
    if span_start == start or not domain:
        return read, []
    return domain.end(), [("email", span_start, domain.end())]


def _parse_obfuscated_email(text: str, start: int, end: int, read: int) -> ParseResult:
    local_part_end = start - (text[start - 1 : start] == " ")
    span_start = _expand_left(text, local_part_end, _EMAIL_LOCAL_CHARS, read)
    domain = _OBFUSCATED_DOMAIN_PATTERN.match(text, end)
    if span_start == local_part_end or not domain:
        return read, []
    return domain.end(), [("spelled_email", span_start, domain.end())]


def _parse_ipv4(text: str, start: int, end: int, read: int) -> ParseResult:
    match = _IPV4_PATTERN.match(text, _expand_left(text, start, _DIGITS, read))
    if not match:
        return read, []
    is_valid = all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )
    return match.end(), [("ip", *match.span())] if is_valid else []


def _parse_ipv6(text: str, start: int, end: int, read: int) -> ParseResult:
    span_start = _expand_left(text, start, _IPV6_CHARS, read)
    span_end = _IPV6_SUFFIX_PATTERN.match(text, start).end()
    candidate = text[span_start:span_end]
    neighbours = text[span_start - 1 : span_start] + text[span_end : span_end + 1]
    # Avoid false positives: slice and scope syntax in source code, such as 1::2, is valid IPv6 too.
    if (
        len(candidate) < 7
        or not _count_digits(candidate)
        or any(map(str.isalnum, neighbours))
    ):
        return span_end, []
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return span_end, []
    return span_end, [("ipv6", span_start, span_end)]


def _parse_card(text: str, start: int, end: int, read: int) -> ParseResult:
    match = _DIGIT_RUN_PATTERN.match(text, start)
    if _is_valid_card_number(match[0]):
        return match.end(), [("card", *match.span())]
    card_matches = (
        m
        for m in _EMBEDDED_CARD_PATTERN.finditer(match[0])
        if _is_valid_card_number(m[0])
    )
    return match.end(), [
        ("adjoining_card", start + m.start(), start + m.end()) for m in card_matches
    ]


def _parse_phone(text: str, start: int, end: int, read: int) -> ParseResult:
    match = _INTERNATIONAL_PHONE_PATTERN.match(text, start)
    if not match:
        return read, []
    if 10 <= _count_digits(match[0]) <= 15:
        return match.end(), [("phone", *match.span())]
    candidate = ""
    for group in match[0].split(" "):
        candidate += group + " "
        if (n_digits := _count_digits(group) and _count_digits(candidate)) >= 10:
            span = ("adjoining_phone", start, start + len(candidate.rstrip(" ().-")))
            return match.end(), [span] if n_digits <= 15 else []
    return match.end(), []


def _parse_local_phone(text: str, start: int, end: int, read: int) -> ParseResult:
    match = _match_after_keyword(_LOCAL_PHONE_PATTERN, text, start, end)
    if not match or not 7 <= _count_digits(match[1]) <= 15:
        return read, []
    return match.end(), [("local_phone", *match.span(1))]


def _parse_personal_url(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse a URL and flag it if it has credentials, a profile path or an identifying parameter."""
    span_start = _expand_left(text, start, _SCHEME_CHARS, read)
    if span_start == start or not (suffix := _URL_SUFFIX_PATTERN.match(text, end)):
        return read, []
    pii_match = _PERSONAL_URL_PATTERN.search(suffix[0])
    return suffix.end(), (
        [("personal_url", span_start, suffix.end())] if pii_match else []
    )


def _parse_street_address(text: str, start: int, end: int, read: int) -> ParseResult:
    prefix = _STREET_PREFIX_PATTERN.search(text, max(read, start - 64), start)
    if not prefix or text[start + 1].islower() or text[end : end + 1].isalpha():
        return read, []
    return end, [("street_address", prefix.start(), end)]


def _parse_iban(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse an IBAN, using the mod-97 checksum to find its end, as trailing words may match too."""
    if match := _match_after_keyword(_IBAN_PATTERN, text, start, end):
        span_start = match.start(1)
        for span_end in range(span_start + 15, match.end() + 1):
            candidate = text[span_start:span_end].replace(" ", "")
            if (
                len(candidate) >= 15
                and candidate.isascii()
                and not text[span_end : span_end + 1].isalnum()
            ):
                if (
                    int(
                        "".join(
                            str(int(char, 36)) for char in candidate[4:] + candidate[:4]
                        )
                    )
                    % 97
                    == 1
                ):
                    return span_end, [("iban", span_start, span_end)]
    return read, []


def _parse_account(text: str, start: int, end: int, read: int) -> ParseResult:
    match = _match_after_keyword(_ACCOUNT_PATTERN, text, start, end)
    if not match or _count_digits(match[1]) < 6:
        return read, []
    return match.end(), [("account", *match.span(1))]


def _parse_secret(text: str, start: int, end: int, read: int) -> ParseResult:
    match = _SECRET_PATTERN.match(text, end)
    if not match:
        return read, []
    is_word = match[1].rstrip(".!").replace("-", "").isalpha() and len(match[1]) < 20
    return match.end(), [] if is_word else [("secret", *match.span(1))]
