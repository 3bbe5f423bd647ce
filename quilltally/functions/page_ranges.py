"""SQL expressions for parsing user-entered page selections, such as ``1-3, 5``."""

MAX_RANGE_PAGES = 100_000

# Use \z because $ would also match a token with a trailing newline
_RANGE_TOKEN_PATTERN = r"r'\A *[0-9]+(-[0-9]+)? *\z'"


def parse_page_ranges(selection: str) -> str:
    """Parse the valid tokens of a selection into an array of ``(first_page, last_page)``.

    Tokens are comma-separated and may be padded with spaces. A valid token is ``n`` or ``a-b``,
    with numbers from 1 to 2**31 - 1, ``a <= b`` and at most ``MAX_RANGE_PAGES`` pages. Invalid
    tokens are treated as typos and ignored.
    """
    tokens = (
        f"filter(split({selection}, ','), token -> token RLIKE {_RANGE_TOKEN_PATTERN})"
    )
    ranges = f"""transform({tokens}, token -> named_struct(
        'first_page', try_cast(substring_index(token, '-', 1) AS INT),
        'last_page', try_cast(substring_index(token, '-', -1) AS INT)))"""
    return f"""filter({ranges}, r ->
        r.first_page >= 1
        AND r.first_page <= r.last_page
        AND r.last_page - r.first_page < {MAX_RANGE_PAGES})"""


def parse_disjoint_ranges(selection: str) -> str:
    """Return the same pages as :func:`parse_page_ranges` in sorted, non-overlapping ranges.

    Overlaps are trimmed within each row, so no ``distinct`` is needed after exploding the ranges.
    """
    last_covered_page = "coalesce(try_element_at(kept, -1).last_page, 0)"
    return f"""aggregate(
        sort_array({parse_page_ranges(selection)}),
        CAST(array() AS ARRAY<STRUCT<first_page: INT, last_page: INT>>),
        (kept, r) -> IF(
            r.last_page <= {last_covered_page},
            kept,
            array_append(kept, named_struct(
                'first_page', greatest(r.first_page, {last_covered_page} + 1),
                'last_page', r.last_page))))"""
