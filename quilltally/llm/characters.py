"""Convert text to arrays of Unicode code points and map code points to character classes."""

import sys
import unicodedata
from functools import cache

import numpy as np

CHAR_CLASSES = LETTER, CAPITAL, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(7)

# Standard sentence punctuation. All other punctuation is classified as SYMBOL.
SENTENCE_PUNCTUATION = ".,;:?!'\"()-–—‘’“”«»¿¡、。，？！"


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table of character classes, indexed by code point.

    Build it once on the driver and pass it to tasks.
    """
    return np.fromiter(
        map(_classify_char, map(chr, range(sys.maxunicode + 1))), np.uint8
    )


def _classify_char(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else LETTER
    if character.isspace():
        return SPACE
    if character.isdigit():
        return DIGIT
    if character in SENTENCE_PUNCTUATION:
        return PUNCTUATION
    return MARK if unicodedata.category(character)[0] == "M" else SYMBOL
