"""Unicode character folding to normalize case, accents and compatibility variants."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

SPACE, DROPPED = ord(" "), 0

# Higher Unicode planes contain ideographs, tags and private-use characters, which are left unchanged.
_FOLDED_CODE_POINTS = 0x20000


@cache
def plain_characters(keep_accents: bool = False) -> np.ndarray:
    """Build a lookup table from code point to lowercase letter or digit, ``SPACE`` if neither, or ``DROPPED``.

    Combining accents and invisible format characters are dropped. Fullwidth, circled and mathematical letters map to
    their base forms.
    """
    form = "NFKC" if keep_accents else "NFKD"
    table = np.fromiter(
        (
            _fold_character(chr(code_point), form)
            for code_point in range(_FOLDED_CODE_POINTS)
        ),
        np.uint32,
    )
    table.flags.writeable = False
    return table


def fold(text: str, table: np.ndarray) -> np.ndarray:
    """Map each code point in ``text`` through ``table``, leaving out-of-range code points unchanged."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    folded = table.take(code_points, mode="clip")
    if code_points.max(initial=0) >= len(table):
        np.copyto(folded, code_points, where=code_points >= len(table))
    return folded


def _fold_character(character: str, form: str) -> int:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return DROPPED
    alphanumerics = [
        char for char in unicodedata.normalize(form, character) if char.isalnum()
    ]
    if len(alphanumerics) == 1:
        return ord(alphanumerics[0].lower()[0])
    return (
        ord(character.lower()[0]) if character.isalnum() or category == "Mc" else SPACE
    )
