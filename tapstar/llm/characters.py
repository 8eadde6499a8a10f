"""Convert text to arrays of code points with normalised case and punctuation."""

from functools import cache

import numpy as np

SPACE = ord(" ")
_FIRST_UNCASED_PLANE = 0x20000
_CODE_POINTS = 0x110000


def normalise_code_points(text: str) -> np.ndarray:
    """Return the lowercased code points of ``text``, with non-alphanumeric characters replaced by spaces."""
    return _build_normalisation_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


@cache
def _build_normalisation_table() -> np.ndarray:
    table = np.arange(_CODE_POINTS, dtype=np.uint32)
    characters = map(chr, range(_FIRST_UNCASED_PLANE))
    table[:_FIRST_UNCASED_PLANE] = [
        ord(char.lower()[0]) if char.isalnum() else SPACE for char in characters
    ]
    return table
