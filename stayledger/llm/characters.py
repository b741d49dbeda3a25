"""Convert texts to code point arrays and classify characters with a lookup table."""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_SURROGATES = range(0xD800, 0xE000)


class CharacterClass(IntEnum):
    """``CAPITAL`` and ``LETTER`` together cover all letters; ``MARK`` is a combining accent or vowel sign."""

    SYMBOL = 0
    LETTER = 1
    CAPITAL = 2
    MARK = 3
    NUMBER = 4
    SPACE = 5
    PUNCTUATION = 6


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the length of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths


@cache
def kinds() -> np.ndarray:
    """Return the :class:`CharacterClass` of every code point. Punctuation not used in prose counts as a symbol."""
    characters = _all_characters()
    class_masks = {
        CharacterClass.PUNCTUATION: pc.match_substring_regex(
            characters, r"""[.,;:!?¿¡'"()。、，！？\p{Pd}\p{Pi}\p{Pf}]"""
        ),
        CharacterClass.MARK: pc.match_substring_regex(characters, r"\p{M}"),
        CharacterClass.NUMBER: pc.utf8_is_numeric(characters),
        CharacterClass.LETTER: pc.utf8_is_alpha(characters),
        CharacterClass.CAPITAL: pc.and_(
            pc.utf8_is_alpha(characters), pc.utf8_is_upper(characters)
        ),
    }
    table = np.full(len(characters), CharacterClass.SYMBOL, np.uint8)
    for char_class, mask in class_masks.items():
        table[mask.to_numpy(zero_copy_only=False)] = char_class
    table[WHITE_SPACE] = CharacterClass.SPACE
    return table


def _all_characters() -> pa.Array:
    characters = (
        "�" if code_point in _SURROGATES else chr(code_point)
        for code_point in range(sys.maxunicode + 1)
    )
    return pa.array(characters, pa.string(), size=sys.maxunicode + 1)
