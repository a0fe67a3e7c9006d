"""Normalize obfuscations used to evade word filters: case, homoglyphs, styled letters, combining marks and leetspeak.

Accented letters are preserved because they distinguish words in most languages.
"""

import unicodedata
from functools import cache

import numpy as np

# Maps each Latin letter to the lowercase Cyrillic, Greek and phonetic letters that resemble it in either case.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вьβʙ",
    "c": "сϲᴄ",
    "d": "ԁđᴅ",
    "e": "еєεᴇ",
    "f": "ƒꜰ",
    "g": "ɡɢ",
    "h": "нһηʜ",
    "i": "іιıɪ",
    "j": "јϳᴊ",
    "k": "кκᴋ",
    "l": "ӏłʟ",
    "m": "мμᴍ",
    "n": "пνɴ",
    "o": "оοσøᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "ѵᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}
# Maps each letter to its leetspeak substitutes. Since 1 can mean either i or l, both letters are folded to i.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1!l",
    "o": "0",
    "s": "5$",
    "t": "7+",
    "z": "2",
}

_LEET_SYMBOLS = "".join(
    char
    for chars in LEET_SUBSTITUTIONS.values()
    for char in chars
    if not char.isalnum()
)
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TRANSLATION = bytes.maketrans(
    "".join(LEET_SUBSTITUTIONS.values()).encode(),
    "".join(
        letter * len(chars) for letter, chars in LEET_SUBSTITUTIONS.items()
    ).encode(),
)
_NUM_CODE_POINTS = (
    0x32400  # Covers all letters; higher code points are treated as word separators.
)
_DROPPED, _SPACE = 0, ord(" ")


def _normalize_code_point(code: int) -> int:
    char = chr(code)
    if unicodedata.category(char) in ("Mn", "Me", "Cf"):
        return _DROPPED
    normalized = unicodedata.normalize("NFKC", char).lower()
    base = normalized if len(normalized) == 1 else char
    return (
        ord(_HOMOGLYPH_TO_LATIN.get(base, base))
        if base.isalnum() or base in _LEET_SYMBOLS
        else _SPACE
    )


@cache
def _build_normalization_table() -> np.ndarray:
    return np.fromiter(map(_normalize_code_point, range(_NUM_CODE_POINTS)), "<u4")


def normalize_text(text: str) -> str:
    """Fold case, styled letters and homoglyphs, and separate words with single spaces. Leetspeak is preserved."""
    composed = unicodedata.normalize("NFC", text.casefold())
    code_points = _build_normalization_table().take(
        np.frombuffer(composed.encode("utf-32-le"), "<u4"), mode="clip"
    )
    code_points = code_points[code_points != _DROPPED]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return code_points[keep_mask].tobytes().decode("utf-32-le").rstrip()


def decode_leetspeak(normalized_text: str) -> str:
    """Replace leetspeak digits and symbols in normalized text with letters, preserving character offsets."""
    return normalized_text.encode().translate(_LEET_TRANSLATION).decode()


def extract_folded_words(text: str) -> list[str]:
    """Split ``text`` into normalized, leetspeak-decoded words, treating leading and trailing symbols as punctuation."""
    return decode_leetspeak(
        " ".join([word.strip(_LEET_SYMBOLS) for word in normalize_text(text).split()])
    ).split()
