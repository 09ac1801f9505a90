"""Case, accent, homoglyph and leetspeak normalisation, so that obfuscated spellings of a word compare equal."""

import unicodedata

import numpy as np
import pyarrow as pa

# Map lower-case Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁһӏԛԝ", "abekmhopctyxijsdhlqw", strict=True)),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw", strict=True)),
    **dict(zip("ıɑɡøłđ", "iagold", strict=True)),
}
# Greek capitals that map to a different Latin letter than their lower-case forms.
_UPPERCASE_HOMOGLYPHS = dict(zip("ΖΗΜΝΥ", "zhmny", strict=True))
# Leetspeak digits and symbols used in place of letters.
_LEET_DIGITS = dict(zip("0134578", "oieastb", strict=True))
_LEET_SYMBOLS = {"@": "a", "!": "i", "$": "s"}

_DROPPED, _BREAK, _SPACE = 0, ord("\n"), ord(" ")


def _fold_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
        return _DROPPED
    if not character.isalnum():
        return _SPACE
    letters = [
        part
        for part in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(part)
    ]
    base = letters[0] if len(letters) == 1 and letters[0].isalnum() else character
    lower = _UPPERCASE_HOMOGLYPHS.get(base) or base.lower()[0]
    return ord(_HOMOGLYPHS.get(lower) or _LEET_DIGITS.get(lower) or lower)


def fold(texts: pa.Array) -> list[str]:
    """Normalise each text to lower-case words separated by single spaces. Nulls become empty strings.

    Accents and invisible characters are removed. Homoglyphs and leetspeak digits are mapped to Latin
    letters, as are ``@`` and ``!`` inside a word and ``$`` inside or at the start of a word.
    """
    strings = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    codepoints = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(unique_codepoints[-1] + 1, np.uint32)
    lookup[unique_codepoints] = [
        _fold_character(chr(codepoint)) for codepoint in unique_codepoints
    ]
    folded = lookup[codepoints]

    for symbol, letter in _LEET_SYMBOLS.items():
        positions = np.flatnonzero(codepoints == ord(symbol))
        prev_is_alnum, next_is_alnum = (
            lookup[codepoints[positions + offset]] > _SPACE for offset in (-1, 1)
        )
        folded[positions[next_is_alnum & (prev_is_alnum | (symbol == "$"))]] = ord(
            letter
        )
    folded[np.cumsum([len(text) + 1 for text in strings], dtype=np.int64)] = _BREAK

    folded = folded[folded != _DROPPED]
    folded = folded[1:][(folded[1:] != _SPACE) | (folded[:-1] > _SPACE)]
    return [
        text.rstrip(" ")
        for text in folded.tobytes().decode("utf-32-le").split("\n")[:-1]
    ]
