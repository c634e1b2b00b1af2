"""Normalize obfuscated spellings that evade word filters while remaining human-readable."""

import re
import unicodedata

# Homoglyphs (digits and Cyrillic letters) and the Latin letters they map to.
_LOOK_ALIKES = "013457аеіорсух"
_LETTERS = "oieastaeiopcyx"
# Soft hyphen and zero-width characters.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")

_HOMOGLYPH_TO_LATIN = str.maketrans(_LOOK_ALIKES, _LETTERS)
_LATIN_ADJACENT_HOMOGLYPHS = re.compile(
    f"[{_LOOK_ALIKES}](?:(?<=[a-z].)[{_LOOK_ALIKES}]*|[{_LOOK_ALIKES}]{{0,2}}(?=[a-z]))"
)
_REPEATED_LETTERS = re.compile(r"([a-z])\1\1++")


def normalize_obfuscated_text(text: str) -> str:
    """Strip invisible characters, apply NFKC, lowercase, replace homoglyphs and collapse letters repeated 3+ times.

    Homoglyphs are only replaced next to a Latin letter, so numbers and Cyrillic words are preserved.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", _INVISIBLE.sub("", text))
    return _REPEATED_LETTERS.sub(
        r"\1",
        _LATIN_ADJACENT_HOMOGLYPHS.sub(
            lambda match: match[0].translate(_HOMOGLYPH_TO_LATIN), text.lower()
        ),
    )
