"""Text normalization that reverses common obfuscations: homoglyphs, invisible characters and leetspeak."""

import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.words import Words, to_list_array, lengths_to_offsets

# For each Latin letter, the Cyrillic, Greek and other letters that resemble its lowercase or uppercase form.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВвΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНнΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# The soft hyphen, the zero-width space and joiners, the word joiner and the byte-order mark.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Combining marks to strip. NFKC composes accented letters first, so only strokes and stacked marks remain.
_COMBINING_MARKS = range(0x300, 0x370)

# Leetspeak digits and symbols, aligned with their replacement letters. Uppercase I marks an ambiguous i or l.
_LEET_CHARS = "0123456789@$!"
_LEET_REPLACEMENTS = "oIzeasgtbgasi"
_I_OR_L = "I"

_TO_LATIN = str.maketrans(
    {glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
    | dict.fromkeys([*_INVISIBLE_CHARS, *_COMBINING_MARKS])
)
_TO_LETTERS = str.maketrans(_LEET_CHARS, _LEET_REPLACEMENTS)

# Match leetspeak characters between letters, digits after a letter, or digits and dollar signs before one.
# Standalone numbers and trailing punctuation are left unchanged.
_LETTER = r"[^\W\d_]"
_LEET_PATTERN = re.compile(
    rf"(?=[0-9@$!])(?:(?<={_LETTER})(?:[0-9@$!]+(?={_LETTER})|[0-9]+)|(?<![0-9$])[0-9$]+(?={_LETTER}))"
)
_SEPARATORS = r"[^\pL\pM\pN]+"


def normalize_text(words: Words) -> pa.Array:
    """Lowercase and deobfuscate each text, returning alphanumeric tokens separated by single spaces."""
    return pc.ascii_lower(normalize_with_ambiguity(words))


def normalize_with_ambiguity(words: Words) -> pa.Array:
    """Like :func:`normalize_text`, but map a 1 in a word to uppercase I, since it replaces l as often as i."""
    normalized = _normalize_spellings(words.spellings())
    is_nonempty = words.spread(pc.not_equal(normalized, ""))
    return pc.binary_join(
        to_list_array(
            normalized.take(words.codes[is_nonempty]),
            lengths_to_offsets(words.total(is_nonempty)),
        ),
        " ",
    )


def normalize_phrases(phrases: list[str]) -> list[str]:
    """Apply :func:`normalize_text` to a small list of phrases."""
    return normalize_text(Words.of(pa.array(phrases, pa.string()))).to_pylist()


def to_search_key(normalized: str) -> str:
    """Collapse i, l and the ambiguous I in normalized text to i, so that one search finds every variant."""
    return normalized.replace(_I_OR_L, "i").replace("l", "i")


def matches_phrase(candidate: str, phrase: str) -> bool:
    """Check that a :func:`to_search_key` match differs from the phrase only by ambiguous I's, or by i for every l."""
    return "l" not in candidate or all(
        actual in (expected, _I_OR_L) for actual, expected in zip(candidate, phrase)
    )


def _normalize_spellings(spellings: list[str]) -> pa.Array:
    # Join the words into one string so that each step needs only a single call.
    joined = (
        unicodedata.normalize("NFKC", "\n".join(spellings)).translate(_TO_LATIN).lower()
    )
    joined = _LEET_PATTERN.sub(lambda match: match[0].translate(_TO_LETTERS), joined)
    normalized = pa.array(joined.split("\n"), pa.string())
    return pc.ascii_trim_whitespace(
        pc.replace_substring_regex(normalized, _SEPARATORS, " ")
    )
