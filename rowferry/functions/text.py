"""String expressions for full-match regexes, whitespace handling and ASCII case conversion."""

import string

from rowferry.functions.sql_text import literal

# Unicode whitespace and the byte order mark (BOM), for use inside a regex character class.
TRIM_CHAR_CLASS = r"\p{IsWhite_Space}\x{FEFF}"
TRIM_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def whole(pattern: str) -> str:
    """Anchor a regex to the entire string, including line breaks, and return it as a literal."""
    return literal(rf"(?s)\A(?:{pattern})\z")


def matches_fully(text: str, pattern: str) -> str:
    """Check whether the entire string matches the pattern."""
    return f"({text} RLIKE {whole(pattern)})"


def is_blank(text: str) -> str:
    """Check whether the string is empty or contains only Unicode whitespace."""
    return matches_fully(text, r"\p{IsWhite_Space}*+")


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace and byte order marks in linear time."""
    pattern = rf"(?s)\A[{TRIM_CHAR_CLASS}]*+(.*[^{TRIM_CHAR_CLASS}])?"
    return f"regexp_extract({text}, {literal(pattern)}, 1)"


def remove_suffix(text: str, suffix: str) -> str:
    """Remove one trailing occurrence of a constant suffix, if present."""
    stripped = f"substr({text}, 1, length({text}) - {len(suffix)})"
    return f"IF(endswith({text}, {literal(suffix)}), {stripped}, {text})"


def count_occurrences(text: str, character: str) -> str:
    """Count the occurrences of a single ASCII character in the string."""
    return f"(octet_length({text}) - octet_length(replace({text}, {literal(character)}, '')))"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
