"""Text expressions: field splitting, normalisation and tokenisation.

All are native Column expressions (regular expressions run in the JVM inside generated
code), so cleaning a corpus never leaves the executors' JVM for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's string.punctuation holds: the 32 ASCII punctuation marks.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PUNCT_CLASS = "[" + "".join("\\" + ch for ch in ASCII_PUNCTUATION) + "]"

# Characters that separate tokens in whitespace tokenisation: space, tab, line feed,
# carriage return and form feed.
WHITESPACE_TOKEN = "[^ \\t\\n\\r\\f]+"


def split_field(col: Column, sep: str, index: int, cast: str | None = None) -> Column:
    """Field ``index`` (0-based; -1 for the last) of ``col`` split on the literal ``sep``.

    A missing field is null, and with ``cast`` a value that does not convert is null too.
    """
    if index < 0:
        field = F.substring_index(col, sep, index)
    else:
        field = F.get(F.split(col, _quote_literal(sep)), index)
    return field.try_cast(cast) if cast else field


def _quote_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def collapse_spaces(col: Column) -> Column:
    """Runs of Unicode white space become one space; leading and trailing space is removed."""
    return F.trim(F.regexp_replace(col, "(?U)\\s+", " "))


def normalize_text(col: Column, strict: bool = False) -> Column:
    """Lower-case, map '$' to 's' and '@' to 'a', drop links and tags, collapse space, drop ASCII punctuation.

    The steps run in that order, so an e-mail address survives with its '@' already turned
    into 'a'. With ``strict`` the addresses are removed before the character mapping.
    """
    text = F.lower(col)
    if strict:
        text = F.regexp_replace(text, "\\S+@\\S+\\.\\S+", "")
    text = F.translate(text, "$@", "sa")
    text = F.regexp_replace(text, "http\\S+", "")
    text = F.regexp_replace(text, "www\\.\\S+", "")
    text = F.regexp_replace(text, "<.*?>", "")
    text = collapse_spaces(text)
    return F.regexp_replace(text, _PUNCT_CLASS, "")


def letters_only(col: Column) -> Column:
    """Lower-case; every character outside a-z becomes a space; white space collapsed and trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(col), "[^a-z]", " "), " +", " "))


def squeeze_repeats(col: Column) -> Column:
    """Every run of 3 or more of one character cut to 2 of it."""
    return F.regexp_replace(col, "(.)\\1{2,}", "$1$1")


def has_stretch(col: Column) -> Column:
    """True when ``col`` holds a run of 3 or more of one character."""
    return col.rlike("(.)\\1{2,}")


def tokenize(col: Column, min_len: int = 1, sep: str = " ") -> Column:
    """Array of ``sep``-separated tokens of at least ``min_len`` characters, in order."""
    parts = F.split(col, _quote_literal(sep))
    return F.filter(parts, lambda t: F.length(t) >= max(min_len, 1))


def whitespace_tokens(col: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(col, F.lit(WHITESPACE_TOKEN), 0)


def word_tokens(col: Column, min_len: int = 2) -> Column:
    """Lower-cased maximal runs of ``min_len`` or more Unicode word characters."""
    return F.regexp_extract_all(F.lower(col), F.lit("(?U)\\w{%d,}" % min_len), 0)
