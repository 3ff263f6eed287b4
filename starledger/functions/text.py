"""Column expressions for strings."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that normalization removes from lowercased text. The default keeps ASCII letters,
# digits and underscores, listed individually because Java matches such a character class fastest.
# The Unicode pattern keeps the letters and digits of every script.
ASCII_NON_WORD_PATTERN = rf"[^{string.ascii_lowercase}{string.digits}_ \t\n\x0B\f\r]"
UNICODE_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}_\s]"
# Bytes matched by the default pattern. Safe for UTF-8, where multibyte characters contain no ASCII bytes.
ASCII_NON_WORD_BYTES = b"".join(
    re.findall(ASCII_NON_WORD_PATTERN.encode(), bytes(range(256)))
)


def is_not_blank(text: Column) -> Column:
    """Check whether a string contains anything other than spaces. Tabs and line breaks count as content."""
    return text.isNotNull() & (F.trim(text) != "")


def trim_or_default(text: Column, default: str) -> Column:
    """Trim leading and trailing spaces, or return ``default`` for null. Blank strings become empty."""
    return F.coalesce(F.trim(text), F.lit(default))


def lower_case(text: Column) -> Column:
    """Lowercase the text. Null becomes an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def normalize(text: Column, remove_pattern: str = ASCII_NON_WORD_PATTERN) -> Column:
    """Lowercase the text and remove characters matching ``remove_pattern``: "Wasn't it?" becomes "wasnt it".

    Whitespace is preserved, so this can run before tokenization, once per text instead of once per word.
    Null becomes an empty string.
    """
    return F.regexp_replace(lower_case(text), remove_pattern, "")


def split_words(text: Column) -> Column:
    """Split the text on ASCII whitespace and drop empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")
