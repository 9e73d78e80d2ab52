"""Word splitting and truncation as regular-expression column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: tab, newline, vertical tab, form feed, carriage
# return, the four information separators U+001C..U+001F, space, next line
# U+0085, no-break space U+00A0, ogham space U+1680, the spaces U+2000..U+200A,
# line and paragraph separators U+2028 and U+2029, narrow no-break space
# U+202F, medium mathematical space U+205F and ideographic space U+3000.
# Zero-width space U+200B is not white space.
WHITESPACE_CLASS = (r"\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# A word is a maximal run of characters outside that class.  The same pattern
# text is valid in Java regular expressions and in RE2.
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"


def words(text: Column) -> Column:
    """Array of the words of ``text``."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text))


def first_words(text: Column, n: int = 400) -> Column:
    """The first ``n`` words joined by single spaces."""
    return F.array_join(F.slice(words(text), 1, n), " ")
