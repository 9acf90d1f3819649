"""Tokenizing text lines the way the word count does.

A line splits at every space, CR or LF, a CR LF pair being one separator.
Tabs and other white space stay inside tokens, and empty tokens are kept, so
``n`` separators always give ``n + 1`` tokens.  Case, punctuation and accents
are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\r\n|[ \r\n]"


def split_tokens(text) -> Column:
    """Array of the line's tokens, empty ones included."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, SEPARATOR, -1)


def word_count_line(word, count) -> Column:
    """``('word', n)`` with backslashes and single quotes in the word escaped."""
    w = F.col(word) if isinstance(word, str) else word
    n = F.col(count) if isinstance(count, str) else count
    escaped = F.replace(F.replace(w, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.concat(F.lit("('"), escaped, F.lit("', "), n.cast("string"), F.lit(")"))
