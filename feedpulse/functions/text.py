"""Headline text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes by default, in code-point order:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_title(text: Column) -> Column:
    """Strip the whitespace above from both ends, then turn each newline into a space.

    Inner tabs, carriage returns and runs of spaces stay; case is kept.
    """
    return F.translate(F.btrim(text, F.lit(WHITESPACE)), "\n", " ")


# A DuckDB statement of ``clean_titles`` over the documents table, used as an
# independent check.
CLEAN_TITLES_SQL = (
    "SELECT doc_id, replace(trim(text, '" + WHITESPACE + "'), chr(10), ' ') AS title "
    "FROM documents")
