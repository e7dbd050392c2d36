"""Text rules of the sales feed, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that an export uses for "no value"; matched exactly, case and spaces included.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Characters with the Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text an id or label takes when the feed sent nothing.
MISSING_ID = "NAN"
MISSING_LABEL = "Nan"

# A private-use character, which no text carries, to mark where a run of letters starts.
RUN_MARK = "\ue000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the cell is exactly one of the missing-value tokens, else the cell."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends (tabs and no-break spaces included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def row_key(*columns: str) -> Column:
    """A SHA-256 key of several columns, to compare rows without moving them. NULL and empty text differ."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def normalize_id(c: Column | str) -> Column:
    """Trim and upper-case an id; a missing id becomes 'NAN' so it stays one member."""
    return F.coalesce(F.upper(strip(null_if_missing(c))), F.lit(MISSING_ID))


def title_case(c: Column | str) -> Column:
    """Title case by runs: every run of letters gets an upper-case first letter and a
    lower-case rest; other characters are kept. 'e-commerce' gives 'E-Commerce',
    'b2b' gives 'B2B', which Spark's initcap does not do."""
    # initcap starts a word at spaces only, so each run gets one before it for a moment.
    apart = F.regexp_replace(_col(c), r"(\P{L})(\p{L})", f"$1{RUN_MARK} $2")
    return F.replace(F.initcap(apart), F.lit(f"{RUN_MARK} "), F.lit(""))


def normalize_label(c: Column | str) -> Column:
    """Trim and title-case a category-like label; a missing label becomes 'Nan'."""
    return F.coalesce(title_case(strip(null_if_missing(c))), F.lit(MISSING_LABEL))
