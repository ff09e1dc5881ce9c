"""Text cell expressions: whitespace, quotes, missing-value tokens, activity areas.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so it runs inside whole-stage code generation.  The one exception
is :func:`nfc`, a vectorised pandas UDF, because Spark SQL has no Unicode
normalisation function.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters that Python's ``str.strip()`` removes: the Unicode White_Space
# property plus the four ASCII information separators.  Spelled out so the
# JVM regex, Python and DuckDB all agree (Java's ``\s`` misses U+00A0).
WHITESPACE_CHARS = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell values read as "missing": the default NA tokens of pandas 2.x
# ``read_csv``, matched exactly (the empty string is handled as blank).
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (like ``str.strip``).

    ``btrim`` with an explicit character set is a plain scan from both ends,
    several times cheaper than an anchored regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for the empty string or whitespace only; NULL stays NULL."""
    return strip_ws(c) == ""


def is_missing(c: Column | str) -> Column:
    """True when a cell counts as missing: NULL, blank or an exact NA token.

    Values with whitespace around real content (``' 123 '``) are present.
    Never NULL.
    """
    c = _col(c)
    return c.isNull() | is_blank(c) | c.isin(*NA_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """Missing cells become NULL; all other cells keep their exact text."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def remove_quotes(c: Column | str) -> Column:
    """Delete every double-quote character.

    ``replace`` hands a text without quotes on as it is; ``translate`` would look up each character.
    """
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def scrub(c: Column | str) -> Column:
    """Delete quotes, then strip whitespace; NULL becomes the empty string."""
    return strip_ws(remove_quotes(F.coalesce(_col(c), F.lit(""))))


def clean_cell(c: Column | str) -> Column:
    """Register cleaning: delete quotes, strip whitespace, empty becomes NULL."""
    return F.nullif(strip_ws(remove_quotes(_col(c))), F.lit(""))


def trim_to_null(c: Column | str) -> Column:
    """Strip whitespace; empty becomes NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, computed once per distinct value in a batch."""
    uniques = s.dropna().unique()
    mapping = {v: unicodedata.normalize("NFC", v) for v in uniques}
    return s.map(mapping)


def needs_nfc(c: Column | str) -> Column:
    """True when a value holds non-ASCII characters (ASCII is always NFC)."""
    return _col(c).rlike("[^\\x{0000}-\\x{007F}]")


def normalize_area(c: Column | str, normalized: Column | None = None) -> Column:
    """Activity area key: NFC form, whitespace-trimmed, Unicode-lowercased.

    ``normalized`` may carry an already NFC-normalised copy of ``c``.
    Values empty after trimming become NULL.
    """
    base = normalized if normalized is not None else nfc(_col(c))
    s = F.lower(strip_ws(base))
    return F.when(s != "", s)
