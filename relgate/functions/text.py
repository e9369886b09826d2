"""Text comparison helpers.

By default the library compares text exactly: case, trailing blanks and
Unicode normal form all matter, which keeps comparisons pushable to Parquet
and aggregations hash-based. ``fold`` is the forgiving alternative for the
few rules that ask for it, applied to small dimension columns before a join.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

def fold_text(value: str | None) -> str | None:
    """NFC, full case folding, NFC again, then trailing U+0020 blanks removed.

    Accents stay significant: 'Ngoai thanh' is not 'Ngoại thành'.
    """
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).casefold())
    return folded.rstrip(" ")


def fold(col: Column) -> Column:
    """``fold_text`` as a column, computed in Arrow batches.

    Spark has no expression for it: its collations also ignore the width of
    letters and invisible characters. Use it on dimension tables only.
    """

    def folded(values: pd.Series) -> pd.Series:
        from unicodedata import normalize  # the workers need nothing else

        return values.map(lambda v: normalize("NFC", normalize("NFC", v).casefold()).rstrip(" "), na_action="ignore")

    return F.pandas_udf(folded, "string")(col)


def strip_trailing_blanks(col: Column) -> Column:
    """Remove trailing U+0020 only (other white space is kept)."""
    return F.rtrim(col)


def char_count(col: Column) -> Column:
    """Characters as stored, counted in Unicode code points."""
    return F.char_length(col)
