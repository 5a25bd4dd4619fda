"""Text helpers: collation-style folding, trimming and lengths."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """Canonical decomposition, combining marks removed, then lower case.

    This is how the platform's database compares usernames and course names:
    'Ána' and 'ana' are equal, 'ana ' and 'ana' are not.
    """
    if value is None:
        return None
    if value.isascii():
        return value.lower()
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).lower()


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold(col) -> Column:
    """Column form of :func:`fold_text`, vectorised over Arrow batches."""
    return _fold_series(F.col(col) if isinstance(col, str) else col)


def strip_space(col) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def n_chars(col) -> Column:
    """Length in Unicode code points."""
    return F.char_length(F.col(col) if isinstance(col, str) else col)
