"""Canonical spellings of repository and language names.

Language names arrive in several spellings of the same language: case
('Shell', 'shell'), surrounding white space ('Python ', tabs) and Unicode
composition (a precomposed 'é' or 'e' + combining accent).  The canonical form
is Unicode NFC, trimmed of leading and trailing white space, then lower-cased.

Spark has no Unicode normalisation function, so NFC runs in a vectorised
pandas UDF.  It is applied to the distinct names only (a vocabulary, not the
commit rows) and joined back, so the Python step never sees the big table.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Leading or trailing runs of white space, tabs and line breaks included.
_EDGE_SPACE = r"^\s+|\s+$"


@pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; nulls stay null."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def trimmed_lower(name: str | Column) -> Column:
    """Name without surrounding white space, lower-cased (no Unicode normalisation)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def canonical_names(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``, the canonical form of ``column`` (NFC, trimmed, lower-cased).

    The UDF runs once per distinct name; the result is joined back on the
    name (null names keep a null canonical form).
    """
    vocabulary = df.select(column).where(F.col(column).isNotNull()).distinct()
    mapped = vocabulary.select(column, trimmed_lower(nfc(F.col(column))).alias(out))
    return df.join(mapped, column, "left")
