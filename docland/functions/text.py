"""Text normalisation used by the reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that count as white space around a value: the Unicode white
# space set (ASCII blanks, separators, no-break and typographic spaces).
_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_EDGE_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def trim_blanks(text: Column) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def clean_lower(text: Column) -> Column:
    """Surrounding white space removed and lower-cased, so case does not matter."""
    return F.lower(trim_blanks(text))


@F.pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(text: Column) -> Column:
    """Unicode NFC composition.

    Spark has no built-in for it, so this one helper runs in Python over
    Arrow batches; callers apply it to short values only, after filtering.
    """
    return _nfc(text)


def clean_lower_nfc(text: Column) -> Column:
    """NFC-composed, trimmed and lower-cased."""
    return clean_lower(nfc(text))
