"""Names that people type in different ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(text: Column | str) -> Column:
    """Text with letters and accents as single characters where Unicode has them (NFC).

    Spark has no function for this, so it runs in Python; use it on names
    that were made distinct before.
    """
    normalize = unicodedata.normalize

    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None or t.isascii() else normalize("NFC", t))

    return F.pandas_udf(compose, "string")(text)


def compare_form(text: Column | str) -> Column:
    """A name without spaces at the ends, composed and in lower case."""
    return F.lower(composed(F.trim(text)))
