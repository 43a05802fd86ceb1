"""Text keys for matching names across fetches."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, so composed and decomposed accents are equal."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def title_key(col) -> Column:
    """NFC, lower-cased, white-space runs collapsed to one space and trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(F.lower(nfc(c)), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
