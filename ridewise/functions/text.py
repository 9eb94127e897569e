"""Text expressions for station names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed around a name when building its normal form.
NAME_EDGE_WHITESPACE = " \t\r\n"


def is_blank(text: Column) -> Column:
    """True when the text is empty after trimming spaces (tabs are kept)."""
    return F.trim(text) == F.lit("")


def _normal_form(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).lower().strip(NAME_EDGE_WHITESPACE)


@F.pandas_udf(T.StringType())
def station_normal_form(names: pd.Series) -> pd.Series:
    """NFC form of a name, lower-cased, with edge white space removed.

    Spark has no Unicode normalization built in, so this runs as an
    Arrow-batched pandas UDF.  Apply it to distinct names, not to rides.
    """
    return names.map(_normal_form)
