"""One key for all spellings of a name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def name_key(name: str) -> str:
    """Unicode form NFC, lower case, each run of white space one space, none at the ends."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


@F.pandas_udf(StringType())
def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key)


def with_name_key(frame: DataFrame, name: str, key: str) -> DataFrame:
    """``frame`` with ``key``, made of ``name``; rows without a name are left out.

    Spark has no function for Unicode forms, so Python makes the keys, once for each distinct name.
    """
    named = frame.where(F.col(name).isNotNull())
    keys = named.select(F.col(name).alias("_name")).distinct().select("_name", _name_keys("_name").alias(key))
    return named.join(keys, F.col(name) == F.col("_name")).drop("_name")
