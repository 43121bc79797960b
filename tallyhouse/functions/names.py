"""Fuzzy matching of personal names, tolerating differences in case, spacing and Unicode form, and single typos."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nullif, pandas_udf, regexp_replace


def normalize_name(name: Column | str) -> Column:
    """Case-fold a name and strip accents and non-alphanumeric characters. Return null if the result is empty.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF.
    """

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: unicodedata.normalize("NFKD", text).casefold(),
            na_action="ignore",
        )

    return nullif(regexp_replace(decompose(name), r"[^\p{L}\p{N}]", ""), lit(""))


def typo_patterns(name_column: str, position: str) -> Column:
    """Build match keys shared by values of `name_column` that differ by a single typo at `position`.

    Replacing the character with a wildcard and inserting a wildcard before it covers substitutions
    and deletions. Sorting the adjacent pair covers transpositions. Names that share a key are
    within one edit of each other, so candidate pairs need no further verification.
    """
    adjacent_chars = f"substr({name_column}, {position}, 1), substr({name_column}, {position} + 1, 1)"
    return expr(f"""array(
            overlay({name_column}, '?', {position}, 1),
            overlay({name_column}, '?', {position}, 0),
            overlay({name_column}, '~' || least({adjacent_chars}) || greatest({adjacent_chars}), {position}, 2)
        )""")
