"""Text helpers: label slugs and tolerant number/boolean parsing of feed text."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..session import ship_package

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def slug_py(value: str | None) -> str:
    """Fold accents, lower-case, runs of other characters to '_'; empty gives 'missing'."""
    if value is None:
        return "missing"
    folded = "".join(ch for ch in unicodedata.normalize("NFD", value) if not unicodedata.combining(ch))
    s = _NON_ALNUM.sub("_", folded.lower()).strip("_")
    return s or "missing"


@pandas_udf(T.StringType())
def _slug_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: slug_py(None if v is None or (isinstance(v, float) and v != v) else v))


def slug(c: Column) -> Column:
    """Stable slug of a label (Arrow-batched per partition)."""
    ship_package()
    return _slug_udf(c)


# Text values read as missing numbers in the feed.
MISSING_NUMBER_TEXT = ["", "n/a", "nan"]
# Boolean spellings accepted in the feed, compared case-insensitively.
TRUE_TEXT = ["true", "t", "1", "yes", "y", "sim"]
FALSE_TEXT = ["false", "f", "0", "no", "n", "não"]


def parse_number(c: Column) -> tuple[Column, Column]:
    """(value, unreadable) for number text with spaces, a €/m2 suffix and a decimal comma."""
    t = F.trim(c)
    missing = t.isNull() | F.lower(t).isin(*MISSING_NUMBER_TEXT)
    s = F.regexp_replace(t, "[\\s\\u00a0\\u202f]", "")
    s = F.regexp_replace(s, r"(€|m2)$", "")
    s = F.when(F.length(s) - F.length(F.regexp_replace(s, ",", "")) == 1, F.regexp_replace(s, ",", ".")) \
        .otherwise(s)
    num = s.try_cast("double")
    finite = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    value = F.when(~missing & finite, num)
    unreadable = ~missing & num.isNull()
    return value, unreadable


def parse_bool(c: Column) -> Column:
    t = F.lower(F.trim(c))
    return F.when(t.isin(*TRUE_TEXT), True).when(t.isin(*FALSE_TEXT), False)
