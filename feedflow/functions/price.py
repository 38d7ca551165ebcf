"""Price text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction and an
# optional exponent, white space allowed around it.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a decimal number; false for null, empty, 'n/a', '1,234.5'."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def parse_price(text: Column) -> Column:
    """Price text as a double, null instead of failing on anything that is not a decimal."""
    # Other text gives an empty match, which is no number.
    return F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double")
