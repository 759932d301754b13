"""Parsing of user ids typed into the recommendation page."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cinerank import config

# Optional spaces or tabs, an optional sign, ASCII digits, optional spaces or
# tabs, and nothing else (\z: no trailing newline either).
_ID_TEXT = r"^[ \t]*([+-]?)([0-9]+)[ \t]*\z"


def parse_user_id(text: Column) -> Column:
    """32-bit user id written in `text`, or null when the text is not one.

    Leading zeros are allowed; decimals, exponents, hex, digit separators,
    inner spaces, non-ASCII digits and values beyond 32 bits are rejected.
    """
    sign = F.regexp_extract(text, _ID_TEXT, 1)
    digits = F.regexp_replace(F.regexp_extract(text, _ID_TEXT, 2), r"^0+(?=[0-9])", "")
    magnitude = F.when(F.length(digits).between(1, 10), digits.cast("bigint"))
    value = F.when(sign == "-", -magnitude).otherwise(magnitude)
    return F.when(
        text.rlike(_ID_TEXT) & value.between(config.MIN_INT, config.MAX_ID), value.cast("int")
    )


def list_size(k: Column, default: int = config.PAGE_LIST_SIZE) -> Column:
    """Requested list size; null means the default list size."""
    return F.coalesce(k, F.lit(default)).cast("int")
