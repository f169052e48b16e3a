"""Column expressions the text operators share: words, ASCII lower-casing and evaluating an array once."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_RUN = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is. Texts of ASCII alone take Spark's faster ``lower``."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Runs of characters other than blanks (space, tab to carriage return), in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, although ``body`` uses it in lambdas or several times."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))
