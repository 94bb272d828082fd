"""Text helpers: white-space trimming, display names and LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_space``: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space, not only blanks."""
    return F.regexp_replace(col, r"^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$", "")


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string; other values unchanged."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def display_name(full_name: Column, username: Column) -> Column:
    return F.coalesce(full_name, username)
