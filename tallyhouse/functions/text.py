"""Text helpers shared by checks, views and dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(c: Column) -> Column:
    """Comparison form of a unique text key: lower-cased with trailing spaces removed.

    Leading spaces, accents and every other character still count.
    """
    return F.rtrim(F.lower(c))


def full_name(first: Column, last: Column) -> Column:
    """``first + ' ' + last`` where a NULL part counts as empty text."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
