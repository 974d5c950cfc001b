"""Text cleaning for join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(c) -> Column:
    """Lower-case, then strip spaces (U+0020 only) from both ends.

    Tabs and other white space stay, so a tab-padded value matches nothing.
    """
    return F.trim(F.lower(_col(c)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
