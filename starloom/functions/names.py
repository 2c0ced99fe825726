"""Person-name helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name, exactly as stored.

    NULL when either part is NULL (``concat`` semantics; ``concat_ws`` would
    skip the missing part). Empty strings are values, not NULL.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)
