"""Column-level conforming: rename by mapping, keep mapped columns, drop, check, look up.

These work on the schema only, so none of them starts a Spark job.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ColumnCountError(ValueError):
    """A table does not have the number of business columns it declares."""


class DuplicateColumnError(ValueError):
    """A rename would give two columns one name."""


def _q(name: str):
    return F.col(f"`{name}`")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename every column found in ``mapping`` (exact case), all at once.

    Names absent from the mapping stay. Two columns ending with one name,
    compared without regard to case as Spark resolves names, raise
    :class:`DuplicateColumnError`.
    """
    new = [mapping.get(c, c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        key = name.lower()
        if key in seen:
            raise DuplicateColumnError(
                f"columns {seen[key]!r} and {old!r} would both be named {name!r}"
            )
        seen[key] = old
    if new == df.columns:
        return df
    return df.toDF(*new)


def keep_mapped_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only columns whose name is a value of ``mapping``, in input order."""
    allowed = set(mapping.values())
    return df.select(*[_q(c) for c in df.columns if c in allowed])


def exclude_columns(
    df: DataFrame, names: Iterable[str], *, sort_names: bool = False, strict: bool = False
) -> DataFrame:
    """Drop ``names``; absent names are ignored unless ``strict``.

    With ``sort_names`` the remaining columns are ordered by name.
    """
    names = list(names)
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise KeyError(f"columns not found: {missing}")
    rest = [c for c in df.columns if c not in set(names)]
    if sort_names:
        rest = sorted(rest)
    return df.select(*[_q(c) for c in rest])


def check_column_count(df: DataFrame, expected: int, table: str = "table") -> DataFrame:
    """Raise :class:`ColumnCountError` unless ``df`` has ``expected`` columns."""
    actual = len(df.columns)
    if actual != expected:
        raise ColumnCountError(f"{table} has {actual} columns, expected {expected}")
    return df


_WHOLE = re.compile(r"^\s*[+-]?\d+\s*$")


def parse_whole_number(text: str | int) -> int:
    """Read a key given as text; anything but a whole number raises ``ValueError``."""
    if isinstance(text, bool):
        raise ValueError(f"not a whole number: {text!r}")
    if isinstance(text, int):
        return text
    if not isinstance(text, str) or not _WHOLE.match(text):
        raise ValueError(f"not a whole number: {text!r}")
    return int(text.strip())


def point_lookup(df: DataFrame, column: str, value: str | int) -> DataFrame:
    """Rows whose ``column`` equals ``value``; a text value is read as a whole number.

    The comparison is a plain equality on the typed column, so the filter is
    pushed into the Parquet scan.
    """
    key = parse_whole_number(value)
    dtype = df.schema[column].dataType
    if not isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)):
        raise TypeError(f"column {column} is {dtype.simpleString()}, not a whole-number column")
    return df.where(_q(column) == F.lit(key).cast(dtype))
