"""Warehouse types chosen by column-name suffix, and the casts that enforce them.

A warehouse column is named ``<WORDS>_<suffix>``; the suffix after the last
underscore selects its type. Text types carry a length limit that Spark's
``varchar`` cast does not enforce, so limits are checked explicitly. A value
that does not fit fails the job through ``raise_error``; nulls and NaN never
misfit and load as NULL.

All checks are plain Catalyst expressions, so they stay inside whole-stage
codegen and run where the data is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingTypeSuffix(ValueError):
    """A column name has no underscore, so it names no type."""


class UnknownTypeSuffix(ValueError):
    """A column name ends in a suffix that is not a known type."""


@dataclass(frozen=True)
class SuffixType:
    suffix: str
    data_type: T.DataType
    max_length: int | None = None

    @property
    def type_name(self) -> str:
        return self.data_type.simpleString()


# Type suffixes of warehouse columns: suffix -> (Spark type, text length limit).
SUFFIX_TYPES = {
    "name": SuffixType("name", T.StringType(), 80),
    "image": SuffixType("image", T.StringType(), 60),
    "id": SuffixType("id", T.LongType()),
    "description": SuffixType("description", T.StringType()),
    "money": SuffixType("money", T.DecimalType(19, 4)),
    "percentage": SuffixType("percentage", T.DecimalType(12, 12)),
    "date": SuffixType("date", T.StringType(), 30),
    "code": SuffixType("code", T.StringType(), 40),
    "char": SuffixType("char", T.StringType(), 1),
    "number": SuffixType("number", T.IntegerType()),
    "phone": SuffixType("phone", T.StringType(), 30),
    "address": SuffixType("address", T.StringType(), 80),
    "bool": SuffixType("bool", T.BooleanType()),
}

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_FLOATING = (T.FloatType, T.DoubleType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def suffix_type(column_name: str) -> SuffixType:
    """Return the warehouse type of ``column_name`` from its suffix.

    Raises :class:`MissingTypeSuffix` when the name has no underscore and
    :class:`UnknownTypeSuffix` when the suffix is not a known type.
    """
    if "_" not in column_name:
        raise MissingTypeSuffix(f"{column_name!r} has no type suffix, such as _id or _date, after an underscore")
    suffix = column_name.rsplit("_", 1)[1]
    try:
        return SUFFIX_TYPES[suffix]
    except KeyError:
        raise UnknownTypeSuffix(
            f"the suffix {suffix!r} of {column_name!r} names no warehouse type"
        ) from None


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def clean_missing(column: Column, source_type: T.DataType) -> Column:
    """NaN in a floating column becomes NULL; other values pass unchanged."""
    if isinstance(source_type, _FLOATING):
        return F.nanvl(column, F.lit(None).cast(source_type))
    return column


def misfit_condition(column: Column, kind: SuffixType, source_type: T.DataType) -> Column:
    """Boolean column: true where a non-null, non-NaN value does not fit ``kind``.

    The result is NULL for NULL input, so use it inside ``when`` or wrap it in
    ``coalesce(..., false)`` when filtering.
    """
    c = clean_missing(column, source_type)
    if kind.max_length is not None or isinstance(kind.data_type, T.StringType):
        if kind.max_length is None:
            return F.lit(False) & c.isNotNull()
        return F.length(c.cast("string")) > kind.max_length
    if isinstance(kind.data_type, T.BooleanType):
        if isinstance(source_type, T.BooleanType):
            return F.lit(False) & c.isNotNull()
        if isinstance(source_type, T.StringType):
            return ~F.lower(F.trim(c)).isin("0", "1", "true", "false")
        return ~c.cast("double").isin(0.0, 1.0)
    if isinstance(source_type, T.StringType):
        n = c.try_cast(T.DecimalType(38, 12))
        unparsable = c.isNotNull() & n.isNull()
    else:
        n = c
        unparsable = F.lit(False)
    if isinstance(kind.data_type, (T.IntegerType, T.LongType)):
        lo, hi = (_INT_MIN, _INT_MAX) if isinstance(kind.data_type, T.IntegerType) else (_LONG_MIN, _LONG_MAX)
        if isinstance(source_type, _INTEGRAL):
            if isinstance(kind.data_type, T.LongType):
                return F.lit(False) & c.isNotNull()
            return (n < F.lit(lo)) | (n > F.lit(hi))
        not_whole = n != F.floor(n)
        if isinstance(source_type, _FLOATING):
            out_of_range = (n < F.lit(float(lo))) | (n >= F.lit(float(hi) + 1.0))
        else:
            out_of_range = (n < F.lit(lo)) | (n > F.lit(hi))
        return unparsable | not_whole | out_of_range
    if isinstance(kind.data_type, T.DecimalType):
        integer_digits = kind.data_type.precision - kind.data_type.scale
        limit = 10.0**integer_digits
        if isinstance(source_type, (T.DecimalType,) + _INTEGRAL + _FLOATING) or isinstance(
            source_type, T.StringType
        ):
            # A value just below the limit can be rounded up to it.
            return unparsable | (F.round(F.abs(n.cast("double")), kind.data_type.scale) >= F.lit(limit))
    raise TypeError(f"cannot check {source_type.simpleString()} against {kind.type_name}")


def convert(column: Column, kind: SuffixType, source_type: T.DataType) -> Column:
    """Cast a value that fits ``kind`` to its warehouse type (no fit check)."""
    c = clean_missing(column, source_type)
    target = kind.data_type
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, T.BooleanType):
        if isinstance(source_type, T.BooleanType):
            return c
        if isinstance(source_type, T.StringType):
            return F.lower(F.trim(c)).isin("1", "true")
        return c.cast("double") == F.lit(1.0)
    if isinstance(source_type, T.StringType):
        c = c.try_cast(T.DecimalType(38, 12))
    return c.cast(target)


def always_fits(kind: SuffixType, source_type: T.DataType) -> bool:
    """Whether every value of ``source_type`` fits ``kind``, so that none has to be checked."""
    if isinstance(kind.data_type, T.StringType):
        return kind.max_length is None
    return kind.data_type == source_type or isinstance(kind.data_type, T.LongType) and isinstance(source_type, _INTEGRAL)


def typed_column(name: str, source_type: T.DataType, kind: SuffixType | None = None) -> Column:
    """The column ``name`` cast to the type of its suffix, failing on a misfit."""
    kind = kind or suffix_type(name)
    src = _quoted(name)
    typed = convert(src, kind, source_type)
    if always_fits(kind, source_type):
        return typed.alias(name)
    limit = f", at most {kind.max_length} characters" if kind.max_length else ""
    said = f"value does not fit column {name} ({kind.type_name}{limit}): ".replace("\\", "\\\\").replace("'", "\\'")
    failure = F.expr(f"raise_error(concat('{said}', coalesce(cast(`{name}` AS string), 'NULL')))")
    return F.when(misfit_condition(src, kind, source_type), failure).otherwise(typed).alias(name)


def value_text(column: Column, source_type: T.DataType) -> Column:
    """A value as text for reports: integers in plain digits, text unchanged."""
    return clean_missing(column, source_type).cast("string")
