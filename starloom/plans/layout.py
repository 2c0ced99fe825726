"""The loaded layout of a warehouse table, and building a table from its spec.

Columns come in this order: the own surrogate key (``SK_<key>``, or
``SK_<table>`` for a keyless table), ``Timestamp`` (the load time), the
business key, the other business columns, then one ``SK_<column>`` per
declared foreign key, in declared order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.suffix_types import suffix_type, typed_column
from starloom.operators.keys import assign_surrogate_key, init_foreign_keys, load_time_literal
from starloom.plans.tables import TableSpec
from starloom.sources.warehouse import EXTRACT_TYPE

# The load time every query uses unless the caller passes its own.
DEFAULT_LOAD_TS = _dt.datetime(2025, 1, 1, 0, 0, 0)


class NullBusinessKeyError(ValueError):
    """A keyed table received a row without its business key."""


def layout_rows(spec: TableSpec) -> list[tuple[str, int, str, str, int | None]]:
    """(table, position, column, type, max length) for each loaded column.

    Raises ``MissingTypeSuffix`` / ``UnknownTypeSuffix`` for a business column
    without a known suffix; a foreign key equal to the own key is rejected
    when the spec is made.
    """
    rows = [
        (spec.name, 1, spec.surrogate_column, "bigint", None),
        (spec.name, 2, "Timestamp", "timestamp_ntz", None),
    ]
    for c in spec.business_columns:
        kind = suffix_type(c)
        rows.append((spec.name, len(rows) + 1, c, kind.type_name, kind.max_length))
    for fk in spec.foreign_keys:
        if fk not in spec.frame.columns:
            raise KeyError(f"{spec.name}: foreign key {fk} is not a business column")
        rows.append((spec.name, len(rows) + 1, f"SK_{fk}", "bigint", None))
    return rows


LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("max_length", T.IntegerType()),
    ]
)


def typed_business_columns(spec: TableSpec) -> list[Column]:
    """The business columns of ``spec.frame`` cast to their suffix types; a misfit or NULL key fails.

    Each column notes the type it had before, so that a later load can be compared.
    """
    types = {f.name: f.dataType for f in spec.frame.schema.fields}
    cols = []
    for c in spec.business_columns:
        col = typed_column(c, types[c])
        if spec.key is not None and c == spec.key:
            col = F.when(
                F.col(f"`{c}`").isNull(),
                F.raise_error(F.lit(f"{spec.name}: NULL business key {c}")),
            ).otherwise(col)
        cols.append(col.alias(c, metadata={EXTRACT_TYPE: types[c].simpleString()}))
    return cols


def typed_business_frame(spec: TableSpec) -> DataFrame:
    """The rows of ``spec`` with the columns of ``typed_business_columns``."""
    return spec.check_columns().frame.select(*typed_business_columns(spec))


def loaded_columns(spec: TableSpec) -> T.StructType:
    """Names and types of the columns that ``build_table`` gives; reads no rows."""
    slots = [T.StructField(f"SK_{c}", T.LongType()) for c in spec.foreign_keys]
    own = [T.StructField(spec.surrogate_column, T.LongType()), T.StructField("Timestamp", T.TimestampNTZType())]
    return T.StructType([*own, *typed_business_frame(spec).schema.fields, *slots])


def build_table(
    spec: TableSpec,
    load_ts: _dt.datetime | str = DEFAULT_LOAD_TS,
    *,
    start: int = 1,
) -> DataFrame:
    """Type, key, stamp and add foreign-key slots to a spec's rows.

    Keys run ``start``, ``start + 1``, ... ascending by the business columns
    in order, nulls first. Foreign-key slots are 0 where the business key is
    present and NULL otherwise; resolving them is a separate step.
    """
    typed = typed_business_frame(spec)
    business = spec.business_columns
    keyed = assign_surrogate_key(typed, business, spec.surrogate_column, start=start)
    stamped = keyed.select(
        F.col(f"`{spec.surrogate_column}`"),
        load_time_literal(load_ts).alias("Timestamp"),
        *[F.col(f"`{c}`") for c in business],
    )
    return init_foreign_keys(stamped, spec.foreign_keys)
