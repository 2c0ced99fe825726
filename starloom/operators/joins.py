"""Joins: flattening equi-joins and the reconciliation of two copies of a table.

``inner_join`` matches keys null-safely and emits the key once; clashing
non-key names get ``_x`` (left) and ``_y`` (right). ``reconcile`` merges two
copies of one entity with a full outer join, preferring the left value and
filling its gaps from the right, after one validation job that fails on
duplicate keys and on conflicting cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows and bytes a side may hold to be broadcast, if file sizes alone don't prove it small.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20
# Rows of a partition in joins and groupings by keys that are nearly all different.
PARTITION_ROWS = 500_000


class ReconcileConflictError(ValueError):
    """Both copies hold a value for one key and the values differ."""

    def __init__(self, column: str, cells: int):
        super().__init__(f"the two copies disagree on {column} for {cells} keys; see the conflict reports")
        self.column = column
        self.cells = cells


class DuplicateKeyError(ValueError):
    """A key occurs twice within one copy, or is NULL."""


def _q(name: str, alias: str | None = None) -> Column:
    return F.col(f"{alias}.`{name}`" if alias else f"`{name}`")


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is proven small enough to be broadcast.

    The sizes of the source files prove it without a job if they put ``df`` below the
    session's own threshold. Beyond that, its rows and the bytes of their values are
    counted: a few rows with very long texts can be as large as millions of short ones.
    """
    if max_rows <= 0:
        return False
    threshold = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold:
        return True
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    long_values = " + ".join(["0", *(f"coalesce(octet_length(`{c}`), 0)" for c in texts)])
    rows, size = df.agg(F.count(F.lit(1)), F.expr(f"coalesce(sum({16 * len(df.columns)} + {long_values}), 0)")).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Have ``df`` broadcast if it is proven small; larger sides are joined by shuffle."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def partitions_for(rows: int) -> int:
    """How many partitions ``rows`` rows need if each gets about ``PARTITION_ROWS``."""
    return math.ceil(rows / PARTITION_ROWS) or 1


def dealt(df: DataFrame, column: str, parts: int) -> DataFrame:
    """``df`` in ``parts`` partitions by the values of ``column``; as it is if one is enough.

    Adaptive execution sizes partitions by compressed bytes. Numbers compress so well that
    it would put many millions of rows into one task; it leaves these partitions alone.
    """
    return df.repartition(parts, _q(column)) if parts > 1 else df


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row of ``df`` for each value of ``key``, which few rows share.

    Rows are moved first and compared then: where they lie, nearly all keys differ,
    and looking for repeated ones there would only fill memory.
    """
    return dealt(df, key, partitions_for(df.count())).dropDuplicates([key])


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    *,
    suffixes: tuple[str, str] = ("_x", "_y"),
    broadcast_right: bool = False,
    null_safe: bool = True,
) -> DataFrame:
    """Inner equi-join on one shared column, emitted once.

    NULL keys match each other when ``null_safe`` (the flattening joins'
    semantics); repeated keys multiply. Output: left columns in order, then
    right columns without the key.
    """
    if on not in left.columns or on not in right.columns:
        raise KeyError(f"{on} must be a column of both frames")
    if broadcast_right:
        right = broadcast_if_small(right)
    l, r = left.alias("__l"), right.alias("__r")
    cond = _q(on, "__l").eqNullSafe(_q(on, "__r")) if null_safe else _q(on, "__l") == _q(on, "__r")
    joined = l.join(r, cond, "inner")
    right_rest = [c for c in right.columns if c != on]
    left_names = set(left.columns)
    right_names = set(right_rest)
    cols = []
    for c in left.columns:
        name = c + suffixes[0] if (c != on and c in right_names) else c
        cols.append(_q(c, "__l").alias(name))
    for c in right_rest:
        name = c + suffixes[1] if c in left_names else c
        cols.append(_q(c, "__r").alias(name))
    return joined.select(*cols)


@dataclass(frozen=True)
class JoinStep:
    """One step of a flattening chain: join ``right`` on ``on``.

    ``rename`` is applied to the result after the join; ``drop`` names columns
    removed after it (absent names ignored). ``small`` marks a side whose size
    does not grow with the data, so it is broadcast after a size check.
    """

    right: DataFrame
    on: str
    rename: tuple[tuple[str, str], ...] = ()
    drop: tuple[str, ...] = ()
    small: bool = False


def denormalize_chain(base: DataFrame, steps: Sequence[JoinStep]) -> DataFrame:
    """Fold ``inner_join`` over ``steps`` into one lazy plan."""
    out = base
    for step in steps:
        out = inner_join(out, step.right, step.on, broadcast_right=step.small)
        if step.rename:
            names = dict(step.rename)
            out = out.toDF(*[names.get(c, c) for c in out.columns])
        if step.drop:
            gone = set(step.drop)
            out = out.select(*[_q(c) for c in out.columns if c not in gone])
    return out


def _missing_as_null(column: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.nanvl(column, F.lit(None).cast(dtype))
    return column


def _shared(left: DataFrame, right: DataFrame, key: str) -> list[str]:
    if key not in left.columns or key not in right.columns:
        raise KeyError(f"the copies can't be matched: one of them has no column {key}")
    rcols = set(right.columns)
    return [c for c in left.columns if c != key and c in rcols]


def check_unique_keys(left: DataFrame, right: DataFrame, key: str) -> None:
    """One job: raise :class:`DuplicateKeyError` on a NULL or repeated key in either copy."""
    sides = left.select(F.lit("left").alias("side"), _q(key).alias("k")).unionByName(
        right.select(F.lit("right").alias("side"), _q(key).alias("k"))
    )
    per_key = sides.groupBy("side", "k").count()
    bad = (
        per_key.where(F.col("k").isNull() | (F.col("count") > 1))
        .select("side", "k", "count")
        .limit(1)
        .collect()
    )
    if bad:
        side, k, n = bad[0]
        if k is None:
            raise DuplicateKeyError(f"NULL {key} in the {side} copy")
        raise DuplicateKeyError(f"{key} {k} occurs {n} times in the {side} copy")


def validate_copies(left: DataFrame, right: DataFrame, key: str, shared: Sequence[str]) -> None:
    """One job and one shuffle: fail on NULL or repeated keys, then on conflicting cells.

    Both copies are tagged and unioned, grouped by key (with map-side
    combining), so every key's row counts and values meet in one place; a
    final aggregate counts the problems.
    """
    ltypes = dict((f.name, f.dataType) for f in left.schema.fields)
    rtypes = dict((f.name, f.dataType) for f in right.schema.fields)

    def side(df, types, is_left):
        cols = [_q(key).alias("__sl_k"), F.lit(is_left).alias("__sl_left")]
        for i, c in enumerate(shared):
            value = _missing_as_null(_q(c), types[c]).cast("string")
            cols.append((value if is_left else F.lit(None).cast("string")).alias(f"__sl_l{i}"))
            cols.append((F.lit(None).cast("string") if is_left else value).alias(f"__sl_r{i}"))
        return df.select(*cols)

    both = side(left, ltypes, True).unionByName(side(right, rtypes, False))
    per_key = both.groupBy("__sl_k").agg(
        F.count_if(F.col("__sl_left")).alias("__sl_ln"),
        F.count_if(~F.col("__sl_left")).alias("__sl_rn"),
        *[F.max(f"__sl_l{i}").alias(f"__sl_l{i}") for i in range(len(shared))],
        *[F.max(f"__sl_r{i}").alias(f"__sl_r{i}") for i in range(len(shared))],
    )
    checks = per_key.agg(
        F.count_if(F.col("__sl_k").isNull()).alias("null_keys"),
        F.count_if(F.col("__sl_k").isNotNull() & (F.col("__sl_ln") > 1)).alias("left_repeats"),
        F.count_if(F.col("__sl_k").isNotNull() & (F.col("__sl_rn") > 1)).alias("right_repeats"),
        *[
            F.count_if(
                F.col(f"__sl_l{i}").isNotNull() & F.col(f"__sl_r{i}").isNotNull()
                & (F.col(f"__sl_l{i}") != F.col(f"__sl_r{i}"))
            ).alias(f"c{i}")
            for i in range(len(shared))
        ],
    ).collect()[0]
    if checks["null_keys"]:
        raise DuplicateKeyError(f"NULL {key} in a copy")
    for name in ("left", "right"):
        if checks[f"{name}_repeats"]:
            raise DuplicateKeyError(
                f"{checks[name + '_repeats']} values of {key} occur more than once in the {name} copy"
            )
    for i, c in enumerate(shared):
        if checks[f"c{i}"]:
            raise ReconcileConflictError(c, int(checks[f"c{i}"]))


def _pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct left rows inner-joined to distinct right rows on ``key``.

    Copies within one side are exact repeats, so dropping them first keeps
    the join from multiplying them.
    """
    return left.distinct().alias("__l").join(
        right.distinct().alias("__r"), _q(key, "__l") == _q(key, "__r"), "inner"
    )


def _cell_conditions(left: DataFrame, right: DataFrame, columns: Iterable[str]):
    ltypes = dict((f.name, f.dataType) for f in left.schema.fields)
    rtypes = dict((f.name, f.dataType) for f in right.schema.fields)
    for c in columns:
        lv = _missing_as_null(_q(c, "__l"), ltypes[c])
        rv = _missing_as_null(_q(c, "__r"), rtypes[c])
        yield c, lv, rv


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    validate: bool = True,
) -> DataFrame:
    """Merge two copies of an entity into one row per key.

    All keys of both copies and all columns of both: a shared column takes the
    left value, or the right one where the left is NULL (NaN counts as NULL).
    Validation runs before the merged frame is returned: NULL or repeated keys
    raise :class:`DuplicateKeyError`, a cell where both values are present and
    differ raises :class:`ReconcileConflictError` naming the column.
    """
    shared = _shared(left, right, key)
    if validate:
        validate_copies(left, right, key, shared)
    ltypes = dict((f.name, f.dataType) for f in left.schema.fields)
    rtypes = dict((f.name, f.dataType) for f in right.schema.fields)
    l, r = left.alias("__l"), right.alias("__r")
    joined = l.join(r, _q(key, "__l") == _q(key, "__r"), "full_outer")
    cols = [F.coalesce(_q(key, "__l"), _q(key, "__r")).alias(key)]
    shared_set = set(shared)
    for c in left.columns:
        if c == key:
            continue
        if c in shared_set:
            lv = _missing_as_null(_q(c, "__l"), ltypes[c])
            rv = _missing_as_null(_q(c, "__r"), rtypes[c])
            cols.append(F.coalesce(lv, rv).alias(c))
        else:
            cols.append(_q(c, "__l").alias(c))
    for c in right.columns:
        if c != key and c not in shared_set:
            cols.append(_q(c, "__r").alias(c))
    return joined.select(*cols)


def reconcile_conflict_counts(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str] | None = None
) -> dict[str, int]:
    """Conflicting cells per shared column, in one aggregate job."""
    columns = list(columns) if columns is not None else _shared(left, right, key)
    if not columns:
        return {}
    aggs = [
        F.count_if(lv.isNotNull() & rv.isNotNull() & (lv != rv)).alias(c)
        for c, lv, rv in _cell_conditions(left, right, columns)
    ]
    row = _pairs(left, right, key).agg(*aggs).collect()[0]
    return {c: int(row[c] or 0) for c in columns}


def _cells(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str] | None
) -> DataFrame:
    """One row per (key, shared column) of paired rows, with both values as text."""
    columns = list(columns) if columns is not None else _shared(left, right, key)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            lv.cast("string").alias("left_value"),
            rv.cast("string").alias("right_value"),
        )
        for c, lv, rv in _cell_conditions(left, right, columns)
    ]
    return _pairs(left, right, key).select(
        _q(key, "__l").alias(key), F.inline(F.array(*structs))
    )


def reconcile_conflicts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    *,
    value_names: tuple[str, str] = ("left_value", "right_value"),
) -> DataFrame:
    """Cells where both copies hold a value and the values differ exactly.

    One distinct row per (key, column, left value, right value).
    """
    cells = _cells(left, right, key, columns)
    return (
        cells.where(
            F.col("left_value").isNotNull()
            & F.col("right_value").isNotNull()
            & (F.col("left_value") != F.col("right_value"))
        )
        .distinct()
        .toDF(key, "column_name", *value_names)
    )


def reconcile_fills(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    *,
    value_name: str = "right_value",
) -> DataFrame:
    """Cells whose merged value comes from the right copy because the left is NULL."""
    cells = _cells(left, right, key, columns)
    return (
        cells.where(F.col("left_value").isNull() & F.col("right_value").isNotNull())
        .select(key, "column_name", F.col("right_value").alias(value_name))
        .distinct()
    )


def reconcile_coverage(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row: keys in both copies, in one only, filled cells and conflicting cells."""
    columns = list(columns) if columns is not None else _shared(left, right, key)
    lk = left.select(_q(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    rk = right.select(_q(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    keys = lk.withColumn("in_l", F.lit(True)).join(
        rk.withColumn("in_r", F.lit(True)), "k", "full_outer"
    )
    key_counts = keys.select(
        F.explode(
            F.array(
                F.when(F.col("in_l") & F.col("in_r"), F.lit("both")),
                F.when(F.col("in_l") & F.col("in_r").isNull(), F.lit("left_only")),
                F.when(F.col("in_l").isNull() & F.col("in_r"), F.lit("right_only")),
            )
        ).alias("metric")
    )
    cells = _cells(left, right, key, columns).distinct()
    cell_metrics = cells.select(
        F.explode(
            F.array(
                F.when(
                    F.col("left_value").isNull() & F.col("right_value").isNotNull(),
                    F.lit("filled_cells"),
                ),
                F.when(
                    F.col("left_value").isNotNull()
                    & F.col("right_value").isNotNull()
                    & (F.col("left_value") != F.col("right_value")),
                    F.lit("conflicts"),
                ),
            )
        ).alias("metric")
    )
    names = ["both", "left_only", "right_only", "filled_cells", "conflicts"]
    counted = (
        key_counts.unionByName(cell_metrics)
        .where(F.col("metric").isNotNull())
        .groupBy()
        .pivot("metric", names)
        .count()
    )
    return counted.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
