"""Key generation: dense surrogate keys, load stamps, foreign-key slots, latest versions.

Dense keys without a single-task window
---------------------------------------
``row_number() OVER (ORDER BY ...)`` with no partition sends every row to one
task. Instead:

1. Rows that come straight from files are read again where needed. Others are stored
   once in scratch space, so that their joins are computed a single time. A table that
   fits one partition is sorted there, and a row's position gives its key.
2. If the first order column is a whole number, its values are cut into many equal
   intervals, and the rows of each are counted. Neighbouring intervals make up
   partitions of about equal size, whose offsets follow from the counts. The rows
   move once, and the key is offset + position.
3. If rows crowd into a few intervals, or the column is of another type, the rows are
   range-partitioned and sorted on all order columns. ``monotonically_increasing_id()``
   tells exact copies apart, so a hot group of copies is spread over many partitions
   instead of landing in one task. The rows are then stored once more, which fixes
   the layout, and counted per partition.

The number of partitions follows the row count and is explicit, so adaptive execution
cannot merge them.

The result is dense, unique, and the same however the input was split.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starloom.session import staged, stored_once

#: Intervals of the first order column for each partition.
_INTERVALS = 32
_FEWEST_ROWS = 20_000
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def assign_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    *,
    start: int = 1,
    first: bool = True,
    num_partitions: int | None = None,
    rows_per_partition: int = 1_000_000,
) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... ascending by ``order_by``, nulls first.

    Text compares by code point. Rows equal in every ``order_by`` column are
    numbered in the order of the remaining columns; exact copies get
    consecutive numbers. The new column comes first when ``first``, else
    last. Without ``num_partitions`` the number of rows decides:
    partitions hold at most about ``rows_per_partition`` rows, and smaller tables
    use up to ``spark.sql.shuffle.partitions`` partitions of at least
    ``_FEWEST_ROWS`` rows, so a small table stays one file. The returned frame
    may read scratch tables written by this call.
    """
    spark = df.sparkSession
    columns = list(df.columns)
    others = [c for c in columns if c not in set(order_by)]
    tie, pos = "__sl_tie", "__sl_pos"
    stored = stored_once(df, "keys")
    whole = bool(order_by) and isinstance(df.schema[order_by[0]].dataType, IntegralType)
    lead = _q(order_by[0]) if whole else F.lit(None).cast("long")
    rows, low, high = stored.agg(F.count(F.lit(1)), F.min(lead), F.max(lead)).first()
    if num_partitions:
        parts = int(num_partitions)
    else:
        usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
        parts = max(1, min(usual, rows // _FEWEST_ROWS), math.ceil(rows / max(1, rows_per_partition)))
    sort_cols = [_q(c).asc_nulls_first() for c in [*order_by, *others]]
    rest = [_q(c) for c in columns]
    if parts == 1:
        keyed = stored.coalesce(1).sortWithinPartitions(*sort_cols).withColumn(name, F.monotonically_increasing_id() + start)
        return keyed.select(_q(name), *rest) if first else keyed.select(*rest, _q(name))
    placed = _placed_by_interval(stored, lead, low, high, rows, parts, start) if low is not None and low < high else None
    if placed is not None:
        position = F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))
        keyed = placed.sortWithinPartitions(*sort_cols).withColumn(name, F.col("__sl_offset") + position)
        return keyed.select(_q(name), *rest) if first else keyed.select(*rest, _q(name))
    sort_cols.append(F.col(tie).asc())
    ranged = (
        stored.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(pos, F.monotonically_increasing_id())
        .drop(tie)
    )
    fixed = staged(ranged, "keys")
    part = F.shiftright(F.col(pos), _POSITION_BITS)
    counts = fixed.groupBy(part.alias("part")).count().collect()
    offsets = []
    running = start
    for row in sorted(counts, key=lambda r: r["part"]):
        offsets.append((int(row["part"]), running))
        running += int(row["count"])
    offset_df = spark.createDataFrame(offsets, "__sl_part long, __sl_offset long")
    keyed = fixed.join(
        F.broadcast(offset_df), part == F.col("__sl_part"), "inner"
    ).withColumn(name, F.col("__sl_offset") + F.col(pos).bitwiseAND(F.lit(_POSITION_MASK)))
    return keyed.select(_q(name), *rest) if first else keyed.select(*rest, _q(name))


def _placed_by_interval(df: DataFrame, lead: Column, low: int, high: int, rows: int, parts: int, start: int) -> DataFrame | None:
    """``df`` in ``parts`` partitions ascending by ``lead``, with ``__sl_offset``, the key of each partition's first row.

    None if some partition would get more than twice its share.
    """
    ends = (F.lit(float(low)), F.lit(float(high)), F.lit(_INTERVALS * parts))
    interval = F.coalesce(F.width_bucket(lead.cast("double"), *ends), F.lit(0)).cast("int")
    counts = dict(df.groupBy(interval.alias("interval")).count().collect())
    part_of, held, before = [], [0] * parts, 0
    for n in range(_INTERVALS * parts + 2):
        part_of.append(min(parts - 1, before * parts // rows))
        held[part_of[-1]] += counts.get(n, 0)
        before += counts.get(n, 0)
    if max(held) > 2 * math.ceil(rows / parts):
        return None
    offsets = [start + sum(held[:n]) for n in range(parts)]
    looked_up = lambda values, at, kind: F.get(F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>"), at)
    placed = df.withColumn("__sl_part", looked_up(part_of, interval, "int")).repartitionById(parts, F.col("__sl_part"))
    return placed.withColumn("__sl_offset", looked_up(offsets, F.col("__sl_part"), "bigint"))


def row_ordinal(
    df: DataFrame, order_by: Sequence[str], name: str = "SURROGATE_KEY"
) -> DataFrame:
    """A 0-based, dense position ascending by ``order_by`` (nulls first)."""
    return assign_surrogate_key(df, order_by, name, start=0, first=True)


def load_time_literal(load_ts: _dt.datetime | str) -> Column:
    """The load time as a ``timestamp_ntz`` literal, independent of the session zone."""
    if isinstance(load_ts, _dt.datetime):
        text = load_ts.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = str(load_ts)
    return F.lit(text).cast("timestamp_ntz")


def stamp_load_time(df: DataFrame, load_ts: _dt.datetime | str, name: str = "Timestamp") -> DataFrame:
    """Add the batch's load time as column ``name``; one value for every row."""
    return df.withColumn(name, load_time_literal(load_ts))


def init_foreign_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``SK_<column>`` per foreign key: 0 where the business key is present, else NULL."""
    out = df
    for c in columns:
        out = out.withColumn(f"SK_{c}", F.when(_q(c).isNotNull(), F.lit(0).cast("long")))
    return out


def latest_version(
    dim: DataFrame,
    key: str,
    surrogate: str,
    *,
    timestamp: str = "Timestamp",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The newest row per business key: latest ``timestamp``, then highest ``surrogate``.

    An aggregate with map-side combining rather than a window, so a key that
    holds a large share of the rows is reduced in every task before the
    shuffle. NULL keys are left out. Output: ``key``, ``surrogate``,
    ``timestamp`` and any ``keep`` columns of the chosen row.
    """
    fields = [timestamp, surrogate, *[c for c in keep if c not in (timestamp, surrogate)]]
    best = F.max(F.struct(*[_q(c).alias(c) for c in fields])).alias("__sl_best")
    return (
        dim.where(_q(key).isNotNull())
        .groupBy(_q(key).alias(key))
        .agg(best)
        .select(_q(key), *[F.col(f"__sl_best.`{c}`").alias(c) for c in fields])
    )
