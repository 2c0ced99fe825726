"""Data-quality reports over sources and builds, each a single distributed job.

They answer the questions a load raises before it fails: which keys are
missing or repeated, which references point nowhere, which values would not
fit their warehouse type, and which rows an inner join silently drops.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.suffix_types import misfit_condition, suffix_type, value_text
from starloom.operators.joins import dealt, partitions_for


def _q(name: str) -> F.Column:
    return F.col(f"`{name}`")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def business_key_report(sources: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per source: rows, rows with a NULL key, keys on two or more rows, surplus rows.

    ``sources`` maps a source name to (frame, key column). Counting per key is
    an aggregate with map-side combining, so a hot key is reduced in every
    task before the shuffle.
    """
    frames = []
    for name, (df, key) in sources.items():
        per_key = df.groupBy(_q(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.sum("n").alias("row_count"),
                F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("null_keys"),
                F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
                F.sum(F.when(F.col("k").isNotNull(), F.col("n") - 1)).alias("surplus_rows"),
            ).select(
                F.lit(name).alias("source_table"),
                F.lit(key).alias("key_column"),
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in ("row_count", "null_keys", "repeated_keys", "surplus_rows")
                ],
            )
        )
    return _union(frames)


@dataclass(frozen=True)
class Relation:
    """``child.column`` refers to ``parent.parent_column``; ``child_key`` names the child row."""

    child: str
    column: str
    parent: str
    parent_column: str
    child_key: str

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column}"


def orphan_references(
    relations: Sequence[Relation],
    tables: Mapping[str, DataFrame | Sequence[DataFrame]],
) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    One row per relation, child key and missing value, with the number of
    child rows carrying them. A parent given as several frames (copies of one
    table) matches if any copy holds the value. Each child row moves once, to the
    parent keys that it may match. The number of partitions follows the larger
    side, so a task needs no more memory if the tables grow.
    """
    frames = []
    for rel in relations:
        child = tables[rel.child]
        parents = tables[rel.parent]
        parents = [parents] if isinstance(parents, DataFrame) else list(parents)
        keys = _union([p.select(_q(rel.parent_column).alias("__sl_v")) for p in parents])
        keys = keys.where(F.col("__sl_v").isNotNull())
        refs = child.select(
            _q(rel.child_key).cast("long").alias("child_key"),
            _q(rel.column).cast("long").alias("missing_value"),
        ).where(F.col("missing_value").isNotNull())
        parts = partitions_for(max(refs.count(), keys.count()))
        refs, keys = dealt(refs, "missing_value", parts), dealt(keys, "__sl_v", parts)
        orphans = refs.join(keys, refs["missing_value"] == keys["__sl_v"], "left_anti")
        frames.append(
            orphans.groupBy("child_key", "missing_value")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(rel.label).alias("relation"), "child_key", "missing_value", "copies")
        )
    return _union(frames)


def typing_misfits(table: str, frame: DataFrame, key: str | None) -> DataFrame:
    """Every (column, business key, value) of ``frame`` that would not fit its suffix type.

    ``frame`` holds business columns with source types, as a build would load
    them. NULL and NaN never misfit; description text has no limit. Rows without
    a misfit are filtered out before any value is turned into text.
    """
    types = {f.name: f.dataType for f in frame.schema.fields}
    misfits = {
        c: F.coalesce(misfit_condition(_q(c), suffix_type(c), types[c]), F.lit(False)) for c in frame.columns
    }
    cells = [
        F.when(bad, F.struct(F.lit(c).alias("column_name"), value_text(_q(c), types[c]).alias("value")))
        for c, bad in misfits.items()
    ]
    key_col = _q(key).cast("long") if key else F.lit(None).cast("long")
    return (
        frame.where(reduce(or_, misfits.values()))
        .select(key_col.alias("business_key"), F.inline(F.array_compact(F.array(*cells))))
        .select(F.lit(table).alias("table_name"), "column_name", "business_key", "value")
        .distinct()
    )


def dropped_keys(table: str, source: DataFrame, source_key: str, built: DataFrame, built_key: str) -> DataFrame:
    """Distinct source keys that have no row in the built table."""
    keys = source.select(_q(source_key).cast("long").alias("business_key")).where(
        F.col("business_key").isNotNull()
    ).distinct()
    kept = built.select(_q(built_key).cast("long").alias("__sl_k")).where(F.col("__sl_k").isNotNull()).distinct()
    return keys.join(kept, keys["business_key"] == kept["__sl_k"], "left_anti").select(
        F.lit(table).alias("table_name"), "business_key"
    )
