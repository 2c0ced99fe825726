"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends from the root: at each node every child draws -ln(u) / weight,
where u is a hash of the row's key and the child's name, and the smallest draw
wins. A child so gets rows in proportion to its weight, and a changed weight
moves rows only into or out of the subtree it belongs to: all other draws stay
as they were. A shard added as a region of its own takes rows only into itself.

Everything is a DataFrame expression over the row itself; no row is compared
with another, so hot keys cost nothing beyond their own rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import read_table
from starloom.session import staged

SHARDS = 24
RACK_SHARDS = 4
REGION_SHARDS = 8


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_shards(count: int) -> list[Shard]:
    """Shards 0 to ``count`` - 1 of weight 1, four to a rack and two racks to a region.

    When ``count`` is a multiple of eight, one more shard opens a new region.
    """
    return [
        Shard(n, f"region-{n // REGION_SHARDS}", f"rack-{n // RACK_SHARDS}") for n in range(count)
    ]


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The number of the shard that a row with this key belongs to.

    Null is a key like any other. Shards of weight 0 get no rows; weights below
    0, a repeated shard number or no weight at all are errors.
    """
    if len({s.number for s in shards}) < len(shards):
        raise ValueError("a shard number occurs more than once")
    if any(s.weight < 0 for s in shards) or not any(s.weight for s in shards):
        raise ValueError("shard weights must be 0 or more, and one of them above 0")
    children: dict[str, dict[str, float]] = {}
    for s in shards:
        path = ("", f"/{s.region}", f"/{s.region}/{s.rack}", f"/{s.region}/{s.rack}/{s.number}")
        for parent, child in zip(path, path[1:]):
            below = children.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + s.weight
    tree = F.map_from_arrays(
        F.array(*map(F.lit, children)),
        F.array(*(
            F.array(*(
                F.struct(F.lit(float(weight)).alias("weight"), F.lit(child).alias("child"))
                for child, weight in below.items() if weight or not any(below.values())
            ))
            for below in children.values()
        )),
    )

    def draw(child: Column) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(key, child["child"]), 11)
        return F.struct((-F.log((hashed + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["child"].alias("child"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(tree, node), draw))["child"]
    return F.substring_index(node, "/", -1).cast("int")


def with_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``, each row's position in its shard, gapless from 0.

    ``placed`` is a stored table with columns ``shard``, ``part`` and ``row``,
    where ``part`` splits the rows into parts of bounded size. Only counts per
    shard and part are summed across parts, so no task holds a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (
        placed.withColumn("nth", F.row_number().over(within) - 1)
        .join(starts, ["shard", "part"])
        .withColumn("slot", F.col("start") + F.col("nth"))
        .drop("start", "nth")
    )


def shard_documents(documents: DataFrame, shards: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Place every document by its ``doc_id``, now and after the tree has grown.

    One row per input row: doc_id, size (bytes of the text and 8 more),
    text_crc32, law (``key``: the id and the tree decide), shard, slot and
    grown_shard. A null text has no bytes; rows with equal ids, null included,
    share a shard and get slots of their own. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    return with_slots(staged(placed, "shards")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 24 even shards, with the shard each gets once there are 25."""
    return shard_documents(read_table(spark, folder, "documents"), even_shards(SHARDS), even_shards(SHARDS + 1))
