"""Joins with sides that are too large to broadcast, and what counts as large."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.joins import is_small
from starloom.operators.links import resolve_surrogate


def test_a_few_very_long_rows_are_not_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        narrow = spark.range(20_000).select("id", F.lit("x").alias("text"))
        assert is_small(narrow, max_bytes=1 << 20)
        assert not is_small(narrow, max_rows=19_999)
        assert not is_small(spark.range(20).select(F.repeat(F.lit("é"), 30_000).alias("text")), max_bytes=1 << 20)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_frequent_and_missing_keys_are_spread_over_all_tasks(spark):
    """Half of all rows have one key and a quarter none; no partition of the join gets more than its share."""
    fact = spark.range(40_000).select(
        "id", F.expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL WHEN id % 100 = 3 THEN -1 ELSE id END").alias("K_id")
    ).withColumn("SK_K_id", F.expr("CASE WHEN K_id IS NULL THEN NULL WHEN id % 10 = 0 THEN 5 ELSE 0 END").cast("long"))
    dimension = spark.range(30_000).select((F.col("id") + 1).alias("SK_K_id"), F.current_timestamp().alias("Timestamp"), F.col("id").alias("K_id"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = resolve_surrogate(fact, "K_id", dimension, broadcast_rows=0)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        rows = joined.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 40_000 and len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
    for r in rows:
        own = None if r.K_id is None else 5 if r.id % 10 == 0 else r.K_id + 1 if 0 <= r.K_id < 30_000 else 0
        assert r.SK_K_id == own
