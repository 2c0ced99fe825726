"""Each analysis against the same question asked in SQL."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from helpers import as_bag, data_dir, duckdb_rows
from starloom.operators import joins
from starloom.plans import analysis

JOBS = {
    analysis.target_attainment: analysis.TARGET_ATTAINMENT_SQL,
    analysis.returns_by_product_and_reason: analysis.RETURNS_BY_PRODUCT_AND_REASON_SQL,
    analysis.products_bought_together: analysis.PRODUCTS_BOUGHT_TOGETHER_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_equals_the_sql(spark, job):
    folder = data_dir("sf0.001")
    found = job(spark, folder)
    columns, expected = duckdb_rows(JOBS[job], folder)
    assert found.columns == columns
    rows = found.collect()
    assert len(rows) > 50 and as_bag(rows) == as_bag(expected)


def test_repeated_keys_are_dropped_in_partitions_that_follow_the_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 1000)
    rows = spark.range(20_000).selectExpr("id % 15000 AS code", "id % 15000 + 1 AS value")
    once = joins.once_per_key(rows, "code")
    assert once.select(F.spark_partition_id()).distinct().count() == 20
    assert sorted(map(tuple, once.collect())) == [(n, n + 1) for n in range(15_000)]
