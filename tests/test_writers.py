"""Tables with several writers and changing sources, on small made-up tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.operators.links import Link
from starloom.plans.tables import TableSpec
from starloom.session import stored_once
from starloom.sources.extract import UnsettledOverlapError, apply_changes, copies_in_use, sources_of_systems

FIRST, SECOND, THIRD, FOURTH = (dt.datetime(2025, 1, day) for day in (1, 2, 3, 4))
LINKS = [Link("Sale", "ITEM_id", "Item")]


def items(spark, rows):
    return TableSpec("Item", spark.createDataFrame(rows, "ITEM_id long, ITEM_name string"), "ITEM_id")


def sales(spark, rows, extra=""):
    return TableSpec("Sale", spark.createDataFrame(rows, "SALE_id long, ITEM_id long" + extra), "SALE_id", ("ITEM_id",))


def test_changes_replace_all_rows_of_their_keys(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "k long, v string")
    changes = spark.createDataFrame([("A", 1, 0), ("b", 2, 1), ("e", 5, 0)], "v string, k long, REMOVED long")
    assert sorted(map(tuple, apply_changes(table, changes, "k").collect()), key=repr) == [(1, "A"), (3, "c"), (5, "e"), (None, "d")]


def test_one_copy_of_a_table_is_used_whole(spark):
    old, new = (spark.createDataFrame([(n,)], "n long") for n in (1, 2))
    systems = {"sales": {"sales_staff": old, "country": old}, "staff": {"sales_staff": new}, "crm": {"country": new}}
    for order in (systems, dict(reversed(systems.items()))):
        used = sources_of_systems(order)
        assert {name: df.first()[0] for name, df in used.items()} == {"sales_staff": 2, "sales_country": 1, "crm_country": 2}
    assert [pair for pair, use in copies_in_use(systems).items() if not use] == [("sales", "sales_staff")]
    with pytest.raises(UnsettledOverlapError, match="product"):
        copies_in_use({"a": {"product": old}, "b": {"product": new}})


def test_changed_extracts_are_read_where_they_lie(spark, tmp_path):
    spark.range(100).selectExpr("id AS k", "'a' AS v").write.parquet(f"{tmp_path}/table")
    spark.range(3).selectExpr("id AS k", "'b' AS v", "id AS REMOVED").write.parquet(f"{tmp_path}/changes")
    later = apply_changes(spark.read.parquet(f"{tmp_path}/table"), spark.read.parquet(f"{tmp_path}/changes"), "k")
    assert stored_once(later, "later") is later
    assert later.count() == 99
