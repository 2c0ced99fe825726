"""Questions to the loaded star move its order lines once, and only with what they need."""

from __future__ import annotations

import re

import pytest

from starloom.plans import jobs


class SmallStar:
    """A loaded warehouse of three small made-up tables."""

    def __init__(self, spark):
        self.tables = {
            "Order_Details": spark.createDataFrame(
                [(1, 10, 7, 1, 2, 5.0), (2, 10, 7, 1, 2, 5.0), (3, 11, 7, 2, 1, 3.0), (4, 12, 9, 0, 1, 3.0)],
                "SK_ORDER_DETAIL_id long, ORDER_DETAIL_id long, ORDER_TABLE_id long, SK_PRODUCT_id long, QUANTITY_number long, UNIT_SALE_PRICE_money double",
            ),
            "Product": spark.createDataFrame([(1, "axe", "tools"), (2, "bag", "packs")], "SK_PRODUCT_id long, PRODUCT_name string, PRODUCT_LINE_name string"),
            "Orders": spark.createDataFrame([(7, "2024-05-01", 3)], "ORDER_TABLE_id long, ORDER_DATE_date string, SK_SALES_STAFF_id long"),
        }

    def read(self, name):
        return self.tables[name]


@pytest.fixture
def star(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_refreshed", lambda *_: SmallStar(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_product_names_do_not_move_with_the_lines(spark, star):
    lines = jobs.order_lines_star(spark, "")
    joins = re.findall(r"Join Inner, \((\w+)#", lines._jdf.queryExecution().optimizedPlan().toString())
    assert joins == ["SK_PRODUCT_id", "ORDER_TABLE_id"]  # the last join is printed first
    assert sorted((r.SK_ORDER_DETAIL_id, r.PRODUCT_name, r.ORDER_DATE_date) for r in lines.collect()) == [
        (1, "axe", "2024-05-01"), (2, "axe", "2024-05-01"), (3, "bag", "2024-05-01"),
    ]


def test_repeated_lines_are_dropped_where_they_meet_their_order(spark, star):
    sales = jobs.sales_by_line_and_month(spark, "")
    assert not re.search(r"hashpartitioning\([^)]*ORDER_DETAIL_id", sales._jdf.queryExecution().executedPlan().toString())
    assert sorted((r.PRODUCT_LINE_name, r.order_month, r.order_lines, float(r.sales_value)) for r in sales.collect()) == [
        ("packs", "2024-05", 1, 3.0), ("tools", "2024-05", 1, 10.0),
    ]
