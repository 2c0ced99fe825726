"""The loaded tables against rows worked out by hand, from small sources made up for the test."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from starloom.plans import jobs
from starloom.plans import tables as T
from starloom.sources.extract import SOURCE_SCHEMAS, split_sources

LOADED = dt.datetime(2025, 5, 1)

SOURCES = {
    "product_type": [(1, 1, "Tents"), (2, 9, "Type of an unknown line")],
    "code_lookup": [
        ("product_line", 1, "Camping"), ("order_method", 1, "Web"), ("order_method", 2, "Fax"),
        ("sales_territory", 1, "Europe"), ("return_reason", 1, "Damaged"), ("course", 1, "Knots"),
        ("satisfaction_type", 1, "Happy"), ("retailer_type", 1, "Shop"),
    ],
    "product": [
        (11, 1, "2020-01-01", 1.00005, 0.5, "a.png", "EN", "Dome", None),
        (10, 1, None, math.nan, None, None, None, "None", "text"),
        (12, 2, None, 1.0, 0.1, None, None, "dropped with its line", None),
        (13, 7, None, 1.0, 0.1, None, None, "dropped with its type", None),
    ],
    "sales_branch": [(1, "Street 1", None, "Oslo", "", "0001", 47), (2, "Street 2", None, "Rome", None, "0002", 39)],
    "country": [
        (47, "Norway", None, "NO", "Krone", None, None, "sales"),
        (47, None, "Norway", None, None, "no.png", 1, "crm"),
        (39, "Italy", None, "IT", "Euro", None, None, "sales"),
    ],
    "sales_staff": [
        (5, "Ann", "Lee", "Head", "1", 7, None, None, "2019-01-01", 1, None),
        (6, None, "Bo", "Seller", "2", None, None, None, "2019-01-02", 1, 5),
        (7, "Cy", "dropped: no territory", "Seller", "3", None, None, None, "2019-01-03", 2, 5),
    ],
    "retailer_site": [
        (100, 900, "Road 1", None, "Oslo", None, "0001", 47, None, "sales"),
        (100, 900, "Road 1", "None", "Oslo", None, "0001", 47, 1, "crm"),
    ],
    "retailer_contact": [(70, 100, "Di", None, "Buyer", None, "9", "d@x", "F"), (71, 101, "Ed", "no site", "Buyer", None, None, None, "M")],
    "order_header": [
        (502, "Shop", 100, 71, 7, 1, "2024-02-01", 2, None),
        (501, "Shop", 100, 70, 5, 1, "2024-01-01", 1, "junk"),
        (501, "Shop", 100, 70, 5, 1, "2024-01-01", 1, "junk"),
        (503, "Shop", 100, None, None, 1, "2024-03-01", 9, None),
    ],
    "order_details": [
        (3, 501, 10, None, math.nan, 2.0, 1.23455),
        (1, 501, 11, 2, 1.5, 2.0, None),
        (1, 501, 11, 2, 1.5, 2.0, None),
        (2, 999, 12, 0, None, 2.0, math.nan),
    ],
    "returned_item": [(8, "2024-01-05", 1, None, 1), (7, "2024-01-06", 77, 9, None)],
    "sales_target": [(1, 5, 10, "Shop", 900, 2024, 1, 10.0), (2, 99, 12, "Shop", None, 2024, 2, None)],
}


@pytest.fixture(scope="module")
def loaded(spark):
    raw = {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in SOURCES.items()}
    return jobs.load_tables(spark, T.refresh_specs(split_sources(raw)), LOADED)


def _rows(loaded, table, *columns):
    """The table in the order of its keys, which are checked, with the given columns."""
    rows = loaded.read(table).collect()
    rows.sort(key=lambda r: r[0])
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert {r["Timestamp"] for r in rows} <= {LOADED}
    return [tuple(r[c] for c in columns) for r in rows]


def test_products_without_type_or_line_are_dropped_and_costs_rounded(loaded):
    assert _rows(
        loaded, "Product", "PRODUCT_id", "PRODUCT_PRODUCTION_COST_money", "PRODUCT_MARGIN_percentage",
        "PRODUCT_name", "PRODUCT_description", "PRODUCT_TYPE_name", "PRODUCT_LINE_name",
    ) == [
        (10, None, None, "None", "text", "Tents", "Camping"),
        (11, Decimal("1.0001"), Decimal("0.5"), "Dome", None, "Tents", "Camping"),
    ]


def test_staff_and_contacts_take_the_merged_country_and_site(loaded):
    assert _rows(
        loaded, "Sales_Staff", "SALES_STAFF_id", "FIRST_NAME_name", "COUNTRY_name", "CURRENCY_name",
        "FLAG_image", "TERRITORY_name", "REGION_name", "MANAGER_id", "SK_MANAGER_id",
    ) == [
        (5, "Ann", "Norway", "Krone", "no.png", "Europe", "", None, None),
        (6, None, "Norway", "Krone", "no.png", "Europe", "", 5, 0),
    ]
    assert _rows(
        loaded, "Retailer_Contact", "RETAILER_CONTACT_id", "ADDRESS2_address", "ACTIVE_INDICATOR_bool", "SK_RETAILER_id"
    ) == [(70, "None", True, 0)]


def test_orders_keep_repeats_and_link_to_known_staff_and_contacts(loaded):
    assert _rows(
        loaded, "Orders", "ORDER_TABLE_id", "ORDER_METHOD_name", "SALES_STAFF_id", "SK_SALES_STAFF_id", "SK_RETAILER_CONTACT_id"
    ) == [(501, "Web", 5, 1, 1), (501, "Web", 5, 1, 1), (502, "Fax", 7, 0, 0)]


def test_order_lines_load_missing_numbers_as_null(loaded):
    assert _rows(
        loaded, "Order_Details", "ORDER_DETAIL_id", "ORDER_TABLE_id", "QUANTITY_number", "UNIT_COST_money",
        "UNIT_SALE_PRICE_money", "SK_PRODUCT_id",
    ) == [
        (1, 501, 2, Decimal("1.5"), None, 2),
        (1, 501, 2, Decimal("1.5"), None, 2),
        (2, 999, 0, None, None, 0),
        (3, 501, None, None, Decimal("1.2346"), 1),
    ]


def test_returns_targets_and_code_lists(loaded):
    assert _rows(loaded, "Returns", "RETURNS_id", "ORDER_DETAIL_id", "RETURN_REASON_id", "RETURN_QUANTITY_number") == [
        (7, 77, 9, None), (8, 1, None, 1),
    ]
    assert _rows(loaded, "Sales_Target", "TARGET_id", "RETAILER_id", "SK_PRODUCT_id", "SK_SALES_STAFF_id") == [
        (1, 900, 1, 1), (2, None, 0, 0),
    ]
    assert _rows(loaded, "Return_Reason", "RETURN_REASON_id", "RETURN_REASON_description") == [(1, "Damaged")]
    assert _rows(loaded, "Course", "COURSE_id", "COURSE_description") == [(1, "Knots")]
    assert _rows(loaded, "Satisfaction_Type", "SATISFACTION_TYPE_id", "SATISFACTION_TYPE_description") == [(1, "Happy")]


def test_product_1008_is_read_back_whole(spark, small_dir):
    source = spark.read.parquet(f"{small_dir}/product.parquet").where("PRODUCT_NUMBER = 1008").first()
    (row,) = jobs.read_back_product(spark, small_dir, "1008").collect()
    assert (row["PRODUCT_id"], row["PRODUCT_name"], row["PRODUCT_TYPE_id"]) == (
        1008, source["PRODUCT_NAME"], source["PRODUCT_TYPE_CODE"],
    )
    assert row["PRODUCT_description"] == source["DESCRIPTION"]
