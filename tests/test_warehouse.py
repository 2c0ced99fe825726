"""Loading the warehouse: atomic switching, restarts, appends, relinking, reading back."""

from __future__ import annotations

import datetime as dt

import pytest
from starloom.plans import tables as T
from starloom.sources.extract import extract_sources

DECLARED = {
    "Product", "Sales_Staff", "Satisfaction_Type", "Course", "Retailer_Contact", "Orders",
    "Return_Reason", "Returns", "Order_Details", "Sales_Target",
}


@pytest.fixture(scope="module")
def sources(spark, small_dir):
    return extract_sources(spark, small_dir)


def test_layout_rejects_bad_names_and_a_foreign_key_equal_to_the_own_key(spark):
    from starloom.functions.suffix_types import MissingTypeSuffix, UnknownTypeSuffix
    from starloom.plans.layout import layout_rows

    frame = spark.createDataFrame([(1, "a")], "K_id long, PLAIN string")
    with pytest.raises(MissingTypeSuffix):
        layout_rows(T.TableSpec("Demo", frame, "K_id"))
    frame = spark.createDataFrame([(1, "a")], "K_id long, X_unknown string")
    with pytest.raises(UnknownTypeSuffix):
        layout_rows(T.TableSpec("Demo", frame, "K_id"))
    with pytest.raises(ValueError, match="own key"):
        T.TableSpec("Demo", frame, "K_id", ("K_id",))
    good = spark.createDataFrame([(1, 2, "a")], "K_id long, R_id long, N_name string")
    rows = layout_rows(T.TableSpec("Demo", good, "K_id", ("R_id",)))
    assert [r[2:] for r in rows] == [
        ("SK_K_id", "bigint", None), ("Timestamp", "timestamp_ntz", None), ("K_id", "bigint", None),
        ("R_id", "bigint", None), ("N_name", "string", 80), ("SK_R_id", "bigint", None),
    ]
