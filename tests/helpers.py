"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path


def data_dir(scale: str) -> str:
    """Folder of the given tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1``)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def as_bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in tuple(r)) for r in rows)


def duckdb_rows(sql: str, folder: str, tables=None):
    import duckdb

    con = duckdb.connect()
    names = tables or [
        "order_details", "order_header", "returned_item", "sales_target", "product", "product_type",
        "sales_staff", "sales_branch", "country", "retailer_site", "retailer_contact", "code_lookup",
    ]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()
