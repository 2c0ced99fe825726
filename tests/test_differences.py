"""Comparison of two copies of a table against a plain comparison of their rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb
import pytest

from helpers import data_dir
from starloom.plans import jobs
from starloom.sources.extract import CHANGED_TABLES

COLUMNS = ["key", "change", "column_name", "old_value", "new_value", "rows"]


def plain_differences(old, new, names, key):
    """The same result from two lists of tuples; values stay as they are."""
    sides = defaultdict(lambda: ([], []))
    at = names.index(key)
    for side, rows in enumerate((set(old) - set(new), set(new) - set(old))):
        for row in rows:
            sides[row[at]][side].append(row)
    found = Counter()
    for k, (gone, added) in sides.items():
        if k is not None and len(gone) == len(added) == 1:
            found.update((k, "changed", n, a, b, 1) for n, a, b in zip(names, gone[0], added[0]) if a != b)
        else:
            found.update((k, change, None, None, None, len(rows)) for change, rows in (("gone", gone), ("new", added)) if rows)
    return found


def test_later_extracts_equal_a_plain_comparison(spark):
    folder, expected = data_dir("sf0.001"), Counter()
    for name, key in CHANGED_TABLES.items():
        old = duckdb.sql(f"FROM '{folder}/{name}.parquet'")
        names, old = old.columns, old.fetchall()
        changes = duckdb.sql(f"FROM '{folder}/{name}_changes.parquet'")
        assert changes.columns == [*names, "REMOVED"]
        changes, at = changes.fetchall(), names.index(key)
        listed = {r[at] for r in changes}
        new = [r for r in old if r[at] not in listed] + [r[:-1] for r in changes if r[-1] != 1]
        expected.update((name, *row) for row in plain_differences(old, new, names, key))
    numeric = {c for c, t in ((r[0], r[1]) for n in CHANGED_TABLES for r in duckdb.sql(f"DESCRIBE FROM '{folder}/{n}.parquet'").fetchall()) if t in ("DOUBLE", "BIGINT")}
    value = lambda column, text: float(text) if text is not None and column in numeric else text
    rows = jobs.compare_extracts(spark, folder).collect()
    found = Counter((r.table_name, r.row_key, r.change, r.column_name, value(r.column_name, r.old_value), value(r.column_name, r.new_value), r.rows) for r in rows)
    assert {r.change for r in rows} == {"gone", "new", "changed"} and found == expected
