"""Data-quality reports against brute-force answers on small built inputs and the given tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.audits import Relation, business_key_report, orphan_references, typing_misfits
from starloom.operators.hierarchy import chain_tops, team_totals
from starloom.operators.joins import reconcile_coverage
from starloom.plans import jobs
from starloom.plans import tables as T
from starloom.sources.extract import extract_sources


def test_business_key_report_counts_nulls_repeats_and_surplus(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (3,), (3,)], "k long")
    row = business_key_report({"t": (df, "k")}).collect()[0]
    assert (row["row_count"], row["null_keys"], row["repeated_keys"], row["surplus_rows"]) == (8, 2, 2, 3)


def test_orphans_count_copies_and_ignore_null_references(spark):
    child = spark.createDataFrame(
        [(1, 10), (1, 10), (2, 11), (3, None), (4, 99), (5, 98)], "id long, parent long"
    )
    parent_a = spark.createDataFrame([(10,), (98,)], "pid long")
    parent_b = spark.createDataFrame([(11,)], "pid long")
    rel = Relation("child", "parent", "parent", "pid", "id")
    out = orphan_references([rel], {"child": child, "parent": [parent_a, parent_b]}).collect()
    assert [(r["relation"], r["child_key"], r["missing_value"], r["copies"]) for r in out] == [
        ("child.parent", 4, 99, 1)
    ]


def test_orphans_are_found_in_partitions_that_follow_the_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 100)
    child = spark.range(3000).selectExpr("id", "id AS parent")
    found = orphan_references([Relation("child", "parent", "parent", "pid", "id")], {"child": child, "parent": spark.range(1, 2000).toDF("pid")})
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert sorted(r["missing_value"] for r in found.collect()) == [0, *range(2000, 3000)]


def test_typing_misfits_lists_each_bad_value_once(spark):
    df = spark.createDataFrame(
        [(1, "ok", 0.5, 10, 1), (2, "x" * 81, 1.5, 2**40, 2), (2, "x" * 81, float("nan"), None, None)],
        "K_id long, N_name string, M_percentage double, Q_number long, B_bool long",
    )
    out = {(r["column_name"], r["business_key"], r["value"]) for r in typing_misfits("Demo", df, "K_id").collect()}
    assert out == {
        ("N_name", 2, "x" * 81),
        ("M_percentage", 2, "1.5"),
        ("Q_number", 2, str(2**40)),
        ("B_bool", 2, "2"),
    }


def test_typing_misfits_agrees_with_a_python_check_on_the_given_tables(spark, small_dir):
    specs = T.refresh_specs(extract_sources(spark, small_dir))
    limits = {"name": 80, "address": 80, "image": 60, "code": 40, "date": 30, "phone": 30, "char": 1}
    for spec in specs.values():
        expected = set()
        for row in spec.frame.collect():
            for col, value in row.asDict().items():
                kind = col.rsplit("_", 1)[1]
                if value is None or (isinstance(value, float) and value != value):
                    continue
                bad = (kind in limits and len(str(value)) > limits[kind]) or (
                    kind == "percentage" and abs(value) >= 1) or (
                    kind == "money" and abs(value) >= 1e15) or (
                    kind == "number" and (value != int(value) or not -2**31 <= value < 2**31)) or (
                    kind == "bool" and value not in (0, 1))
                if bad:
                    expected.add((col, row[spec.key]))
        got = {(r["column_name"], r["business_key"]) for r in typing_misfits(spec.name, spec.frame, spec.key).collect()}
        assert got == expected, spec.name


def test_coverage_swaps_when_the_copies_swap(spark):
    sales = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (4, None, None)], "k long, v string, w string")
    crm = spark.createDataFrame([(1, "a", "y"), (3, "c", None), (4, "d", None)], "k long, v string, w string")
    one = reconcile_coverage(sales, crm, "k").collect()[0]
    two = reconcile_coverage(crm, sales, "k").collect()[0]
    assert (one["both"], one["left_only"], one["right_only"]) == (2, 1, 1)
    assert (one["filled_cells"], one["conflicts"]) == (2, 0)
    assert (two["left_only"], two["right_only"]) == (one["right_only"], one["left_only"])


def _walk(managers: dict[int, int | None], start: int):
    seen, node, moves = {start}, start, 0
    while True:
        parent = managers[node]
        if parent is None:
            return node, moves, "head"
        if parent not in managers:
            return node, moves, "unknown"
        if parent in seen:
            return None, None, "cycle"
        seen.add(parent)
        node, moves = parent, moves + 1


def test_manager_chains_match_a_walk_on_the_given_staff(spark, small_dir):
    staff = extract_sources(spark, small_dir)["sales_staff"]
    managers = {r[0]: r[1] for r in staff.select("SALES_STAFF_CODE", "MANAGER_CODE").collect()}
    got = {r[0]: (r[1], r[2], r[3]) for r in chain_tops(staff, "SALES_STAFF_CODE", "MANAGER_CODE").collect()}
    assert got == {code: _walk(managers, code) for code in managers}


def test_chains_and_teams_match_a_walk_with_cycles_and_long_chains(spark):
    managers = {i: i - 1 if i else None for i in range(40)}
    managers |= {100: 102, 101: 100, 102: 101, 103: 101, 104: 103, 200: 200, 201: 200, 300: 999, 301: 300}
    rows = [(code, manager, 1, code) for code, manager in managers.items()]
    members = spark.createDataFrame(rows, "code long, manager long, size long, value long")
    tops = {r[0]: (r[1], r[2], r[3]) for r in chain_tops(members, "code", "manager").collect()}
    assert tops == {code: _walk(managers, code) for code in managers}
    teams = {code: set() for code in managers}
    for member in managers:
        above = member
        while above in managers and member not in teams[above]:
            teams[above].add(member)
            above = managers[above]
    got = {r[0]: (r[1], r[2]) for r in team_totals(members, "code", "manager", ["size", "value"]).collect()}
    assert got == {code: (len(team), sum(team)) for code, team in teams.items()}
    assert team_totals(members.limit(0), "code", "manager", ["size", "value"]).collect() == []


def test_dropped_rows_and_dimension_account_for_every_source_key(spark, small_dir):
    src = extract_sources(spark, small_dir)
    dropped = Counter(r["table_name"] for r in jobs.dropped_dimension_rows(spark, small_dir).collect())
    built = {
        "Product": T.product(src).frame.select("PRODUCT_id").distinct().count(),
        "Sales_Staff": T.sales_staff(src).frame.select("SALES_STAFF_id").distinct().count(),
        "Retailer_Contact": T.retailer_contact(src).frame.select("RETAILER_CONTACT_id").distinct().count(),
    }
    sources = {
        "Product": src["product"].select("PRODUCT_NUMBER").distinct().count(),
        "Sales_Staff": src["sales_staff"].select("SALES_STAFF_CODE").distinct().count(),
        "Retailer_Contact": src["retailer_contact"].select("RETAILER_CONTACT_CODE").distinct().count(),
    }
    for name in sources:
        assert built[name] + dropped[name] == sources[name]


def test_transform_plans_have_no_python_and_no_single_partition_window(spark, small_dir):
    src = extract_sources(spark, small_dir)
    for spec in T.refresh_specs(src).values():
        plan = spec.frame._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "Window" not in plan and "CartesianProduct" not in plan
    keyed = jobs.fact_order_details(spark, small_dir)
    assert "EvalPython" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert keyed.where(F.col("SK_PRODUCT_id").isNull()).count() == 0
