"""Operators on small hand-built inputs, including NULLs, NaN, repeats and misfits."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.names import full_name
from starloom.functions.suffix_types import MissingTypeSuffix, UnknownTypeSuffix, suffix_type, typed_column
from starloom.operators.conform import (
    ColumnCountError,
    DuplicateColumnError,
    check_column_count,
    exclude_columns,
    keep_mapped_columns,
    parse_whole_number,
    point_lookup,
    rename_columns,
)
from starloom.operators.hierarchy import chain_tops
from starloom.operators.joins import (
    DuplicateKeyError,
    ReconcileConflictError,
    inner_join,
    reconcile,
    reconcile_conflicts,
)
from starloom.operators.keys import assign_surrogate_key, latest_version
from starloom.operators.links import Link, resolve_links, resolve_surrogate
from starloom.plans.mapping import COLUMN_MAPPING


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# -- reconcile -----------------------------------------------------------------


def test_reconcile_fills_gaps_and_keeps_all_keys(spark):
    left = spark.createDataFrame([(1, "x", "p"), (2, None, "q")], "k long, a string, b string")
    right = spark.createDataFrame([(2, "y", "r"), (3, "z", "s")], "k long, a string, c string")
    out = reconcile(left, right, "k")
    assert out.columns == ["k", "a", "b", "c"]
    assert rows(out, "k", "a", "b", "c") == [(1, "x", "p", None), (2, "y", "q", "r"), (3, "z", None, "s")]


def test_reconcile_conflict_raises_and_is_listed(spark):
    left = spark.createDataFrame([(1, "x")], "k long, a string")
    right = spark.createDataFrame([(1, "y")], "k long, a string")
    with pytest.raises(ReconcileConflictError) as err:
        reconcile(left, right, "k")
    assert err.value.column == "a"
    cells = reconcile_conflicts(left, right, "k").collect()
    assert [tuple(c) for c in cells] == [(1, "a", "x", "y")]


def test_reconcile_missing_key_and_duplicate_key_raise(spark):
    left = spark.createDataFrame([(1, "x"), (1, "x")], "k long, a string")
    right = spark.createDataFrame([(1, "x")], "k long, a string")
    with pytest.raises(KeyError):
        reconcile(left.withColumnRenamed("k", "other"), right, "k")
    with pytest.raises(DuplicateKeyError):
        reconcile(left, right, "k")


def test_reconcile_case_and_space_count_as_differences(spark):
    left = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "k long, a string")
    right = spark.createDataFrame([(1, "ann"), (2, "Bo ")], "k long, a string")
    cells = rows(reconcile_conflicts(left, right, "k"), "k", "column_name")
    assert cells == [(1, "a"), (2, "a")]


def test_reconcile_nan_counts_as_missing(spark):
    left = spark.createDataFrame([(1, float("nan"))], "k long, v double")
    right = spark.createDataFrame([(1, 2.5)], "k long, v double")
    assert rows(reconcile(left, right, "k"), "k", "v") == [(1, 2.5)]


def test_reconcile_is_symmetric_without_conflicts(spark):
    left = spark.createDataFrame([(1, "x", None), (2, None, "q")], "k long, a string, b string")
    right = spark.createDataFrame([(1, None, "p"), (3, "z", None)], "k long, a string, b string")
    one = rows(reconcile(left, right, "k"), "k", "a", "b")
    two = rows(reconcile(right, left, "k"), "k", "a", "b")
    assert one == two


# -- joins ---------------------------------------------------------------------


def test_inner_join_null_keys_match_and_names_get_suffixes(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k long, v string")
    out = inner_join(left, right, "k")
    assert out.columns == ["k", "v_x", "v_y"]
    assert out.count() == 5


# -- conform -------------------------------------------------------------------


def test_rename_rejects_two_columns_with_one_name(spark):
    df = spark.createDataFrame([("a", "b")], "EMAIL string, E_MAIL string")
    with pytest.raises(DuplicateColumnError):
        rename_columns(df, COLUMN_MAPPING)


def test_keep_mapped_drops_unmapped_and_count_check_raises(spark):
    df = spark.createDataFrame([("a", "b", "c")], "FIRST_NAME string, LAST_NAME string, FULL_NAME string")
    kept = keep_mapped_columns(rename_columns(df, COLUMN_MAPPING), COLUMN_MAPPING)
    assert kept.columns == ["FIRST_NAME_name", "LAST_NAME_name"]
    with pytest.raises(ColumnCountError):
        check_column_count(kept, 3, "People")


def test_exclude_columns_ignores_absent_names_unless_strict(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c long, a long, b long")
    assert exclude_columns(df, ["a", "zzz"]).columns == ["c", "b"]
    assert exclude_columns(df, ["a"], sort_names=True).columns == ["b", "c"]
    with pytest.raises(KeyError):
        exclude_columns(df, ["zzz"], strict=True)


def test_point_lookup_reads_text_as_whole_number_and_pushes_filter(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(8, "a"), (9, "b")], "PRODUCT_id long, n string").write.parquet(path)
    df = spark.read.parquet(path)
    out = point_lookup(df, "PRODUCT_id", "8")
    assert rows(out, "PRODUCT_id", "n") == [(8, "a")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(PRODUCT_id), EqualTo(PRODUCT_id,8)]" in plan
    for bad in ["8.5", "eight", ""]:
        with pytest.raises(ValueError):
            parse_whole_number(bad)


# -- names ---------------------------------------------------------------------


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None), ("", " Lee ")], "f string, l string")
    out = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert out == ["Ann Lee", None, "  Lee "]


# -- typing --------------------------------------------------------------------


def test_suffix_errors_are_distinct():
    with pytest.raises(MissingTypeSuffix):
        suffix_type("PLAIN")
    with pytest.raises(UnknownTypeSuffix):
        suffix_type("X_unknown")
    assert suffix_type("PRODUCT_MARGIN_percentage").type_name == "decimal(12,12)"


@pytest.mark.parametrize(
    "name,ddl,value",
    [
        ("M_percentage", "double", 1.0),
        ("N_name", "string", "x" * 81),
        ("K_id", "double", 2.5),
        ("Q_number", "bigint", 2147483648),
        ("Q_number", "double", 1.9),
        ("B_bool", "bigint", 2),
        ("C_char", "string", "FM"),
        ("P_money", "double", 1e16),
    ],
)
def test_misfits_fail_the_job(spark, name, ddl, value):
    df = spark.createDataFrame([(value,)], f"`{name}` {ddl}")
    with pytest.raises(Exception, match="does not fit"):
        df.select(typed_column(name, df.schema[name].dataType)).collect()


def test_nan_and_strings_load_as_given(spark):
    df = spark.createDataFrame(
        [(float("nan"), "None", "O'Neil", 1.0, 1, 0.12345)],
        "A_money double, B_name string, C_name string, D_number double, E_bool bigint, F_percentage double",
    )
    out = df.select(*[typed_column(c, df.schema[c].dataType) for c in df.columns]).collect()[0]
    assert out["A_money"] is None
    assert out["B_name"] == "None" and out["C_name"] == "O'Neil"
    assert out["D_number"] == 1 and out["E_bool"] is True
    assert str(out["F_percentage"]) == "0.123450000000"


def test_text_values_to_numbers(spark):
    df = spark.createDataFrame([("1.0", "12.345678", "true")], "A_number string, B_money string, C_bool string")
    out = df.select(*[typed_column(c, T.StringType()) for c in df.columns]).collect()[0]
    assert out["A_number"] == 1
    assert str(out["B_money"]) == "12.3457"
    assert out["C_bool"] is True


# -- keys ----------------------------------------------------------------------


def test_surrogate_keys_are_dense_ordered_and_independent_of_splitting(spark):
    data = [(k % 7, None if k % 5 == 0 else f"v{k % 3}") for k in range(300)]
    df = spark.createDataFrame(data, "a long, b string")
    expected = sorted(data, key=lambda r: (r[0], (r[1] is not None, r[1] or "")))
    for parts in (1, 3, 11):
        keyed = assign_surrogate_key(df.repartition(parts), ["a", "b"], "SK", num_partitions=parts)
        got = sorted((r["SK"], r["a"], r["b"]) for r in keyed.collect())
        assert [g[0] for g in got] == list(range(1, 301))
        assert [(g[1], g[2]) for g in got] == expected


def test_surrogate_keys_start_where_asked(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "a long")
    keyed = assign_surrogate_key(df, ["a"], "SK", start=4)
    assert rows(keyed, "SK", "a") == [(4, 1), (5, 2), (6, 3)]


def test_a_hot_group_of_copies_is_split(spark):
    df = spark.range(5000).select(F.lit(1).alias("a")).union(spark.createDataFrame([(0,), (2,)], "a long"))
    keyed = assign_surrogate_key(df, ["a"], "SK", num_partitions=8)
    got = sorted((r["SK"], r["a"]) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(1, 5003))
    assert got[0][1] == 0 and got[-1][1] == 2
    sizes = keyed.groupBy(F.spark_partition_id()).count().collect()
    assert max(s["count"] for s in sizes) < 5000


def test_a_small_table_keeps_one_partition(spark):
    keyed = assign_surrogate_key(spark.range(8).select(F.col("id").alias("a")), ["a"], "SK")
    assert keyed.rdd.getNumPartitions() == 1
    assert rows(keyed, "SK", "a") == [(i + 1, i) for i in range(8)]


# -- links ---------------------------------------------------------------------


def test_latest_version_and_link_states(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    dim = spark.createDataFrame([(1, 7, t1), (2, 7, t2), (3, 7, t2)], "SK_id long, id long, Timestamp timestamp_ntz")
    facts = spark.createDataFrame(
        [(1, 7, 0), (2, 7, 1), (3, 9, 0), (4, None, None)], "SK_f long, id long, SK_id long"
    )
    once = resolve_surrogate(facts, "id", dim, "id", dimension_key="SK_id")
    assert rows(once, "SK_f", "SK_id") == [(1, 3), (2, 1), (3, 0), (4, None)]
    twice = resolve_surrogate(once, "id", dim, "id", dimension_key="SK_id")
    assert rows(twice, "SK_f", "SK_id") == rows(once, "SK_f", "SK_id")
    latest = latest_version(dim, "id", "SK_id").collect()
    assert [(r["id"], r["SK_id"]) for r in latest] == [(7, 3)]


def test_self_link_resolves_managers(spark):
    t = dt.datetime(2025, 1, 1)
    staff = spark.createDataFrame(
        [(1, t, 10, None, None), (2, t, 11, 10, 0)],
        "SK_id long, Timestamp timestamp_ntz, id long, manager long, SK_manager long",
    )
    out = resolve_links({"Staff": staff}, [Link("Staff", "manager", None, "id")])["Staff"]
    assert rows(out, "SK_id", "SK_manager") == [(1, None), (2, 1)]


# -- hierarchy -----------------------------------------------------------------


def test_chain_tops_heads_unknowns_and_cycles(spark):
    staff = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)],
        "code long, manager long",
    )
    out = {r["code"]: (r["top_manager_code"], r["depth"], r["chain_end"]) for r in
           chain_tops(staff, "code", "manager").collect()}
    assert out[1] == (1, 0, "head")
    assert out[4] == (1, 3, "head")
    assert out[5] == (5, 0, "unknown")
    assert out[6] == (5, 1, "unknown")
    assert out[7] == (None, None, "cycle") and out[9] == (None, None, "cycle")
    assert out[10] == (None, None, "cycle")


def test_chain_tops_matches_a_walk_on_a_deep_chain(spark):
    n = 200
    data = [(i, None if i == 0 else i - 1) for i in range(n)]
    out = {r["code"]: r["depth"] for r in chain_tops(spark.createDataFrame(data, "code long, manager long"),
                                                     "code", "manager").collect()}
    assert all(out[i] == i for i in range(n))
    assert math.isclose(sum(out.values()), n * (n - 1) / 2)


def test_key_partitions_follow_the_row_count(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    keyed = assign_surrogate_key(df, ["a", "b"], "SK", rows_per_partition=100)
    assert keyed.rdd.getNumPartitions() == 10
    got = sorted((r["SK"], r["a"], r["b"]) for r in keyed.collect())
    assert [g[0] for g in got] == list(range(1, 1001))
    assert [(g[1], g[2]) for g in got] == sorted((b % 37, b) for b in range(1000))


def test_rows_straight_from_files_are_keyed_without_scratch_copies(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.range(3000).select(F.when(F.col("id") > 4, F.col("id") * 7919 % 3001 - 900).alias("a"), (F.col("id") % 3).alias("b"))
    rows.union(rows.limit(40)).repartition(3).write.parquet(path)
    stored = spark.read.parquet(path)
    keyed = assign_surrogate_key(stored, ["a"], "SK", start=5, num_partitions=7)
    assert set(keyed.inputFiles()) == set(stored.inputFiles())
    found = sorted((r.SK, r.a, r.b) for r in keyed.collect())
    in_order = sorted(((r.a, r.b) for r in stored.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert found == [(5 + n, *row) for n, row in enumerate(in_order)]
