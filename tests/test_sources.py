"""Source readers: schema checks, system split and CSV extracts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import as_bag
from starloom.plans.tables import refresh_specs
from starloom.sources.csv import CSV_SCHEMAS, scan_csv
from starloom.sources.extract import (
    SourceSchemaError,
    extract_report,
    extract_sources,
    raw_tables,
    read_table,
)


def test_declared_schema_is_enforced(spark, tmp_path):
    bad = str(tmp_path / "code_lookup.parquet")
    spark.createDataFrame([("course", "1", "x")], "LOOKUP_NAME string, CODE string, LABEL_EN string").write.parquet(bad)
    with pytest.raises(SourceSchemaError, match="CODE is string"):
        read_table(spark, bad, "code_lookup")
    missing = str(tmp_path / "missing.parquet")
    spark.createDataFrame([("course", 1)], "LOOKUP_NAME string, CODE long").write.parquet(missing)
    with pytest.raises(SourceSchemaError, match="LABEL_EN is missing"):
        read_table(spark, missing, "code_lookup")


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    folder = str(tmp_path / "code lookup.parquet")
    spark.createDataFrame([("course", 1, "x")], "LOOKUP_NAME string, CODE long, LABEL_EN string").write.parquet(folder)
    spark.createDataFrame([("course", 2, "y")], "LOOKUP_NAME string, CODE long, LABEL_EN string").write.mode("append").parquet(folder)
    assert read_table(spark, folder, "code_lookup").count() == 2
    spark.createDataFrame([("course", 3)], "LOOKUP_NAME string, CODE long").write.mode("append").parquet(folder)
    with pytest.raises(SourceSchemaError, match=r"code_lookup.*LABEL_EN is missing"):
        read_table(spark, folder, "code_lookup")


def test_layout_questions_start_no_job_over_the_sources(spark, small_dir):
    sources = extract_sources(spark, small_dir).without_rows()
    spark.sparkContext.setJobGroup("layout", "table layouts from names and types")
    try:
        specs = refresh_specs(sources, validate=False)
        assert specs["Product"].frame.columns
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("layout")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_copies_stay_apart_and_the_filter_reaches_the_scan(spark, small_dir):
    src = extract_sources(spark, small_dir)
    sales, crm = src["sales_country"], src["crm_country"]
    assert sales.columns == ["COUNTRY_CODE", "COUNTRY", "LANGUAGE", "CURRENCY_NAME"]
    assert crm.columns == ["COUNTRY_CODE", "COUNTRY_EN", "FLAG_IMAGE", "SALES_TERRITORY_CODE"]
    plan = crm._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(SOURCE_SYSTEM,crm)" in plan
    assert src["course"].columns == ["COURSE_CODE", "COURSE_DESCRIPTION"]


def test_extract_report_lists_every_list_and_copy(spark, small_dir):
    report = {r[0]: r[1] for r in extract_report(raw_tables(spark, small_dir)).collect()}
    for name in ["sales_country", "crm_country", "sales_retailer_site", "crm_retailer_site",
                 "course", "retailer_type", "order_details"]:
        assert name in report
    assert report["sales_country"] + report["crm_country"] == spark.read.parquet(f"{small_dir}/country.parquet").count()


def test_csv_declared_and_inferred_types_agree(spark, tmp_path):
    path = str(tmp_path / "forecast")
    spark.createDataFrame(
        [(1001, 2024, 1, 50), (1002, 2024, 2, None)],
        "PRODUCT_NUMBER long, YEAR long, MONTH long, EXPECTED_VOLUME long",
    ).coalesce(1).write.option("header", True).csv(path)
    declared = scan_csv(spark, path, CSV_SCHEMAS["sales_forecast"])
    inferred = scan_csv(spark, path)
    assert declared.columns == inferred.columns
    assert as_bag(declared.collect()) == as_bag(inferred.select(
        *[F.col(c).cast("long") for c in inferred.columns]).collect())
