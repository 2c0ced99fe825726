"""Every job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from helpers import as_bag, duckdb_rows
from starloom.plans import jobs
from starloom.plans.reference_sql import QUERIES

JOBS = {
    "dim_product": jobs.dim_product,
    "dim_sales_staff": jobs.dim_sales_staff,
    "dim_retailer_contact": jobs.dim_retailer_contact,
    "dim_course": jobs.dim_course,
    "dim_satisfaction_type": jobs.dim_satisfaction_type,
    "dim_return_reason": jobs.dim_return_reason,
    "fact_orders": jobs.fact_orders,
    "fact_order_details": jobs.fact_order_details,
    "fact_returns": jobs.fact_returns,
    "fact_sales_target": jobs.fact_sales_target,
    "fact_sales_target_measured": jobs.fact_sales_target_measured,
    "link_order_details_product": jobs.link_order_details_product,
    "link_orders_sales_staff": jobs.link_orders_sales_staff,
    "link_orders_retailer_contact": jobs.link_orders_retailer_contact,
    "link_sales_target_product": jobs.link_sales_target_product,
    "link_sales_target_sales_staff": jobs.link_sales_target_sales_staff,
    "link_staff_manager": jobs.link_staff_manager,
    "link_against_versions": jobs.link_against_versions,
    "latest_staff_version": jobs.latest_staff_version,
    "append_order_details": jobs.append_order_details,
    "relink_after_dimension_append": jobs.relink_after_dimension_append,
    "full_refresh": jobs.run_full_refresh,
    "full_refresh_restart": jobs.full_refresh_restart,
    "read_back_product": jobs.read_back_product,
    "read_back_order": jobs.read_back_order,
    "order_lines_star": jobs.order_lines_star,
    "resolve_links": jobs.resolve_links,
    "unresolved_link_report": jobs.unresolved_link_report,
    "full_name_staff": jobs.full_name_staff,
    "full_name_contact": jobs.full_name_contact,
    "order_lines_with_headers": jobs.order_lines_with_headers,
    "row_ordinal_orders": jobs.row_ordinal_orders,
    "business_key_check": jobs.business_key_check,
    "orphan_references": jobs.orphan_reference_report,
    "reconcile_country": jobs.reconcile_country,
    "reconcile_retailer_site": jobs.reconcile_retailer_site,
    "retailer_site_conflicts": jobs.retailer_site_conflicts,
    "reconcile_fill_audit": jobs.reconcile_fill_audit,
    "country_conflicts": jobs.country_conflicts,
    "extract_sources": jobs.extract_sources_report,
    "dropped_dimension_rows": jobs.dropped_dimension_rows,
    "rename_columns": jobs.rename_order_columns,
    "keep_mapped_columns": jobs.keep_mapped_order_columns,
    "exclude_columns": jobs.exclude_order_keys,
    "point_lookup": jobs.order_lines_of_order,
    "inner_join": jobs.products_with_types,
    "denormalize_chain": jobs.flattened_products,
    "cast_by_suffix": jobs.typed_order_lines,
    "stamp_load_time": jobs.stamped_returns,
    "init_foreign_keys": jobs.target_foreign_key_slots,
    "assign_surrogate_key": jobs.numbered_returns,
    "read_warehouse": jobs.warehouse_row_counts,
    "sales_by_line_and_month": jobs.sales_by_line_and_month,
    "sales_by_retailer": jobs.sales_by_retailer,
    "team_sales": jobs.team_sales,
}


def test_every_statement_has_a_job():
    assert set(QUERIES) == set(JOBS)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    columns, expected = duckdb_rows(QUERIES[name], small_dir)
    assert df.columns == columns
    assert as_bag(df.collect()) == as_bag(expected)


def test_the_product_read_back_by_default_exists(spark, small_dir):
    columns, (expected,) = duckdb_rows(QUERIES["read_back_product"], small_dir)
    (row,) = jobs.read_back_product(spark, small_dir).collect()
    assert row["PRODUCT_id"] == expected[columns.index("PRODUCT_id")] == 1008
