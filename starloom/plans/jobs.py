"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

A source folder holds one Parquet file per source table (``<name>.parquet``).
Jobs that load the warehouse write into ``target`` when given, else into a
fresh folder under the session's checkpoint folder, and return what they
read back from it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.names import full_name
from starloom.operators.audits import (
    Relation,
    business_key_report,
    dropped_keys,
    orphan_references,
    typing_misfits,
)
from starloom.operators.conform import parse_whole_number, point_lookup
from starloom.operators.differences import differences
from starloom.operators.hierarchy import chain_tops, team_totals
from starloom.operators.joins import (
    broadcast_if_small,
    inner_join,
    once_per_key,
    reconcile_conflicts,
    reconcile_coverage,
    reconcile_fills,
)
from starloom.operators.keys import latest_version, load_time_literal, row_ordinal
from starloom.operators.links import Link
from starloom.plans import tables as T
from starloom.plans.changes import compared_with, keys_and_links, load_changes
from starloom.plans.layout import DEFAULT_LOAD_TS, LAYOUT_SCHEMA, layout_rows
from starloom.plans.mapping import COLUMN_MAPPING
from starloom.plans.refresh import (
    append_rows,
    full_refresh,
    link_report,
    load_specs,
    relink,
    new_run_id,
    unresolved_rows,
    RefreshStopped,
)
from starloom.session import checkpoint_dir, scratch_path
from starloom.sources.extract import (
    CHANGED_TABLES,
    SOURCE_SCHEMAS,
    Sources,
    extract_later_sources,
    extract_report,
    extract_sources,
    later_raw_tables,
    raw_tables,
)
from starloom.sources.warehouse import Warehouse

# A later load time for jobs that load a table twice.
SECOND_LOAD_TS = _dt.datetime(2025, 1, 2, 0, 0, 0)


def _warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or scratch_path(spark, "warehouse"))


def load_tables(
    spark: SparkSession,
    specs: dict[str, T.TableSpec],
    load_ts=DEFAULT_LOAD_TS,
    *,
    target: str | None = None,
    links: Sequence[Link] = T.DEFAULT_LINKS,
) -> Warehouse:
    """Write ``specs`` (dimensions first) with the links among them, and switch them."""
    wh = _warehouse(spark, target)
    table_links = [l for l in links if l.table in specs and l.target_table in specs]
    written = load_specs(wh, specs, load_ts, new_run_id("load"), links=table_links)
    wh.publish_all(written)
    return wh


def _one_table(spark, spec: T.TableSpec, load_ts, target) -> DataFrame:
    return load_tables(spark, {spec.name: spec}, load_ts, target=target).read(spec.name)


# -- dimensions ---------------------------------------------------------------


def dim_product(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Product dimension: products with type and line, typed, keyed and stamped."""
    return _one_table(spark, T.product(extract_sources(spark, source_dir)), load_ts, target)


def dim_sales_staff(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Sales-staff dimension with branch, reconciled country and territory."""
    return _one_table(spark, T.sales_staff(extract_sources(spark, source_dir)), load_ts, target)


def dim_retailer_contact(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Retailer-contact dimension with reconciled site, country and territory."""
    return _one_table(spark, T.retailer_contact(extract_sources(spark, source_dir)), load_ts, target)


def dim_satisfaction_type(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Satisfaction-type dimension from its code list."""
    return _one_table(spark, T.satisfaction_type(extract_sources(spark, source_dir)), load_ts, target)


def dim_course(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Course dimension from its code list."""
    return _one_table(spark, T.course(extract_sources(spark, source_dir)), load_ts, target)


def dim_return_reason(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Return-reason dimension from its code list."""
    return _one_table(spark, T.return_reason(extract_sources(spark, source_dir)), load_ts, target)


def build_retailer(spark: SparkSession, sources: Sources, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Retailer dimension from retailer, headquarters, type, segment, country, territory."""
    return _one_table(spark, T.retailer(sources), load_ts, target)


def build_keyless_fact(spark: SparkSession, spec: T.TableSpec, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """A fact without a business key (training, satisfaction), numbered by all columns."""
    return _one_table(spark, spec, load_ts, target)


# -- facts -------------------------------------------------------------------


def _facts(spark, source_dir, names, load_ts, target, *, fact=None) -> Warehouse:
    """Load the named tables (dimensions first) with the links among them."""
    src = extract_sources(spark, source_dir)
    needs_country = {"Sales_Staff", "Retailer_Contact"} & set(names)
    country = T.reconciled_country(src) if needs_country else None
    builders = {
        "Product": lambda: T.product(src),
        "Sales_Staff": lambda: T.sales_staff(src, country=country),
        "Retailer_Contact": lambda: T.retailer_contact(src, country=country),
        "Orders": lambda: T.orders(src),
        "Order_Details": lambda: T.order_details(src),
        "Returns": lambda: T.returns(src),
        "Sales_Target": lambda: (fact or T.sales_target)(src),
    }
    return load_tables(spark, {n: builders[n]() for n in names}, load_ts, target=target)


def fact_orders(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Orders fact linked to sales staff and retailer contacts."""
    wh = _facts(spark, source_dir, ["Sales_Staff", "Retailer_Contact", "Orders"], load_ts, target)
    return wh.read("Orders")


def fact_order_details(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Order-line fact linked to the product dimension."""
    wh = _facts(spark, source_dir, ["Product", "Order_Details"], load_ts, target)
    return wh.read("Order_Details")


def fact_returns(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Returns fact, without links."""
    wh = _facts(spark, source_dir, ["Returns"], load_ts, target)
    return wh.read("Returns")


def fact_sales_target(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Sales-target fact linked to products and sales staff."""
    wh = _facts(spark, source_dir, ["Product", "Sales_Staff", "Sales_Target"], load_ts, target)
    return wh.read("Sales_Target")


def fact_sales_target_measured(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Sales-target fact keeping year, period and amount via an extended mapping."""
    wh = _facts(
        spark, source_dir, ["Product", "Sales_Staff", "Sales_Target"], load_ts, target,
        fact=T.sales_target_measured,
    )
    return wh.read("Sales_Target")


# -- links -------------------------------------------------------------------


def _link_view(df: DataFrame, column: str) -> DataFrame:
    return df.select(df.columns[0], column, f"SK_{column}")


def link_order_details_product(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Each order line's product key resolved against the product dimension."""
    return _link_view(fact_order_details(spark, source_dir, **kw), "PRODUCT_id")


def link_orders_sales_staff(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Each order's sales-staff key resolved against the staff dimension."""
    wh = _facts(spark, source_dir, ["Sales_Staff", "Orders"], kw.get("load_ts", DEFAULT_LOAD_TS), kw.get("target"))
    return _link_view(wh.read("Orders"), "SALES_STAFF_id")


def link_orders_retailer_contact(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Each order's retailer-contact key resolved against the contact dimension."""
    wh = _facts(spark, source_dir, ["Retailer_Contact", "Orders"], kw.get("load_ts", DEFAULT_LOAD_TS), kw.get("target"))
    return _link_view(wh.read("Orders"), "RETAILER_CONTACT_id")


def link_sales_target_product(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Each sales target's product key resolved against the product dimension."""
    wh = _facts(spark, source_dir, ["Product", "Sales_Target"], kw.get("load_ts", DEFAULT_LOAD_TS), kw.get("target"))
    return _link_view(wh.read("Sales_Target"), "PRODUCT_id")


def link_sales_target_sales_staff(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """Each sales target's sales-staff key resolved against the staff dimension."""
    wh = _facts(spark, source_dir, ["Sales_Staff", "Sales_Target"], kw.get("load_ts", DEFAULT_LOAD_TS), kw.get("target"))
    return _link_view(wh.read("Sales_Target"), "SALES_STAFF_id")


def link_staff_manager(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Each sales person's manager key resolved by a self-link of the staff dimension."""
    wh = load_tables(
        spark, {"Sales_Staff": T.sales_staff(extract_sources(spark, source_dir))}, load_ts, target=target
    )
    relink(wh, [T.MANAGER_LINK])
    return _link_view(wh.read("Sales_Staff"), "MANAGER_id")


def link_contact_retailer_from(
    spark: SparkSession, sources: Sources, *, load_ts=DEFAULT_LOAD_TS, target=None
) -> DataFrame:
    """Each retailer contact's retailer key resolved against the retailer dimension."""
    country = T.reconciled_country(sources)
    specs = {
        "Retailer": T.retailer(sources, country=country),
        "Retailer_Contact": T.retailer_contact(sources, country=country),
    }
    wh = load_tables(spark, specs, load_ts, target=target, links=[T.CONTACT_RETAILER_LINK])
    return _link_view(wh.read("Retailer_Contact"), "RETAILER_id")


def link_against_versions(spark: SparkSession, source_dir: str, *, target=None) -> DataFrame:
    """Order-line product keys resolved against a product dimension holding two loads."""
    src = extract_sources(spark, source_dir)
    wh = load_tables(spark, {"Product": T.product(src)}, DEFAULT_LOAD_TS, target=target)
    append_rows(wh, T.product(src), SECOND_LOAD_TS)
    lines = load_tables(spark, {"Order_Details": T.order_details(src)}, DEFAULT_LOAD_TS, target=wh.root)
    relink(lines, T.ORDER_DETAIL_LINKS)
    return _link_view(lines.read("Order_Details"), "PRODUCT_id")


# -- versions ----------------------------------------------------------------


def latest_staff_version(spark: SparkSession, source_dir: str, *, target=None) -> DataFrame:
    """The newest version of each sales person from a staff table holding two loads."""
    src = extract_sources(spark, source_dir)
    wh = load_tables(spark, {"Sales_Staff": T.sales_staff(src)}, DEFAULT_LOAD_TS, target=target)
    append_rows(wh, T.sales_staff(src), SECOND_LOAD_TS)
    return latest_version(wh.read("Sales_Staff"), "SALES_STAFF_id", "SK_SALES_STAFF_id").select(
        "SALES_STAFF_id", "SK_SALES_STAFF_id", "Timestamp"
    )


def append_order_details(spark: SparkSession, source_dir: str, *, target=None) -> DataFrame:
    """Order_Details loaded, then the whole extract appended again with continued keys."""
    src = extract_sources(spark, source_dir)
    wh = load_tables(
        spark, {"Product": T.product(src), "Order_Details": T.order_details(src)},
        DEFAULT_LOAD_TS, target=target,
    )
    append_rows(wh, T.order_details(src), SECOND_LOAD_TS, links=T.ORDER_DETAIL_LINKS)
    return wh.read("Order_Details")


def relink_after_dimension_append(spark: SparkSession, source_dir: str, *, target=None) -> DataFrame:
    """Orders' staff link resolved again after a second staff load is appended."""
    wh = _warehouse(spark, target)
    src = extract_sources(spark, source_dir)
    full_refresh(spark, src, wh.root, DEFAULT_LOAD_TS)
    append_rows(wh, T.sales_staff(src), SECOND_LOAD_TS)
    relink(wh, [T.ORDER_LINKS[0]])
    return _link_view(wh.read("Orders"), "SALES_STAFF_id")


# -- refresh and read-back ---------------------------------------------------


def run_full_refresh(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Rebuild the warehouse; one row per written table with its row count."""
    wh = _warehouse(spark, target)
    return full_refresh(spark, extract_sources(spark, source_dir), wh.root, load_ts)


def full_refresh_restart(
    spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None, stop_after: int = 4
) -> DataFrame:
    """A refresh stopped after ``stop_after`` tables, then started again to completion."""
    wh = _warehouse(spark, target)
    src = extract_sources(spark, source_dir)
    try:
        full_refresh(spark, src, wh.root, load_ts, stop_after=stop_after)
    except RefreshStopped:
        pass
    return full_refresh(spark, extract_sources(spark, source_dir), wh.root, load_ts)


def _refreshed(spark, source_dir, load_ts, target) -> Warehouse:
    wh = _warehouse(spark, target)
    full_refresh(spark, extract_sources(spark, source_dir), wh.root, load_ts)
    return wh


def list_warehouse_tables(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """The tables present after a full refresh."""
    wh = _refreshed(spark, source_dir, load_ts, target)
    return spark.createDataFrame([(n,) for n in wh.tables()], "table_name string")


def read_back_product(
    spark: SparkSession, source_dir: str, key: str = "1008", *, load_ts=DEFAULT_LOAD_TS, target=None
) -> DataFrame:
    """After loading Product, read it back by name (any case) and return product ``key``."""
    number = parse_whole_number(key)
    wh = load_tables(spark, {"Product": T.product(extract_sources(spark, source_dir))}, load_ts, target=target)
    return point_lookup(wh.read("PRODUCT"), "PRODUCT_id", number)


def read_back_order(
    spark: SparkSession, source_dir: str, key: str = "100008", *, load_ts=DEFAULT_LOAD_TS, target=None
) -> DataFrame:
    """After a full refresh, read Orders back by name (any case) and return order ``key``."""
    number = parse_whole_number(key)
    wh = _refreshed(spark, source_dir, load_ts, target)
    return point_lookup(wh.read("orders"), "ORDER_TABLE_id", number)


def order_lines_star(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Linked order lines with their order's date and staff key and product's name and line."""
    wh = _refreshed(spark, source_dir, load_ts, target)
    lines = wh.read("Order_Details").where(F.col("SK_PRODUCT_id") > 0)
    products = broadcast_if_small(
        wh.read("Product").select("SK_PRODUCT_id", "PRODUCT_name", "PRODUCT_LINE_name")
    )
    orders = wh.read("Orders").select(
        F.col("ORDER_TABLE_id").alias("__o_id"), "ORDER_DATE_date", "SK_SALES_STAFF_id"
    )
    # Names are added last, so that they needn't move with the lines to their orders.
    joined = lines.join(orders, lines["ORDER_TABLE_id"] == orders["__o_id"]).join(products, "SK_PRODUCT_id")
    return joined.select(
        "SK_ORDER_DETAIL_id", "ORDER_TABLE_id", "ORDER_DATE_date", "SK_SALES_STAFF_id",
        "PRODUCT_name", "PRODUCT_LINE_name", "QUANTITY_number", "UNIT_SALE_PRICE_money",
    )


def resolve_links(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """The declared links applied to the refreshed warehouse, with counts per link."""
    wh = _refreshed(spark, source_dir, load_ts, target)
    relink(wh, T.DEFAULT_LINKS)
    return link_report(wh, T.DEFAULT_LINKS)


def unresolved_link_report(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Every fact row whose declared link found no dimension row."""
    wh = _refreshed(spark, source_dir, load_ts, target)
    return unresolved_rows(wh, T.DEFAULT_LINKS)


# -- checks and reports ------------------------------------------------------


def warehouse_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed layout of every refresh table, from names only."""
    specs = T.refresh_specs(extract_sources(spark, source_dir).without_rows(), validate=False)
    rows = [r for spec in specs.values() for r in layout_rows(spec)]
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)


def column_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business-column count of each refresh table against the declared count."""
    specs = T.refresh_specs(extract_sources(spark, source_dir).without_rows(), validate=False)
    rows = []
    for name, expected in T.EXPECTED_COLUMNS.items():
        actual = len(specs[name].frame.columns)
        rows.append((name, expected, actual, expected == actual))
    return spark.createDataFrame(
        rows, "table_name string, expected int, actual int, ok boolean"
    )


def extract_sources_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read per source table after the system split."""
    return extract_report(raw_tables(spark, source_dir))


# Keyed sources and their business keys, as checked before a load.
SOURCE_KEYS = {
    "order_details": "ORDER_DETAIL_CODE",
    "order_header": "ORDER_NUMBER",
    "returned_item": "RETURN_CODE",
    "sales_target": "Id",
    "product": "PRODUCT_NUMBER",
    "product_type": "PRODUCT_TYPE_CODE",
    "sales_staff": "SALES_STAFF_CODE",
    "sales_branch": "SALES_BRANCH_CODE",
    "sales_country": "COUNTRY_CODE",
    "crm_country": "COUNTRY_CODE",
    "sales_retailer_site": "RETAILER_SITE_CODE",
    "crm_retailer_site": "RETAILER_SITE_CODE",
    "retailer_contact": "RETAILER_CONTACT_CODE",
}


def business_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per keyed source: rows, NULL keys, repeated keys and surplus rows."""
    src = extract_sources(spark, source_dir)
    return business_key_report({name: (src[name], key) for name, key in SOURCE_KEYS.items()})


# Known references between source tables (child.column -> parent.column).
SOURCE_RELATIONS = (
    Relation("order_details", "ORDER_NUMBER", "order_header", "ORDER_NUMBER", "ORDER_DETAIL_CODE"),
    Relation("returned_item", "ORDER_DETAIL_CODE", "order_details", "ORDER_DETAIL_CODE", "RETURN_CODE"),
    Relation("order_header", "RETAILER_CONTACT_CODE", "retailer_contact", "RETAILER_CONTACT_CODE", "ORDER_NUMBER"),
    Relation("retailer_contact", "RETAILER_SITE_CODE", "retailer_site", "RETAILER_SITE_CODE", "RETAILER_CONTACT_CODE"),
    Relation("product", "PRODUCT_TYPE_CODE", "product_type", "PRODUCT_TYPE_CODE", "PRODUCT_NUMBER"),
)


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows whose reference to a parent row finds none."""
    src = extract_sources(spark, source_dir)
    frames = dict(src)
    frames["retailer_site"] = [src["sales_retailer_site"], src["crm_retailer_site"]]
    return orphan_references(SOURCE_RELATIONS, frames)


def typing_misfit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value of the refresh tables that would not fit its warehouse type."""
    specs = T.refresh_specs(extract_sources(spark, source_dir))
    frames = [typing_misfits(s.name, s.frame, s.key) for s in specs.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dropped_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source keys that the inner joins of the product, staff and contact builds drop."""
    src = extract_sources(spark, source_dir)
    country = T.reconciled_country(src)
    checks = [
        ("Product", src["product"], "PRODUCT_NUMBER", T.product(src), "PRODUCT_id"),
        ("Sales_Staff", src["sales_staff"], "SALES_STAFF_CODE", T.sales_staff(src, country=country), "SALES_STAFF_id"),
        (
            "Retailer_Contact", src["retailer_contact"], "RETAILER_CONTACT_CODE",
            T.retailer_contact(src, country=country), "RETAILER_CONTACT_id",
        ),
    ]
    frames = [dropped_keys(name, s, sk, spec.frame, bk) for name, s, sk, spec, bk in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staff_manager_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales person's top manager, chain length and how the chain ends."""
    staff = extract_sources(spark, source_dir)["sales_staff"]
    return chain_tops(staff, "SALES_STAFF_CODE", "MANAGER_CODE")


def order_lines_with_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line joined to its order header (repeats multiply)."""
    src = extract_sources(spark, source_dir)
    joined = inner_join(src["order_details"], src["order_header"], "ORDER_NUMBER")
    first = ["ORDER_NUMBER"]
    return joined.select(*first, *[c for c in joined.columns if c not in first])


def row_ordinal_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 0-based position for each order joined to its order method."""
    src = extract_sources(spark, source_dir)
    joined = T.orders_joined(src)
    order = [*SOURCE_SCHEMAS["order_header"].fieldNames(), "ORDER_METHOD_EN"]
    numbered = row_ordinal(joined, order)
    return numbered.select("SURROGATE_KEY", "ORDER_NUMBER", "ORDER_METHOD_CODE", "ORDER_METHOD_EN")


def full_name_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full name of every sales person."""
    staff = extract_sources(spark, source_dir)["sales_staff"]
    return staff.select("SALES_STAFF_CODE", full_name("FIRST_NAME", "LAST_NAME").alias("FULL_NAME"))


def full_name_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full name of every retailer contact."""
    contacts = extract_sources(spark, source_dir)["retailer_contact"]
    return contacts.select(
        "RETAILER_CONTACT_CODE", full_name("FIRST_NAME", "LAST_NAME").alias("FULL_NAME")
    )


# -- reconciliation ----------------------------------------------------------

SITE_COMPARED = (
    "RETAILER_CODE", "ADDRESS1", "ADDRESS2", "CITY", "REGION", "POSTAL_ZONE", "COUNTRY_CODE",
    "ACTIVE_INDICATOR",
)


def _country_copies(src):
    from starloom.operators.conform import rename_columns

    return rename_columns(src["sales_country"], {"COUNTRY": "COUNTRY_EN"}), src["crm_country"]


def reconcile_retailer_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and CRM retailer sites merged into one row per site."""
    return T.reconciled_retailer_site(extract_sources(spark, source_dir))


def reconcile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and CRM country lists merged into one row per country."""
    return T.reconciled_country(extract_sources(spark, source_dir))


def retailer_site_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells where both copies of a site hold different values."""
    src = extract_sources(spark, source_dir)
    return reconcile_conflicts(
        src["sales_retailer_site"], src["crm_retailer_site"], "RETAILER_SITE_CODE",
        SITE_COMPARED, value_names=("sales_value", "crm_value"),
    )


def country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose sales and CRM names are both present and differ."""
    sales, crm = _country_copies(extract_sources(spark, source_dir))
    return reconcile_conflicts(
        sales, crm, "COUNTRY_CODE", ["COUNTRY_EN"], value_names=("sales_value", "crm_value")
    )


def reconcile_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site cells whose merged value came from the CRM copy."""
    src = extract_sources(spark, source_dir)
    return reconcile_fills(
        src["sales_retailer_site"], src["crm_retailer_site"], "RETAILER_SITE_CODE",
        SITE_COMPARED, value_name="crm_value",
    )


def reconcile_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sales and CRM copies of sites and countries overlap."""
    src = extract_sources(spark, source_dir)
    sales, crm = _country_copies(src)
    sites = reconcile_coverage(
        src["sales_retailer_site"], src["crm_retailer_site"], "RETAILER_SITE_CODE", SITE_COMPARED
    ).select(F.lit("retailer_site").alias("entity"), "*")
    countries = reconcile_coverage(sales, crm, "COUNTRY_CODE", ["COUNTRY_EN"]).select(
        F.lit("country").alias("entity"), "*"
    )
    return sites.unionByName(countries).select(
        "entity", "both",
        F.col("left_only").alias("sales_only"), F.col("right_only").alias("crm_only"),
        "filled_cells", "conflicts",
    )


# -- continuous loads --------------------------------------------------------


def _stream(spark, source_dir, table, source_table, build, dims_specs, links, *,
            target, source_path, checkpoint_location, max_files_per_trigger):
    from starloom.streaming.loads import stream_load

    src = extract_sources(spark, source_dir)
    wh = _warehouse(spark, target)
    if dims_specs:
        # Dimensions that are there keep their rows and versions.
        there = {name.lower() for name in wh.tables()}
        absent = {name: spec for name, spec in dims_specs(src).items() if name.lower() not in there}
        load_tables(spark, absent, DEFAULT_LOAD_TS, target=wh.root)
    stream_load(
        spark,
        source_path or source_dir,
        SOURCE_SCHEMAS[source_table],
        wh,
        table,
        lambda batch: build(src, batch),
        checkpoint_location=checkpoint_location or scratch_path(spark, f"stream-{source_table}"),
        links=links,
        max_files_per_trigger=max_files_per_trigger,
        file_pattern=None if source_path else f"{source_table}.parquet",
    )
    return wh.read(table)


def stream_order_details_load(
    spark: SparkSession, source_dir: str, *, target=None, source_path=None,
    checkpoint_location=None, max_files_per_trigger=None,
) -> DataFrame:
    """Order lines loaded as they arrive, linked to a product dimension loaded first."""
    return _stream(
        spark, source_dir, "Order_Details", "order_details",
        lambda src, batch: T.order_details(src, lines=batch),
        lambda src: {"Product": T.product(src)}, T.ORDER_DETAIL_LINKS,
        target=target, source_path=source_path, checkpoint_location=checkpoint_location,
        max_files_per_trigger=max_files_per_trigger,
    )


def stream_orders_load(
    spark: SparkSession, source_dir: str, *, target=None, source_path=None,
    checkpoint_location=None, max_files_per_trigger=None,
) -> DataFrame:
    """Order headers loaded as they arrive, linked to staff and contacts loaded first."""

    def dims(src):
        country = T.reconciled_country(src)
        return {
            "Sales_Staff": T.sales_staff(src, country=country),
            "Retailer_Contact": T.retailer_contact(src, country=country),
        }

    return _stream(
        spark, source_dir, "Orders", "order_header",
        lambda src, batch: T.orders(src, header=batch), dims, T.ORDER_LINKS,
        target=target, source_path=source_path, checkpoint_location=checkpoint_location,
        max_files_per_trigger=max_files_per_trigger,
    )


def stream_returns_load(
    spark: SparkSession, source_dir: str, *, target=None, source_path=None,
    checkpoint_location=None, max_files_per_trigger=None,
) -> DataFrame:
    """Returned items loaded as they arrive; no links."""
    return _stream(
        spark, source_dir, "Returns", "returned_item",
        lambda src, batch: T.returns(src, items=batch), None, (),
        target=target, source_path=source_path, checkpoint_location=checkpoint_location,
        max_files_per_trigger=max_files_per_trigger,
    )


# -- single operators over the sources ---------------------------------------


def rename_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to their method with every mapped column renamed; others keep their names."""
    from starloom.operators.conform import rename_columns

    return rename_columns(T.orders_joined(extract_sources(spark, source_dir)), COLUMN_MAPPING)


def keep_mapped_order_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The renamed orders reduced to columns the mapping names."""
    from starloom.operators.conform import keep_mapped_columns

    return keep_mapped_columns(rename_order_columns(spark, source_dir), COLUMN_MAPPING)


def exclude_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mapped order columns without the derivable site and branch keys, ordered by name."""
    from starloom.operators.conform import exclude_columns

    return exclude_columns(
        keep_mapped_order_columns(spark, source_dir), T.ORDER_REDUNDANT_KEYS, sort_names=True
    )


def order_lines_of_order(spark: SparkSession, source_dir: str, key: str = "100008") -> DataFrame:
    """The order lines of one order number given as text, filtered in the scan."""
    return point_lookup(extract_sources(spark, source_dir)["order_details"], "ORDER_NUMBER", key)


def products_with_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product joined to its product type (repeated keys multiply, the key emitted once)."""
    src = extract_sources(spark, source_dir)
    return inner_join(src["product"], src["product_type"], "PRODUCT_TYPE_CODE")


def flattened_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products flattened through type and line, with source column names."""
    from starloom.operators.joins import JoinStep, denormalize_chain

    src = extract_sources(spark, source_dir)
    return denormalize_chain(
        src["product"],
        [JoinStep(src["product_type"], "PRODUCT_TYPE_CODE", small=True),
         JoinStep(src["product_line"], "PRODUCT_LINE_CODE", small=True)],
    )


def typed_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line business columns cast to the types their suffixes name."""
    from starloom.plans.layout import typed_business_frame

    return typed_business_frame(T.order_details(extract_sources(spark, source_dir)))


def stamped_returns(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Returned items conformed to warehouse names with the load time added."""
    from starloom.operators.keys import stamp_load_time

    return stamp_load_time(T.returns(extract_sources(spark, source_dir)).frame, load_ts)


def target_foreign_key_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales targets with an unresolved slot per declared foreign key (0, or NULL without a key)."""
    from starloom.operators.keys import init_foreign_keys

    spec = T.sales_target(extract_sources(spark, source_dir))
    return init_foreign_keys(spec.frame, spec.foreign_keys)


def numbered_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned items numbered densely by all their business columns."""
    from starloom.operators.keys import assign_surrogate_key
    from starloom.plans.layout import typed_business_frame

    spec = T.returns(extract_sources(spark, source_dir))
    typed = typed_business_frame(spec)
    return assign_surrogate_key(typed, spec.business_columns, spec.surrogate_column)


def warehouse_row_counts(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """After a refresh, every listed table read back by its name in upper case, with its rows."""
    wh = _refreshed(spark, source_dir, load_ts, target)
    frames = [
        wh.read(name.upper()).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in wh.tables()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sales_by_line_and_month(spark: SparkSession, source_dir: str, *, load_ts=DEFAULT_LOAD_TS, target=None) -> DataFrame:
    """Per product line and order month of the loaded star: lines, quantity and sales value.

    Lines and order headers that the sources repeat count once. Lines move once, to
    their orders, where repeated ones meet as well. The grouping is
    combined map-side, so a hot product line is reduced in every task first.
    """
    wh = _refreshed(spark, source_dir, load_ts, target)
    details = wh.read("Order_Details").where(F.col("SK_PRODUCT_id") > 0).select(
        "ORDER_DETAIL_id", "ORDER_TABLE_id", "SK_PRODUCT_id", "QUANTITY_number", "UNIT_SALE_PRICE_money"
    ).repartition("ORDER_TABLE_id").distinct()
    products = broadcast_if_small(wh.read("Product").select("SK_PRODUCT_id", "PRODUCT_LINE_name"))
    orders = wh.read("Orders").groupBy("ORDER_TABLE_id").agg(F.min("ORDER_DATE_date").alias("ORDER_DATE_date"))
    lines = details.join(orders, "ORDER_TABLE_id").join(products, "SK_PRODUCT_id")
    return lines.groupBy(
        "PRODUCT_LINE_name", F.substring("ORDER_DATE_date", 1, 7).alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("QUANTITY_number").cast("long").alias("quantity"),
        F.sum(F.col("QUANTITY_number") * F.col("UNIT_SALE_PRICE_money")).cast("decimal(38,4)").alias("sales_value"),
    )


def _line_sales(order_details: DataFrame) -> DataFrame:
    """Each order line once with its sales value; null where a factor is null or NaN."""
    price = F.nanvl("UNIT_SALE_PRICE", F.lit(None).cast("double")).cast("decimal(19,4)")
    sales = order_details.select(
        "ORDER_DETAIL_CODE", "ORDER_NUMBER", (F.col("QUANTITY").cast("decimal(18,0)") * price).alias("sales_value")
    )
    return once_per_key(sales, "ORDER_DETAIL_CODE")


def sales_by_retailer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales value and returned quantity per retailer, from the sites that the orders name.

    Orders, lines and returns that lead to no retailer are added up in one row
    with a null code, so every column's total covers the whole input. Repeated
    source rows count once.
    """
    src = extract_sources(spark, source_dir)
    sites = reconcile_retailer_site(spark, source_dir).select("RETAILER_SITE_CODE", "RETAILER_CODE")
    orders = once_per_key(src["order_header"].select("ORDER_NUMBER", "RETAILER_SITE_CODE"), "ORDER_NUMBER").join(
        sites, "RETAILER_SITE_CODE", "left"
    ).select("ORDER_NUMBER", "RETAILER_CODE")
    lines = _line_sales(src["order_details"]).join(orders, "ORDER_NUMBER", "left")
    returned = once_per_key(src["returned_item"].select("RETURN_CODE", "ORDER_DETAIL_CODE", "RETURN_QUANTITY"), "RETURN_CODE").join(
        lines.select("ORDER_DETAIL_CODE", "RETAILER_CODE"), "ORDER_DETAIL_CODE", "left"
    )
    counted = (
        orders.select("RETAILER_CODE", F.lit(1).alias("orders"))
        .unionByName(lines.select("RETAILER_CODE", "sales_value"), allowMissingColumns=True)
        .unionByName(returned.select("RETAILER_CODE", "RETURN_QUANTITY"), allowMissingColumns=True)
    )
    total = lambda column, kind: F.coalesce(F.sum(column), F.lit(0)).cast(kind)
    return counted.groupBy("RETAILER_CODE").agg(
        total("orders", "bigint").alias("orders"),
        total("sales_value", "decimal(38,4)").alias("sales_value"),
        total("RETURN_QUANTITY", "bigint").alias("returned_quantity"),
    )


def team_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales person's own sales, and the size and sales of the team at all levels below.

    The team includes the person. Repeated source rows count once; orders of
    nobody known are left out.
    """
    checkpoint_dir(spark)
    src = extract_sources(spark, source_dir)
    per_order = _line_sales(src["order_details"]).groupBy("ORDER_NUMBER").agg(F.sum("sales_value").alias("sales_value"))
    orders = once_per_key(src["order_header"].select("ORDER_NUMBER", "SALES_STAFF_CODE"), "ORDER_NUMBER")
    own = orders.join(per_order, "ORDER_NUMBER").groupBy("SALES_STAFF_CODE").agg(F.sum("sales_value").alias("sales"))
    staff = src["sales_staff"].join(own, "SALES_STAFF_CODE", "left").select(
        "SALES_STAFF_CODE", "MANAGER_CODE", F.lit(1).cast("long").alias("team_size"),
        F.coalesce("sales", F.lit(0)).cast("decimal(38,4)").alias("own_sales"),
    ).checkpoint()
    teams = team_totals(staff, "SALES_STAFF_CODE", "MANAGER_CODE", ["team_size", "own_sales"])
    return staff.select("SALES_STAFF_CODE", "own_sales").join(
        teams.withColumnRenamed("own_sales", "team_sales"), "SALES_STAFF_CODE"
    ).select("SALES_STAFF_CODE", "team_size", "own_sales", "team_sales")


# -- changed sources -----------------------------------------------------------


def refresh_changed_sources(spark: SparkSession, source_dir: str, *, target=None) -> DataFrame:
    """A refresh, then another one from the later sources into the same warehouse, and what it has changed.

    One row per row of the ten tables: its key, its links and whether the first load had it.
    """
    wh = _warehouse(spark, target)
    full_refresh(spark, extract_sources(spark, source_dir), wh.root, DEFAULT_LOAD_TS)
    before = wh.snapshot()
    full_refresh(spark, extract_later_sources(spark, source_dir), wh.root, SECOND_LOAD_TS)
    now = wh.snapshot()
    return _union(compared_with(before, now, name) for name in T.REFRESH_TABLES)


def load_changed_rows(spark: SparkSession, source_dir: str, *, target=None) -> DataFrame:
    """A refresh, then only new and changed rows of the later sources added as further versions.

    One row per row of the ten tables: its key, its links and the load that brought it.
    """
    wh = _warehouse(spark, target)
    full_refresh(spark, extract_sources(spark, source_dir), wh.root, DEFAULT_LOAD_TS)
    load_changes(wh, T.refresh_specs(extract_later_sources(spark, source_dir)), SECOND_LOAD_TS)
    now = wh.snapshot()
    load = F.when(F.col("Timestamp") == load_time_literal(DEFAULT_LOAD_TS), 1).otherwise(2).alias("load")
    return _union(
        keys_and_links(now, name).select("table_name", "surrogate_key", "business_key", "links", load) for name in T.REFRESH_TABLES
    )


def compare_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a later extract changes in its tables: every new and vanished row, and each changed cell.

    Shows what a load of changes will bring before it runs. Columns that the warehouse
    doesn't load are compared too.
    """
    before, later = raw_tables(spark, source_dir, CHANGED_TABLES), later_raw_tables(spark, source_dir)
    return _union(
        differences(before[name], later[name], key).select(F.lit(name).alias("table_name"), F.col("key").alias("row_key"), "change", "column_name", "old_value", "new_value", "rows")
        for name, key in CHANGED_TABLES.items()
    )


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
