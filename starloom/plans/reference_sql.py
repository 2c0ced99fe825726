"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant computes one job's result directly from the source tables,
registered as views under their own names, with the default load time. The
tests compare every job with its statement. Surrogate keys are numbered with
``row_number()`` over all business columns, nulls first; exact copies share
every business column, so any numbering among them gives the same rows.
"""

from __future__ import annotations

from starloom.functions.suffix_types import suffix_type

LOAD_TS = "TIMESTAMP '2025-01-01 00:00:00'"
SECOND_LOAD_TS = "TIMESTAMP '2025-01-02 00:00:00'"


def _typed(expr: str, name: str) -> str:
    kind = suffix_type(name).suffix
    if kind == "id":
        return f"CAST({expr} AS BIGINT) AS {name}"
    if kind == "number":
        return f"CAST({expr} AS INTEGER) AS {name}"
    if kind in ("money", "percentage"):
        scale = "DECIMAL(19,4)" if kind == "money" else "DECIMAL(12,12)"
        return f"CAST(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END AS {scale}) AS {name}"
    if kind == "bool":
        return f"({expr} = 1) AS {name}"
    return f"{expr} AS {name}"


def _table(cte: str, columns: list[tuple[str, str]], sk: str, fks: list[str] = (), ts: str = LOAD_TS,
           start: str = "0") -> str:
    """Typed, keyed, stamped rows of ``cte`` (columns: (source expression, warehouse name))."""
    typed = ", ".join(_typed(e, n) for e, n in columns)
    names = [n for _, n in columns]
    order = ", ".join(f"{n} NULLS FIRST" for n in names)
    fk_cols = "".join(f", CASE WHEN {c} IS NOT NULL THEN CAST(0 AS BIGINT) END AS SK_{c}" for c in fks)
    return (
        f"(SELECT CAST({start} + row_number() OVER (ORDER BY {order}) AS BIGINT) AS {sk}, "
        f"{ts} AS Timestamp, {', '.join(names)}{fk_cols} "
        f"FROM (SELECT {typed} FROM {cte}) AS typed_rows)"
    )


def _code_list(name: str, code: str, label: str) -> str:
    return f"(SELECT CODE AS {code}, LABEL_EN AS {label} FROM code_lookup WHERE LOOKUP_NAME = '{name}')"


def _link(fact: str, column: str, dim: str, dim_column: str, dim_sk: str) -> str:
    """``SK_<column>`` of ``fact`` resolved to the newest row of ``dim``."""
    return (
        f"(SELECT f.* REPLACE (CASE WHEN f.SK_{column} = 0 THEN coalesce(d.sk, 0) ELSE f.SK_{column} END "
        f"AS SK_{column}) FROM {fact} f LEFT JOIN (SELECT {dim_column} AS k, "
        f"arg_max({dim_sk}, struct_pack(t := Timestamp, s := {dim_sk})) AS sk FROM {dim} "
        f"WHERE {dim_column} IS NOT NULL GROUP BY 1) d ON f.{column} = d.k)"
    )


# -- reconciled copies ---------------------------------------------------------

RECONCILED_COUNTRY_SQL = """
SELECT coalesce(s.COUNTRY_CODE, c.COUNTRY_CODE) AS COUNTRY_CODE,
       coalesce(s.COUNTRY_EN, c.COUNTRY_EN) AS COUNTRY_EN,
       s.LANGUAGE, s.CURRENCY_NAME, c.FLAG_IMAGE, c.SALES_TERRITORY_CODE
FROM (SELECT COUNTRY_CODE, COUNTRY AS COUNTRY_EN, LANGUAGE, CURRENCY_NAME
      FROM country WHERE SOURCE_SYSTEM = 'sales') s
FULL OUTER JOIN (SELECT COUNTRY_CODE, COUNTRY_EN, FLAG_IMAGE, SALES_TERRITORY_CODE
                 FROM country WHERE SOURCE_SYSTEM = 'crm') c
ON s.COUNTRY_CODE = c.COUNTRY_CODE
"""

_SITE_COLUMNS = ["RETAILER_CODE", "ADDRESS1", "ADDRESS2", "CITY", "REGION", "POSTAL_ZONE",
                 "COUNTRY_CODE", "ACTIVE_INDICATOR"]

RECONCILED_RETAILER_SITE_SQL = (
    "SELECT coalesce(s.RETAILER_SITE_CODE, c.RETAILER_SITE_CODE) AS RETAILER_SITE_CODE, "
    + ", ".join(f"coalesce(s.{c}, c.{c}) AS {c}" for c in _SITE_COLUMNS)
    + " FROM (SELECT * FROM retailer_site WHERE SOURCE_SYSTEM = 'sales') s"
    " FULL OUTER JOIN (SELECT * FROM retailer_site WHERE SOURCE_SYSTEM = 'crm') c"
    " ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE"
)

_TERRITORY = _code_list("sales_territory", "SALES_TERRITORY_CODE", "TERRITORY_NAME_EN")

# -- dimensions ------------------------------------------------------------------

_PRODUCT_JOINED = (
    "(SELECT p.*, t.PRODUCT_LINE_CODE, t.PRODUCT_TYPE_EN, l.PRODUCT_LINE_EN FROM product p "
    "JOIN product_type t ON p.PRODUCT_TYPE_CODE IS NOT DISTINCT FROM t.PRODUCT_TYPE_CODE "
    f"JOIN {_code_list('product_line', 'PRODUCT_LINE_CODE', 'PRODUCT_LINE_EN')} l "
    "ON t.PRODUCT_LINE_CODE IS NOT DISTINCT FROM l.PRODUCT_LINE_CODE)"
)
_PRODUCT_COLUMNS = [
    ("PRODUCT_NUMBER", "PRODUCT_id"), ("PRODUCT_TYPE_CODE", "PRODUCT_TYPE_id"),
    ("INTRODUCTION_DATE", "PRODUCT_INTRODUCTION_DATE_date"),
    ("PRODUCTION_COST", "PRODUCT_PRODUCTION_COST_money"), ("MARGIN", "PRODUCT_MARGIN_percentage"),
    ("PRODUCT_IMAGE", "PRODUCT_image"), ("LANGUAGE", "LANGUAGE_name"), ("PRODUCT_NAME", "PRODUCT_name"),
    ("DESCRIPTION", "PRODUCT_description"), ("PRODUCT_LINE_CODE", "PRODUCT_LINE_id"),
    ("PRODUCT_TYPE_EN", "PRODUCT_TYPE_name"), ("PRODUCT_LINE_EN", "PRODUCT_LINE_name"),
]
_PRODUCT = _table(_PRODUCT_JOINED, _PRODUCT_COLUMNS, "SK_PRODUCT_id")
PRODUCT_DIMENSION_SQL = f"SELECT * FROM {_PRODUCT}"

_STAFF_JOINED = (
    "(SELECT st.*, b.ADDRESS1, b.ADDRESS2, b.CITY, b.REGION, b.POSTAL_ZONE, b.COUNTRY_CODE, "
    "rc.COUNTRY_EN, rc.LANGUAGE, rc.CURRENCY_NAME, rc.FLAG_IMAGE, rc.SALES_TERRITORY_CODE, "
    "tr.TERRITORY_NAME_EN FROM sales_staff st "
    "JOIN sales_branch b ON st.SALES_BRANCH_CODE IS NOT DISTINCT FROM b.SALES_BRANCH_CODE "
    f"JOIN ({RECONCILED_COUNTRY_SQL}) rc ON b.COUNTRY_CODE IS NOT DISTINCT FROM rc.COUNTRY_CODE "
    f"JOIN {_TERRITORY} tr ON rc.SALES_TERRITORY_CODE IS NOT DISTINCT FROM tr.SALES_TERRITORY_CODE)"
)
_STAFF_COLUMNS = [
    ("SALES_STAFF_CODE", "SALES_STAFF_id"), ("FIRST_NAME", "FIRST_NAME_name"),
    ("LAST_NAME", "LAST_NAME_name"), ("POSITION_EN", "POSITION_name"),
    ("WORK_PHONE", "WORK_PHONE_phone"), ("EXTENSION", "EXTENSION_number"), ("FAX", "FAX_phone"),
    ("EMAIL", "EMAIL_address"), ("DATE_HIRED", "DATE_HIRED_date"),
    ("SALES_BRANCH_CODE", "SALES_BRANCH_id"), ("MANAGER_CODE", "MANAGER_id"),
    ("ADDRESS1", "ADDRESS1_address"), ("ADDRESS2", "ADDRESS2_address"), ("CITY", "CITY_name"),
    ("REGION", "REGION_name"), ("POSTAL_ZONE", "POSTAL_ZONE_code"), ("COUNTRY_CODE", "COUNTRY_id"),
    ("COUNTRY_EN", "COUNTRY_name"), ("LANGUAGE", "LANGUAGE_name"), ("CURRENCY_NAME", "CURRENCY_name"),
    ("FLAG_IMAGE", "FLAG_image"), ("SALES_TERRITORY_CODE", "SALES_TERRITORY_id"),
    ("TERRITORY_NAME_EN", "TERRITORY_name"),
]
_STAFF = _table(_STAFF_JOINED, _STAFF_COLUMNS, "SK_SALES_STAFF_id", ["MANAGER_id"])
SALES_STAFF_DIMENSION_SQL = f"SELECT * FROM {_STAFF}"

_CONTACT_JOINED = (
    "(SELECT ct.*, s.RETAILER_CODE, s.ADDRESS1, s.ADDRESS2, s.CITY, s.REGION, s.POSTAL_ZONE, "
    "s.COUNTRY_CODE, s.ACTIVE_INDICATOR, rc.COUNTRY_EN, rc.LANGUAGE, rc.CURRENCY_NAME, rc.FLAG_IMAGE, "
    "rc.SALES_TERRITORY_CODE, tr.TERRITORY_NAME_EN FROM retailer_contact ct "
    f"JOIN ({RECONCILED_RETAILER_SITE_SQL}) s ON ct.RETAILER_SITE_CODE IS NOT DISTINCT FROM s.RETAILER_SITE_CODE "
    f"JOIN ({RECONCILED_COUNTRY_SQL}) rc ON s.COUNTRY_CODE IS NOT DISTINCT FROM rc.COUNTRY_CODE "
    f"JOIN {_TERRITORY} tr ON rc.SALES_TERRITORY_CODE IS NOT DISTINCT FROM tr.SALES_TERRITORY_CODE)"
)
_CONTACT_COLUMNS = [
    ("RETAILER_CONTACT_CODE", "RETAILER_CONTACT_id"), ("RETAILER_SITE_CODE", "RETAILER_SITE_id"),
    ("FIRST_NAME", "FIRST_NAME_name"), ("LAST_NAME", "LAST_NAME_name"),
    ("JOB_POSITION_EN", "JOB_POSITION_name"), ("EXTENSION", "EXTENSION_number"), ("FAX", "FAX_phone"),
    ("E_MAIL", "EMAIL_address"), ("GENDER", "GENDER_char"), ("RETAILER_CODE", "RETAILER_id"),
    ("ADDRESS1", "ADDRESS1_address"), ("ADDRESS2", "ADDRESS2_address"), ("CITY", "CITY_name"),
    ("REGION", "REGION_name"), ("POSTAL_ZONE", "POSTAL_ZONE_code"), ("COUNTRY_CODE", "COUNTRY_id"),
    ("ACTIVE_INDICATOR", "ACTIVE_INDICATOR_bool"), ("COUNTRY_EN", "COUNTRY_name"),
    ("LANGUAGE", "LANGUAGE_name"), ("CURRENCY_NAME", "CURRENCY_name"), ("FLAG_IMAGE", "FLAG_image"),
    ("SALES_TERRITORY_CODE", "SALES_TERRITORY_id"), ("TERRITORY_NAME_EN", "TERRITORY_name"),
]
_CONTACT = _table(_CONTACT_JOINED, _CONTACT_COLUMNS, "SK_RETAILER_CONTACT_id", ["RETAILER_id"])
RETAILER_CONTACT_DIMENSION_SQL = f"SELECT * FROM {_CONTACT}"


def _code_dimension(list_name: str, key: str, label: str) -> str:
    cte = f"(SELECT CODE, LABEL_EN FROM code_lookup WHERE LOOKUP_NAME = '{list_name}')"
    return f"SELECT * FROM {_table(cte, [('CODE', key), ('LABEL_EN', label)], 'SK_' + key)}"


COURSE_DIMENSION_SQL = _code_dimension("course", "COURSE_id", "COURSE_description")
SATISFACTION_TYPE_DIMENSION_SQL = _code_dimension(
    "satisfaction_type", "SATISFACTION_TYPE_id", "SATISFACTION_TYPE_description"
)
RETURN_REASON_DIMENSION_SQL = _code_dimension(
    "return_reason", "RETURN_REASON_id", "RETURN_REASON_description"
)

# -- facts -----------------------------------------------------------------------

_ORDERS_JOINED = (
    "(SELECT h.*, m.ORDER_METHOD_EN FROM order_header h JOIN "
    f"{_code_list('order_method', 'ORDER_METHOD_CODE', 'ORDER_METHOD_EN')} m "
    "ON h.ORDER_METHOD_CODE IS NOT DISTINCT FROM m.ORDER_METHOD_CODE)"
)
_ORDERS_COLUMNS = [
    ("ORDER_NUMBER", "ORDER_TABLE_id"), ("RETAILER_NAME", "RETAILER_name"),
    ("RETAILER_CONTACT_CODE", "RETAILER_CONTACT_id"), ("SALES_STAFF_CODE", "SALES_STAFF_id"),
    ("ORDER_DATE", "ORDER_DATE_date"), ("ORDER_METHOD_CODE", "ORDER_METHOD_id"),
    ("ORDER_METHOD_EN", "ORDER_METHOD_name"),
]
_ORDERS_UNLINKED = _table(
    _ORDERS_JOINED, _ORDERS_COLUMNS, "SK_ORDER_TABLE_id", ["SALES_STAFF_id", "RETAILER_CONTACT_id"]
)
_ORDERS = _link(
    _link(_ORDERS_UNLINKED, "SALES_STAFF_id", _STAFF, "SALES_STAFF_id", "SK_SALES_STAFF_id"),
    "RETAILER_CONTACT_id", _CONTACT, "RETAILER_CONTACT_id", "SK_RETAILER_CONTACT_id",
)
ORDERS_FACT_SQL = f"SELECT * FROM {_ORDERS}"

_DETAIL_COLUMNS = [
    ("ORDER_DETAIL_CODE", "ORDER_DETAIL_id"), ("ORDER_NUMBER", "ORDER_TABLE_id"),
    ("PRODUCT_NUMBER", "PRODUCT_id"), ("QUANTITY", "QUANTITY_number"), ("UNIT_COST", "UNIT_COST_money"),
    ("UNIT_PRICE", "UNIT_PRICE_money"), ("UNIT_SALE_PRICE", "UNIT_SALE_PRICE_money"),
]
_DETAILS_UNLINKED = _table("order_details", _DETAIL_COLUMNS, "SK_ORDER_DETAIL_id", ["PRODUCT_id"])
_DETAILS = _link(_DETAILS_UNLINKED, "PRODUCT_id", _PRODUCT, "PRODUCT_id", "SK_PRODUCT_id")
ORDER_DETAILS_FACT_SQL = f"SELECT * FROM {_DETAILS}"

_RETURN_COLUMNS = [
    ("RETURN_CODE", "RETURNS_id"), ("RETURN_DATE", "RETURN_DATE_date"),
    ("ORDER_DETAIL_CODE", "ORDER_DETAIL_id"), ("RETURN_REASON_CODE", "RETURN_REASON_id"),
    ("RETURN_QUANTITY", "RETURN_QUANTITY_number"),
]
RETURNS_FACT_SQL = f"SELECT * FROM {_table('returned_item', _RETURN_COLUMNS, 'SK_RETURNS_id')}"

_TARGET_COLUMNS = [
    ("Id", "TARGET_id"), ("SALES_STAFF_CODE", "SALES_STAFF_id"), ("PRODUCT_NUMBER", "PRODUCT_id"),
    ("RETAILER_NAME", "RETAILER_name"), ("RETAILER_CODE", "RETAILER_id"),
]
_TARGET_MEASURES = [
    ("SALES_YEAR", "SALES_YEAR_number"), ("SALES_PERIOD", "SALES_PERIOD_number"),
    ("SALES_TARGET", "SALES_TARGET_money"),
]


def _targets(columns) -> str:
    unlinked = _table("sales_target", columns, "SK_TARGET_id", ["SALES_STAFF_id", "PRODUCT_id"])
    return _link(
        _link(unlinked, "PRODUCT_id", _PRODUCT, "PRODUCT_id", "SK_PRODUCT_id"),
        "SALES_STAFF_id", _STAFF, "SALES_STAFF_id", "SK_SALES_STAFF_id",
    )


_TARGETS = _targets(_TARGET_COLUMNS)
SALES_TARGET_FACT_SQL = f"SELECT * FROM {_TARGETS}"
SALES_TARGET_MEASURED_FACT_SQL = f"SELECT * FROM {_targets(_TARGET_COLUMNS + _TARGET_MEASURES)}"

# -- links -----------------------------------------------------------------------

ORDER_DETAILS_PRODUCT_LINK_SQL = f"SELECT SK_ORDER_DETAIL_id, PRODUCT_id, SK_PRODUCT_id FROM {_DETAILS}"
ORDERS_SALES_STAFF_LINK_SQL = f"SELECT SK_ORDER_TABLE_id, SALES_STAFF_id, SK_SALES_STAFF_id FROM {_ORDERS}"
ORDERS_RETAILER_CONTACT_LINK_SQL = (
    f"SELECT SK_ORDER_TABLE_id, RETAILER_CONTACT_id, SK_RETAILER_CONTACT_id FROM {_ORDERS}"
)
SALES_TARGET_PRODUCT_LINK_SQL = f"SELECT SK_TARGET_id, PRODUCT_id, SK_PRODUCT_id FROM {_TARGETS}"
SALES_TARGET_SALES_STAFF_LINK_SQL = f"SELECT SK_TARGET_id, SALES_STAFF_id, SK_SALES_STAFF_id FROM {_TARGETS}"
STAFF_MANAGER_LINK_SQL = (
    "SELECT SK_SALES_STAFF_id, MANAGER_id, SK_MANAGER_id FROM "
    + _link(_STAFF, "MANAGER_id", _STAFF, "SALES_STAFF_id", "SK_SALES_STAFF_id")
)

# Product loaded twice: the second load's keys follow the first load's.
_PRODUCT_TWO_LOADS = (
    f"(SELECT * FROM {_PRODUCT} UNION ALL SELECT * FROM "
    f"{_table(_PRODUCT_JOINED, _PRODUCT_COLUMNS, 'SK_PRODUCT_id', ts=SECOND_LOAD_TS, start='(SELECT count(*) FROM ' + _PRODUCT + ')')})"
)
PRODUCT_VERSIONS_LINK_SQL = (
    "SELECT SK_ORDER_DETAIL_id, PRODUCT_id, SK_PRODUCT_id FROM "
    + _link(_DETAILS_UNLINKED, "PRODUCT_id", _PRODUCT_TWO_LOADS, "PRODUCT_id", "SK_PRODUCT_id")
)
_STAFF_TWO_LOADS = (
    f"(SELECT * FROM {_STAFF} UNION ALL SELECT * FROM "
    f"{_table(_STAFF_JOINED, _STAFF_COLUMNS, 'SK_SALES_STAFF_id', ['MANAGER_id'], ts=SECOND_LOAD_TS, start='(SELECT count(*) FROM ' + _STAFF + ')')})"
)
LATEST_STAFF_VERSION_SQL = (
    "SELECT SALES_STAFF_id, arg_max(SK_SALES_STAFF_id, struct_pack(t := Timestamp, s := SK_SALES_STAFF_id)) "
    "AS SK_SALES_STAFF_id, max(Timestamp) AS Timestamp "
    f"FROM {_STAFF_TWO_LOADS} GROUP BY SALES_STAFF_id"
)
APPEND_ORDER_DETAILS_SQL = (
    f"SELECT * FROM {_DETAILS} UNION ALL SELECT * FROM "
    + _link(
        _table("order_details", _DETAIL_COLUMNS, "SK_ORDER_DETAIL_id", ["PRODUCT_id"], ts=SECOND_LOAD_TS,
               start="(SELECT count(*) FROM order_details)"),
        "PRODUCT_id", _PRODUCT, "PRODUCT_id", "SK_PRODUCT_id",
    )
)
RELINK_AFTER_STAFF_APPEND_SQL = ORDERS_SALES_STAFF_LINK_SQL

# -- refresh and read-back ---------------------------------------------------------

FULL_REFRESH_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in [
        ("Product", PRODUCT_DIMENSION_SQL), ("Sales_Staff", SALES_STAFF_DIMENSION_SQL),
        ("Satisfaction_Type", SATISFACTION_TYPE_DIMENSION_SQL), ("Course", COURSE_DIMENSION_SQL),
        ("Retailer_Contact", RETAILER_CONTACT_DIMENSION_SQL), ("Orders", ORDERS_FACT_SQL),
        ("Return_Reason", RETURN_REASON_DIMENSION_SQL), ("Returns", RETURNS_FACT_SQL),
        ("Order_Details", ORDER_DETAILS_FACT_SQL), ("Sales_Target", SALES_TARGET_FACT_SQL),
    ]
)
PRODUCT_1008_SQL = f"SELECT * FROM {_PRODUCT} WHERE PRODUCT_id = 1008"
ORDER_100008_SQL = f"SELECT * FROM {_ORDERS} WHERE ORDER_TABLE_id = 100008"
ORDER_LINES_STAR_SQL = (
    "SELECT d.SK_ORDER_DETAIL_id, d.ORDER_TABLE_id, o.ORDER_DATE_date, o.SK_SALES_STAFF_id, "
    "p.PRODUCT_name, p.PRODUCT_LINE_name, d.QUANTITY_number, d.UNIT_SALE_PRICE_money "
    f"FROM {_DETAILS} d JOIN {_PRODUCT} p ON d.SK_PRODUCT_id = p.SK_PRODUCT_id "
    f"JOIN {_ORDERS} o ON d.ORDER_TABLE_id = o.ORDER_TABLE_id WHERE d.SK_PRODUCT_id > 0"
)


def _link_counts(table: str, column: str, foreign: str, sql: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{foreign}' AS foreign_table, "
        f"count(*) FILTER (WHERE SK_{column} > 0) AS resolved, count(*) FILTER (WHERE SK_{column} = 0) "
        f"AS unresolved, count(*) FILTER (WHERE SK_{column} IS NULL) AS missing FROM {sql}"
    )


_DEFAULT_LINKS = [
    ("Orders", "SALES_STAFF_id", "Sales_Staff", _ORDERS, "SK_ORDER_TABLE_id"),
    ("Orders", "RETAILER_CONTACT_id", "Retailer_Contact", _ORDERS, "SK_ORDER_TABLE_id"),
    ("Order_Details", "PRODUCT_id", "Product", _DETAILS, "SK_ORDER_DETAIL_id"),
    ("Sales_Target", "PRODUCT_id", "Product", _TARGETS, "SK_TARGET_id"),
    ("Sales_Target", "SALES_STAFF_id", "Sales_Staff", _TARGETS, "SK_TARGET_id"),
]
LINK_COUNTS_SQL = " UNION ALL ".join(_link_counts(t, c, f, s) for t, c, f, s, _ in _DEFAULT_LINKS)
UNRESOLVED_LINKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, '{c}' AS column_name, {c} AS business_value "
    f"FROM {s} WHERE SK_{c} = 0"
    for t, c, f, s, k in _DEFAULT_LINKS
)

# -- reports -----------------------------------------------------------------------

FULL_NAME_STAFF_SQL = (
    "SELECT SALES_STAFF_CODE, FIRST_NAME || ' ' || LAST_NAME AS FULL_NAME FROM sales_staff"
)
FULL_NAME_CONTACT_SQL = (
    "SELECT RETAILER_CONTACT_CODE, FIRST_NAME || ' ' || LAST_NAME AS FULL_NAME FROM retailer_contact"
)
ORDER_LINES_WITH_HEADERS_SQL = (
    "SELECT d.ORDER_NUMBER, d.ORDER_DETAIL_CODE, d.PRODUCT_NUMBER, d.QUANTITY, d.UNIT_COST, d.UNIT_PRICE, "
    "d.UNIT_SALE_PRICE, h.RETAILER_NAME, h.RETAILER_SITE_CODE, h.RETAILER_CONTACT_CODE, h.SALES_STAFF_CODE, "
    "h.SALES_BRANCH_CODE, h.ORDER_DATE, h.ORDER_METHOD_CODE, h.TRIAL477 FROM order_details d "
    "JOIN order_header h ON d.ORDER_NUMBER IS NOT DISTINCT FROM h.ORDER_NUMBER"
)
ROW_ORDINAL_ORDERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY ORDER_NUMBER NULLS FIRST, RETAILER_NAME NULLS FIRST, "
    "RETAILER_SITE_CODE NULLS FIRST, RETAILER_CONTACT_CODE NULLS FIRST, SALES_STAFF_CODE NULLS FIRST, "
    "SALES_BRANCH_CODE NULLS FIRST, ORDER_DATE NULLS FIRST, ORDER_METHOD_CODE NULLS FIRST, "
    "TRIAL477 NULLS FIRST, ORDER_METHOD_EN NULLS FIRST) - 1 AS BIGINT) AS SURROGATE_KEY, "
    f"ORDER_NUMBER, ORDER_METHOD_CODE, ORDER_METHOD_EN FROM {_ORDERS_JOINED}"
)

_KEYED_SOURCES = [
    ("order_details", "ORDER_DETAIL_CODE", "order_details"),
    ("order_header", "ORDER_NUMBER", "order_header"),
    ("returned_item", "RETURN_CODE", "returned_item"),
    ("sales_target", "Id", "sales_target"),
    ("product", "PRODUCT_NUMBER", "product"),
    ("product_type", "PRODUCT_TYPE_CODE", "product_type"),
    ("sales_staff", "SALES_STAFF_CODE", "sales_staff"),
    ("sales_branch", "SALES_BRANCH_CODE", "sales_branch"),
    ("sales_country", "COUNTRY_CODE", "(SELECT * FROM country WHERE SOURCE_SYSTEM = 'sales')"),
    ("crm_country", "COUNTRY_CODE", "(SELECT * FROM country WHERE SOURCE_SYSTEM = 'crm')"),
    ("sales_retailer_site", "RETAILER_SITE_CODE", "(SELECT * FROM retailer_site WHERE SOURCE_SYSTEM = 'sales')"),
    ("crm_retailer_site", "RETAILER_SITE_CODE", "(SELECT * FROM retailer_site WHERE SOURCE_SYSTEM = 'crm')"),
    ("retailer_contact", "RETAILER_CONTACT_CODE", "retailer_contact"),
]
BUSINESS_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source_table, '{key}' AS key_column, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, "
    f"CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys, "
    f"CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys, "
    f"CAST(coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT {key} AS k, count(*) AS n FROM {source} GROUP BY 1)"
    for name, key, source in _KEYED_SOURCES
)

_RELATIONS = [
    ("order_details.ORDER_NUMBER", "order_details", "ORDER_DETAIL_CODE", "ORDER_NUMBER",
     "SELECT ORDER_NUMBER AS v FROM order_header"),
    ("returned_item.ORDER_DETAIL_CODE", "returned_item", "RETURN_CODE", "ORDER_DETAIL_CODE",
     "SELECT ORDER_DETAIL_CODE AS v FROM order_details"),
    ("order_header.RETAILER_CONTACT_CODE", "order_header", "ORDER_NUMBER", "RETAILER_CONTACT_CODE",
     "SELECT RETAILER_CONTACT_CODE AS v FROM retailer_contact"),
    ("retailer_contact.RETAILER_SITE_CODE", "retailer_contact", "RETAILER_CONTACT_CODE", "RETAILER_SITE_CODE",
     "SELECT RETAILER_SITE_CODE AS v FROM retailer_site"),
    ("product.PRODUCT_TYPE_CODE", "product", "PRODUCT_NUMBER", "PRODUCT_TYPE_CODE",
     "SELECT PRODUCT_TYPE_CODE AS v FROM product_type"),
]
ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS relation, {key} AS child_key, {col} AS missing_value, count(*) AS copies "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT v FROM ({parent}) WHERE v IS NOT NULL) "
    "GROUP BY 1, 2, 3"
    for label, child, key, col, parent in _RELATIONS
)

_SALES_SITE = "(SELECT * FROM retailer_site WHERE SOURCE_SYSTEM = 'sales')"
_CRM_SITE = "(SELECT * FROM retailer_site WHERE SOURCE_SYSTEM = 'crm')"
_SITE_PAIRS = (
    f"(SELECT DISTINCT * FROM {_SALES_SITE}) s JOIN (SELECT DISTINCT * FROM {_CRM_SITE}) c "
    "ON s.RETAILER_SITE_CODE = c.RETAILER_SITE_CODE"
)
_SITE_CELLS = "(" + " UNION ALL ".join(
    f"SELECT s.RETAILER_SITE_CODE, '{c}' AS column_name, CAST(s.{c} AS VARCHAR) AS sales_value, "
    f"CAST(c.{c} AS VARCHAR) AS crm_value FROM {_SITE_PAIRS}"
    for c in _SITE_COLUMNS
) + ")"
RETAILER_SITE_CONFLICTS_SQL = (
    f"SELECT DISTINCT * FROM {_SITE_CELLS} WHERE sales_value IS NOT NULL AND crm_value IS NOT NULL "
    "AND sales_value <> crm_value"
)
RETAILER_SITE_FILLS_SQL = (
    f"SELECT DISTINCT RETAILER_SITE_CODE, column_name, crm_value FROM {_SITE_CELLS} "
    "WHERE sales_value IS NULL AND crm_value IS NOT NULL"
)
COUNTRY_CONFLICTS_SQL = (
    "SELECT DISTINCT s.COUNTRY_CODE, 'COUNTRY_EN' AS column_name, s.COUNTRY AS sales_value, "
    "c.COUNTRY_EN AS crm_value FROM (SELECT * FROM country WHERE SOURCE_SYSTEM = 'sales') s "
    "JOIN (SELECT * FROM country WHERE SOURCE_SYSTEM = 'crm') c ON s.COUNTRY_CODE = c.COUNTRY_CODE "
    "WHERE s.COUNTRY IS NOT NULL AND c.COUNTRY_EN IS NOT NULL AND s.COUNTRY <> c.COUNTRY_EN"
)

EXTRACT_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS source_table, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
        for t in ["order_details", "order_header", "returned_item", "sales_target", "product",
                  "product_type", "sales_staff", "sales_branch", "retailer_contact"]
    ]
    + [
        f"SELECT '{s}_{t}' AS source_table, CAST(count(*) FILTER (WHERE SOURCE_SYSTEM = '{s}') AS BIGINT) "
        f"AS row_count FROM {t}"
        for t in ["country", "retailer_site"] for s in ["sales", "crm"]
    ]
    + [
        f"SELECT '{n}' AS source_table, CAST(count(*) FILTER (WHERE LOOKUP_NAME = '{n}') AS BIGINT) "
        "AS row_count FROM code_lookup"
        for n in ["product_line", "order_method", "return_reason", "sales_territory", "course",
                  "satisfaction_type", "retailer_type"]
    ]
)

DROPPED_DIMENSION_ROWS_SQL = (
    "SELECT DISTINCT 'Product' AS table_name, PRODUCT_NUMBER AS business_key FROM product "
    f"WHERE PRODUCT_NUMBER IS NOT NULL AND PRODUCT_NUMBER NOT IN (SELECT PRODUCT_id FROM {_PRODUCT}) "
    "UNION ALL SELECT DISTINCT 'Sales_Staff', SALES_STAFF_CODE FROM sales_staff WHERE SALES_STAFF_CODE "
    f"IS NOT NULL AND SALES_STAFF_CODE NOT IN (SELECT SALES_STAFF_id FROM {_STAFF}) "
    "UNION ALL SELECT DISTINCT 'Retailer_Contact', RETAILER_CONTACT_CODE FROM retailer_contact WHERE "
    "RETAILER_CONTACT_CODE IS NOT NULL AND RETAILER_CONTACT_CODE NOT IN "
    f"(SELECT RETAILER_CONTACT_id FROM {_CONTACT})"
)

SALES_BY_LINE_AND_MONTH_SQL = (
    "SELECT p.PRODUCT_LINE_name, substr(o.ORDER_DATE_date, 1, 7) AS order_month, "
    "CAST(count(*) AS BIGINT) AS order_lines, CAST(sum(QUANTITY_number) AS BIGINT) AS quantity, "
    "CAST(sum(QUANTITY_number * UNIT_SALE_PRICE_money) AS DECIMAL(38,4)) AS sales_value "
    "FROM (SELECT DISTINCT ORDER_DETAIL_id, ORDER_TABLE_id, SK_PRODUCT_id, QUANTITY_number, UNIT_SALE_PRICE_money "
    f"FROM {_DETAILS}) d JOIN {_PRODUCT} p ON d.SK_PRODUCT_id = p.SK_PRODUCT_id "
    f"JOIN (SELECT ORDER_TABLE_id, min(ORDER_DATE_date) AS ORDER_DATE_date FROM {_ORDERS} GROUP BY 1) o "
    "ON d.ORDER_TABLE_id = o.ORDER_TABLE_id GROUP BY 1, 2"
)

SALES_BY_RETAILER_SQL = f"""
WITH sites AS (SELECT RETAILER_SITE_CODE, RETAILER_CODE FROM ({RECONCILED_RETAILER_SITE_SQL})),
orders AS (
    SELECT ORDER_NUMBER, RETAILER_CODE
    FROM (SELECT DISTINCT ORDER_NUMBER, RETAILER_SITE_CODE FROM order_header) LEFT JOIN sites USING (RETAILER_SITE_CODE)
),
lines AS (
    SELECT ORDER_DETAIL_CODE, RETAILER_CODE, QUANTITY * CAST(
        CASE WHEN NOT isnan(UNIT_SALE_PRICE) THEN UNIT_SALE_PRICE END AS DECIMAL(19,4)) AS sales_value
    FROM (SELECT DISTINCT ORDER_DETAIL_CODE, ORDER_NUMBER, QUANTITY, UNIT_SALE_PRICE FROM order_details)
    LEFT JOIN orders USING (ORDER_NUMBER)
),
returned AS (
    SELECT RETAILER_CODE, RETURN_QUANTITY
    FROM (SELECT DISTINCT RETURN_CODE, ORDER_DETAIL_CODE, RETURN_QUANTITY FROM returned_item)
    LEFT JOIN lines USING (ORDER_DETAIL_CODE)
)
SELECT RETAILER_CODE, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
    CAST(coalesce(sum(sales_value), 0) AS DECIMAL(38,4)) AS sales_value,
    CAST(coalesce(sum(returned), 0) AS BIGINT) AS returned_quantity
FROM (
    SELECT RETAILER_CODE, 1 AS orders, NULL AS sales_value, NULL AS returned FROM orders
    UNION ALL SELECT RETAILER_CODE, NULL, sales_value, NULL FROM lines
    UNION ALL SELECT RETAILER_CODE, NULL, NULL, RETURN_QUANTITY FROM returned
) GROUP BY 1
"""

TEAM_SALES_SQL = """
WITH RECURSIVE team(head, member) AS (
    SELECT SALES_STAFF_CODE, SALES_STAFF_CODE FROM sales_staff
    UNION SELECT head, SALES_STAFF_CODE FROM team JOIN sales_staff ON MANAGER_CODE = member
),
own AS (
    SELECT SALES_STAFF_CODE, CAST(coalesce(sum(QUANTITY * CAST(
        CASE WHEN NOT isnan(UNIT_SALE_PRICE) THEN UNIT_SALE_PRICE END AS DECIMAL(19,4))), 0) AS DECIMAL(38,4)) AS own_sales
    FROM sales_staff
    LEFT JOIN (SELECT DISTINCT ORDER_NUMBER, SALES_STAFF_CODE FROM order_header) USING (SALES_STAFF_CODE)
    LEFT JOIN (SELECT DISTINCT ORDER_DETAIL_CODE, ORDER_NUMBER, QUANTITY, UNIT_SALE_PRICE FROM order_details) USING (ORDER_NUMBER)
    GROUP BY 1
)
SELECT head AS SALES_STAFF_CODE, count(*) AS team_size, any_value(h.own_sales) AS own_sales,
    CAST(sum(m.own_sales) AS DECIMAL(38,4)) AS team_sales
FROM team JOIN own h ON h.SALES_STAFF_CODE = head JOIN own m ON m.SALES_STAFF_CODE = member
GROUP BY 1
"""

# -- single operators ----------------------------------------------------------------

_ORDER_RENAMES = [
    ("ORDER_NUMBER", "ORDER_TABLE_id"), ("RETAILER_NAME", "RETAILER_name"),
    ("RETAILER_SITE_CODE", "RETAILER_SITE_id"), ("RETAILER_CONTACT_CODE", "RETAILER_CONTACT_id"),
    ("SALES_STAFF_CODE", "SALES_STAFF_id"), ("SALES_BRANCH_CODE", "SALES_BRANCH_id"),
    ("ORDER_DATE", "ORDER_DATE_date"), ("ORDER_METHOD_CODE", "ORDER_METHOD_id"),
    ("TRIAL477", "TRIAL477"), ("ORDER_METHOD_EN", "ORDER_METHOD_name"),
]
RENAMED_ORDERS_SQL = "SELECT " + ", ".join(f"{a} AS {b}" for a, b in _ORDER_RENAMES) + f" FROM {_ORDERS_JOINED}"
MAPPED_ORDERS_SQL = (
    "SELECT " + ", ".join(f"{a} AS {b}" for a, b in _ORDER_RENAMES if a != "TRIAL477")
    + f" FROM {_ORDERS_JOINED}"
)
ORDERS_WITHOUT_DERIVABLE_KEYS_SQL = (
    "SELECT " + ", ".join(
        f"{a} AS {b}" for a, b in sorted(
            (x for x in _ORDER_RENAMES if x[1] not in ("TRIAL477", "RETAILER_SITE_id", "SALES_BRANCH_id")),
            key=lambda x: x[1],
        )
    ) + f" FROM {_ORDERS_JOINED}"
)
ORDER_100008_LINES_SQL = "SELECT * FROM order_details WHERE ORDER_NUMBER = 100008"
PRODUCTS_WITH_TYPES_SQL = (
    "SELECT p.*, t.PRODUCT_LINE_CODE, t.PRODUCT_TYPE_EN FROM product p "
    "JOIN product_type t ON p.PRODUCT_TYPE_CODE IS NOT DISTINCT FROM t.PRODUCT_TYPE_CODE"
)
FLATTENED_PRODUCTS_SQL = f"SELECT * FROM {_PRODUCT_JOINED}"
TYPED_ORDER_LINES_SQL = "SELECT " + ", ".join(_typed(e, n) for e, n in _DETAIL_COLUMNS) + " FROM order_details"
STAMPED_RETURNS_SQL = (
    "SELECT " + ", ".join(f"{e} AS {n}" for e, n in _RETURN_COLUMNS)
    + f", {LOAD_TS} AS Timestamp FROM returned_item"
)
TARGET_FOREIGN_KEY_SLOTS_SQL = (
    "SELECT " + ", ".join(f"{e} AS {n}" for e, n in _TARGET_COLUMNS)
    + ", CASE WHEN SALES_STAFF_CODE IS NOT NULL THEN CAST(0 AS BIGINT) END AS SK_SALES_STAFF_id"
    + ", CASE WHEN PRODUCT_NUMBER IS NOT NULL THEN CAST(0 AS BIGINT) END AS SK_PRODUCT_id FROM sales_target"
)
NUMBERED_RETURNS_SQL = (
    "SELECT SK_RETURNS_id, " + ", ".join(n for _, n in _RETURN_COLUMNS)
    + f" FROM {_table('returned_item', _RETURN_COLUMNS, 'SK_RETURNS_id')}"
)

# Query name -> reference statement.
QUERIES = {
    "dim_product": PRODUCT_DIMENSION_SQL,
    "dim_sales_staff": SALES_STAFF_DIMENSION_SQL,
    "dim_retailer_contact": RETAILER_CONTACT_DIMENSION_SQL,
    "dim_course": COURSE_DIMENSION_SQL,
    "dim_satisfaction_type": SATISFACTION_TYPE_DIMENSION_SQL,
    "dim_return_reason": RETURN_REASON_DIMENSION_SQL,
    "fact_orders": ORDERS_FACT_SQL,
    "fact_order_details": ORDER_DETAILS_FACT_SQL,
    "fact_returns": RETURNS_FACT_SQL,
    "fact_sales_target": SALES_TARGET_FACT_SQL,
    "fact_sales_target_measured": SALES_TARGET_MEASURED_FACT_SQL,
    "link_order_details_product": ORDER_DETAILS_PRODUCT_LINK_SQL,
    "link_orders_sales_staff": ORDERS_SALES_STAFF_LINK_SQL,
    "link_orders_retailer_contact": ORDERS_RETAILER_CONTACT_LINK_SQL,
    "link_sales_target_product": SALES_TARGET_PRODUCT_LINK_SQL,
    "link_sales_target_sales_staff": SALES_TARGET_SALES_STAFF_LINK_SQL,
    "link_staff_manager": STAFF_MANAGER_LINK_SQL,
    "link_against_versions": PRODUCT_VERSIONS_LINK_SQL,
    "latest_staff_version": LATEST_STAFF_VERSION_SQL,
    "append_order_details": APPEND_ORDER_DETAILS_SQL,
    "relink_after_dimension_append": RELINK_AFTER_STAFF_APPEND_SQL,
    "full_refresh": FULL_REFRESH_COUNTS_SQL,
    "full_refresh_restart": FULL_REFRESH_COUNTS_SQL,
    "read_back_product": PRODUCT_1008_SQL,
    "read_back_order": ORDER_100008_SQL,
    "order_lines_star": ORDER_LINES_STAR_SQL,
    "resolve_links": LINK_COUNTS_SQL,
    "unresolved_link_report": UNRESOLVED_LINKS_SQL,
    "full_name_staff": FULL_NAME_STAFF_SQL,
    "full_name_contact": FULL_NAME_CONTACT_SQL,
    "order_lines_with_headers": ORDER_LINES_WITH_HEADERS_SQL,
    "row_ordinal_orders": ROW_ORDINAL_ORDERS_SQL,
    "business_key_check": BUSINESS_KEY_CHECK_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "reconcile_country": RECONCILED_COUNTRY_SQL,
    "reconcile_retailer_site": RECONCILED_RETAILER_SITE_SQL,
    "retailer_site_conflicts": RETAILER_SITE_CONFLICTS_SQL,
    "reconcile_fill_audit": RETAILER_SITE_FILLS_SQL,
    "country_conflicts": COUNTRY_CONFLICTS_SQL,
    "extract_sources": EXTRACT_REPORT_SQL,
    "dropped_dimension_rows": DROPPED_DIMENSION_ROWS_SQL,
    "rename_columns": RENAMED_ORDERS_SQL,
    "keep_mapped_columns": MAPPED_ORDERS_SQL,
    "exclude_columns": ORDERS_WITHOUT_DERIVABLE_KEYS_SQL,
    "point_lookup": ORDER_100008_LINES_SQL,
    "inner_join": PRODUCTS_WITH_TYPES_SQL,
    "denormalize_chain": FLATTENED_PRODUCTS_SQL,
    "cast_by_suffix": TYPED_ORDER_LINES_SQL,
    "stamp_load_time": STAMPED_RETURNS_SQL,
    "init_foreign_keys": TARGET_FOREIGN_KEY_SLOTS_SQL,
    "assign_surrogate_key": NUMBERED_RETURNS_SQL,
    "read_warehouse": FULL_REFRESH_COUNTS_SQL,
    "sales_by_line_and_month": SALES_BY_LINE_AND_MONTH_SQL,
    "sales_by_retailer": SALES_BY_RETAILER_SQL,
    "team_sales": TEAM_SALES_SQL,
}
