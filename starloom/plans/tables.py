"""The warehouse tables: how each is flattened, renamed and kept from the sources.

Each builder takes the source tables (see ``starloom.sources.extract``) and
returns a :class:`TableSpec` holding the lazy frame of business columns,
renamed by the column mapping and reduced to mapped names, plus the table's
business key and declared foreign keys. Typing, keys and the load stamp are
added by :func:`starloom.plans.layout.build_table`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starloom.operators.conform import (
    check_column_count,
    exclude_columns,
    keep_mapped_columns,
    rename_columns,
)
from starloom.operators.joins import JoinStep, denormalize_chain, reconcile
from starloom.operators.links import Link
from starloom.plans.mapping import COLUMN_MAPPING, SALES_TARGET_MEASURES, extend_mapping


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table before loading.

    ``frame`` holds the business columns in load order with their source
    types. ``key`` is the business key (``None`` for a keyless table, which is
    then numbered by all its columns). ``foreign_keys`` each get an
    ``SK_<column>`` slot.
    """

    name: str
    frame: DataFrame
    key: str | None
    foreign_keys: tuple[str, ...] = ()
    expected_columns: int | None = None
    links: tuple[Link, ...] = field(default=())

    def __post_init__(self):
        if self.key is not None and self.key in self.foreign_keys:
            raise ValueError(
                f"{self.name}: foreign key {self.key} equals the table's own key"
            )

    def check_columns(self) -> "TableSpec":
        """Raise ``ColumnCountError`` unless the business-column count is as declared."""
        if self.expected_columns is not None:
            check_column_count(self.frame, self.expected_columns, self.name)
        return self

    @property
    def business_columns(self) -> list[str]:
        cols = list(self.frame.columns)
        if self.key is not None and cols and cols[0] != self.key:
            cols.remove(self.key)
            cols.insert(0, self.key)
        return cols

    @property
    def surrogate_column(self) -> str:
        return f"SK_{self.key}" if self.key is not None else f"SK_{self.name}"

    def with_frame(self, frame: DataFrame) -> "TableSpec":
        return TableSpec(
            self.name, frame, self.key, self.foreign_keys, self.expected_columns, self.links
        )


def _conform(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return keep_mapped_columns(rename_columns(df, mapping), mapping)


# ---------------------------------------------------------------------------
# Reconciled sources shared by several tables.


def reconciled_country(src: Mapping[str, DataFrame], *, validate: bool = True) -> DataFrame:
    """Sales and CRM country lists merged, after the sales name column is aligned."""
    sales = rename_columns(src["sales_country"], {"COUNTRY": "COUNTRY_EN"})
    return reconcile(sales, src["crm_country"], "COUNTRY_CODE", validate=validate)


def reconciled_retailer_site(src: Mapping[str, DataFrame], *, validate: bool = True) -> DataFrame:
    """Sales and CRM retailer sites merged, sales values first."""
    return reconcile(
        src["sales_retailer_site"], src["crm_retailer_site"], "RETAILER_SITE_CODE", validate=validate
    )


# ---------------------------------------------------------------------------
# Dimensions.


def product(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING) -> TableSpec:
    """Product with its type and line."""
    joined = denormalize_chain(
        src["product"],
        [
            JoinStep(src["product_type"], "PRODUCT_TYPE_CODE", small=True),
            JoinStep(src["product_line"], "PRODUCT_LINE_CODE", small=True),
        ],
    )
    return TableSpec("Product", _conform(joined, mapping), "PRODUCT_id", (), 12)


def sales_staff(
    src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING, *, country: DataFrame | None = None
) -> TableSpec:
    """Sales staff with branch, reconciled country and sales territory."""
    country = country if country is not None else reconciled_country(src)
    joined = denormalize_chain(
        src["sales_staff"],
        [
            JoinStep(src["sales_branch"], "SALES_BRANCH_CODE", small=True),
            JoinStep(country, "COUNTRY_CODE", small=True),
            JoinStep(src["sales_territory"], "SALES_TERRITORY_CODE", small=True),
        ],
    )
    return TableSpec(
        "Sales_Staff", _conform(joined, mapping), "SALES_STAFF_id", ("MANAGER_id",), 23
    )


def retailer_contact(
    src: Mapping[str, DataFrame],
    mapping=COLUMN_MAPPING,
    *,
    country: DataFrame | None = None,
    site: DataFrame | None = None,
) -> TableSpec:
    """Retailer contacts with reconciled site, reconciled country and territory."""
    country = country if country is not None else reconciled_country(src)
    site = site if site is not None else reconciled_retailer_site(src)
    joined = denormalize_chain(
        src["retailer_contact"],
        [
            JoinStep(site, "RETAILER_SITE_CODE"),
            JoinStep(country, "COUNTRY_CODE", small=True),
            JoinStep(src["sales_territory"], "SALES_TERRITORY_CODE", small=True),
        ],
    )
    return TableSpec(
        "Retailer_Contact", _conform(joined, mapping), "RETAILER_CONTACT_id", ("RETAILER_id",), 23
    )


# Export columns that clash between retailer and headquarters extracts.
RETAILER_JUNK_COLUMNS = ("TRIAL219", "TRIAL222_x", "TRIAL222_y", "TRIAL222")


def retailer(
    src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING, *, country: DataFrame | None = None
) -> TableSpec:
    """Retailers with headquarters, type, segment, reconciled country and territory.

    Both the segment and the country carry ``LANGUAGE``; each is renamed right
    after its join so the two never clash.
    """
    country = country if country is not None else reconciled_country(src)
    joined = denormalize_chain(
        src["retailer"],
        [
            JoinStep(src["retailer_headquarters"], "RETAILER_CODEMR"),
            JoinStep(src["retailer_type"], "RETAILER_TYPE_CODE", small=True),
            JoinStep(
                src["retailer_segment"], "SEGMENT_CODE",
                rename=(("LANGUAGE", "SEGMENT_LANGUAGE_code"),), small=True,
            ),
            JoinStep(
                country, "COUNTRY_CODE",
                rename=(("LANGUAGE", "COUNTRY_LANGUAGE_code"),),
                drop=RETAILER_JUNK_COLUMNS, small=True,
            ),
            JoinStep(src["sales_territory"], "SALES_TERRITORY_CODE", small=True),
        ],
    )
    return TableSpec("Retailer", _conform(joined, mapping), "RETAILER_id", (), 22)


def _code_dimension(
    src: Mapping[str, DataFrame], source: str, table: str, key: str, mapping
) -> TableSpec:
    return TableSpec(table, _conform(src[source], mapping), key, (), 2)


def satisfaction_type(src, mapping=COLUMN_MAPPING) -> TableSpec:
    """Satisfaction levels from their code list."""
    return _code_dimension(src, "satisfaction_type", "Satisfaction_Type", "SATISFACTION_TYPE_id", mapping)


def course(src, mapping=COLUMN_MAPPING) -> TableSpec:
    """Training courses from their code list."""
    return _code_dimension(src, "course", "Course", "COURSE_id", mapping)


def return_reason(src, mapping=COLUMN_MAPPING) -> TableSpec:
    """Return reasons from their code list."""
    return _code_dimension(src, "return_reason", "Return_Reason", "RETURN_REASON_id", mapping)


# ---------------------------------------------------------------------------
# Facts.

ORDER_LINKS = (
    Link("Orders", "SALES_STAFF_id", "Sales_Staff"),
    Link("Orders", "RETAILER_CONTACT_id", "Retailer_Contact"),
)
ORDER_DETAIL_LINKS = (Link("Order_Details", "PRODUCT_id", "Product"),)
SALES_TARGET_LINKS = (
    Link("Sales_Target", "PRODUCT_id", "Product"),
    Link("Sales_Target", "SALES_STAFF_id", "Sales_Staff"),
)
# The five links a refresh resolves, in the order they are applied.
DEFAULT_LINKS = ORDER_LINKS + ORDER_DETAIL_LINKS + SALES_TARGET_LINKS
# Declared foreign keys a refresh leaves unresolved; callers can apply them.
MANAGER_LINK = Link("Sales_Staff", "MANAGER_id", None, "SALES_STAFF_id")
CONTACT_RETAILER_LINK = Link("Retailer_Contact", "RETAILER_id", "Retailer")

# Foreign keys whose value follows from another kept key of an order.
ORDER_REDUNDANT_KEYS = ("RETAILER_SITE_id", "SALES_BRANCH_id")


def orders_joined(src: Mapping[str, DataFrame]) -> DataFrame:
    """Order headers with their order method (source names)."""
    return denormalize_chain(
        src["order_header"], [JoinStep(src["order_method"], "ORDER_METHOD_CODE", small=True)]
    )


def orders(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING, *, header: DataFrame | None = None) -> TableSpec:
    """Order headers with their order method, without keys derivable elsewhere."""
    s = dict(src)
    if header is not None:
        s["order_header"] = header
    renamed = rename_columns(orders_joined(s), mapping)
    kept = keep_mapped_columns(exclude_columns(renamed, ORDER_REDUNDANT_KEYS), mapping)
    return TableSpec(
        "Orders", kept, "ORDER_TABLE_id", ("SALES_STAFF_id", "RETAILER_CONTACT_id"), 7, ORDER_LINKS
    )


def order_details(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING, *, lines: DataFrame | None = None) -> TableSpec:
    """Every order line."""
    lines = lines if lines is not None else src["order_details"]
    return TableSpec(
        "Order_Details", _conform(lines, mapping), "ORDER_DETAIL_id", ("PRODUCT_id",), 7,
        ORDER_DETAIL_LINKS,
    )


def returns(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING, *, items: DataFrame | None = None) -> TableSpec:
    """Every returned item; no links."""
    items = items if items is not None else src["returned_item"]
    return TableSpec("Returns", _conform(items, mapping), "RETURNS_id", (), 5)


def sales_target(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING, *, expected: int = 5) -> TableSpec:
    """Sales targets; the source ``Id`` becomes ``TARGET_id``."""
    renamed = rename_columns(rename_columns(src["sales_target"], mapping), {"Id": "TARGET_id"})
    return TableSpec(
        "Sales_Target", keep_mapped_columns(renamed, mapping), "TARGET_id",
        ("SALES_STAFF_id", "PRODUCT_id"), expected, SALES_TARGET_LINKS,
    )


def sales_target_measured(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING) -> TableSpec:
    """Sales targets keeping year, period and amount through an extended mapping."""
    return sales_target(src, extend_mapping(mapping, SALES_TARGET_MEASURES), expected=8)


def training(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING) -> TableSpec:
    """Training records: year, sales person, course. Keyless."""
    return TableSpec("Training", _conform(src["training"], mapping), None, (), 3)


def satisfaction(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING) -> TableSpec:
    """Satisfaction records: year, sales person, satisfaction type. Keyless."""
    return TableSpec("Satisfaction", _conform(src["satisfaction"], mapping), None, (), 3)


def sales_forecast(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING) -> TableSpec:
    """The product forecast file.

    Its business key is the product number, which repeats per month, so the
    own key ``SK_PRODUCT_id`` is a row number and not a product reference.
    """
    return TableSpec("Sales_Forecast", _conform(src["sales_forecast"], mapping), "PRODUCT_id", (), 4)


# The ten tables a full refresh builds from the operational sources, in load
# order: dimensions before the facts that link to them.
REFRESH_TABLES: dict[str, Callable[..., TableSpec]] = {
    "Product": product,
    "Sales_Staff": sales_staff,
    "Satisfaction_Type": satisfaction_type,
    "Course": course,
    "Retailer_Contact": retailer_contact,
    "Orders": orders,
    "Return_Reason": return_reason,
    "Returns": returns,
    "Order_Details": order_details,
    "Sales_Target": sales_target,
}

# Business-column counts each refresh table must have.
EXPECTED_COLUMNS = {
    "Product": 12,
    "Sales_Staff": 23,
    "Satisfaction_Type": 2,
    "Course": 2,
    "Retailer_Contact": 23,
    "Orders": 7,
    "Return_Reason": 2,
    "Returns": 5,
    "Order_Details": 7,
    "Sales_Target": 5,
}


def refresh_specs(src: Mapping[str, DataFrame], mapping=COLUMN_MAPPING, *, validate: bool = True) -> dict[str, TableSpec]:
    """Specs of the ten refresh tables; the reconciled copies are built once."""
    country = reconciled_country(src, validate=validate)
    site = reconciled_retailer_site(src, validate=validate)
    return {
        "Product": product(src, mapping),
        "Sales_Staff": sales_staff(src, mapping, country=country),
        "Satisfaction_Type": satisfaction_type(src, mapping),
        "Course": course(src, mapping),
        "Retailer_Contact": retailer_contact(src, mapping, country=country, site=site),
        "Orders": orders(src, mapping),
        "Return_Reason": return_reason(src, mapping),
        "Returns": returns(src, mapping),
        "Order_Details": order_details(src, mapping),
        "Sales_Target": sales_target(src, mapping),
    }
