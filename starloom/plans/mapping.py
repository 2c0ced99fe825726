"""The warehouse column mapping.

Every source column that the warehouse keeps has one entry here: the key is
the source spelling, the value the warehouse name. The text after the last
underscore of a warehouse name is its type suffix (see
``starloom.functions.suffix_types``). The values double as the column whitelist: a
column whose name is not a value of the mapping is not loaded.
"""

from __future__ import annotations

from types import MappingProxyType

# Source column name -> warehouse column name (72 entries, 71 distinct names;
# EMAIL and E_MAIL share one target). Names must match exactly, case included.
_COLUMN_MAPPING = {
    "ACTIVE_INDICATOR": "ACTIVE_INDICATOR_bool",
    "ADDRESS1": "ADDRESS1_address",
    "ADDRESS2": "ADDRESS2_address",
    "CITY": "CITY_name",
    "COMPANY_NAME": "COMPANY_name",
    "COUNTRY_CODE": "COUNTRY_id",
    "COUNTRY_EN": "COUNTRY_name",
    "COURSE_CODE": "COURSE_id",
    "COURSE_DESCRIPTION": "COURSE_description",
    "COUNTRY_LANGUAGE_code": "COUNTRY_LANGUAGE_code",
    "CURRENCY_NAME": "CURRENCY_name",
    "DATE_HIRED": "DATE_HIRED_date",
    "DESCRIPTION": "PRODUCT_description",
    "EMAIL": "EMAIL_address",
    "EXPECTED_VOLUME": "EXPECTED_VOLUME_number",
    "EXTENSION": "EXTENSION_number",
    "E_MAIL": "EMAIL_address",
    "FAX": "FAX_phone",
    "FIRST_NAME": "FIRST_NAME_name",
    "FLAG_IMAGE": "FLAG_image",
    "GENDER": "GENDER_char",
    "INTRODUCTION_DATE": "PRODUCT_INTRODUCTION_DATE_date",
    "JOB_POSITION_EN": "JOB_POSITION_name",
    "LANGUAGE": "LANGUAGE_name",
    "LAST_NAME": "LAST_NAME_name",
    "MANAGER_CODE": "MANAGER_id",
    "MARGIN": "PRODUCT_MARGIN_percentage",
    "MONTH": "MONTH_number",
    "ORDER_DATE": "ORDER_DATE_date",
    "ORDER_DETAIL_CODE": "ORDER_DETAIL_id",
    "ORDER_METHOD_CODE": "ORDER_METHOD_id",
    "ORDER_METHOD_EN": "ORDER_METHOD_name",
    "ORDER_NUMBER": "ORDER_TABLE_id",
    "PHONE": "PHONE_phone",
    "POSITION_EN": "POSITION_name",
    "POSTAL_ZONE": "POSTAL_ZONE_code",
    "PRODUCTION_COST": "PRODUCT_PRODUCTION_COST_money",
    "PRODUCT_IMAGE": "PRODUCT_image",
    "PRODUCT_LINE_CODE": "PRODUCT_LINE_id",
    "PRODUCT_LINE_EN": "PRODUCT_LINE_name",
    "PRODUCT_NAME": "PRODUCT_name",
    "PRODUCT_NUMBER": "PRODUCT_id",
    "PRODUCT_TYPE_CODE": "PRODUCT_TYPE_id",
    "PRODUCT_TYPE_EN": "PRODUCT_TYPE_name",
    "QUANTITY": "QUANTITY_number",
    "REGION": "REGION_name",
    "RETAILER_CODE": "RETAILER_id",
    "RETAILER_CODEMR": "RETAILER_MR_id",
    "RETAILER_CONTACT_CODE": "RETAILER_CONTACT_id",
    "RETAILER_NAME": "RETAILER_name",
    "RETAILER_SITE_CODE": "RETAILER_SITE_id",
    "RETAILER_TYPE_CODE": "RETAILER_TYPE_id",
    "RETAILER_TYPE_EN": "RETAILER_TYPE_name",
    "RETURN_CODE": "RETURNS_id",
    "RETURN_DATE": "RETURN_DATE_date",
    "RETURN_DESCRIPTION_EN": "RETURN_REASON_description",
    "RETURN_QUANTITY": "RETURN_QUANTITY_number",
    "RETURN_REASON_CODE": "RETURN_REASON_id",
    "SALES_BRANCH_CODE": "SALES_BRANCH_id",
    "SALES_STAFF_CODE": "SALES_STAFF_id",
    "SALES_TERRITORY_CODE": "SALES_TERRITORY_id",
    "SATISFACTION_TYPE_CODE": "SATISFACTION_TYPE_id",
    "SATISFACTION_TYPE_DESCRIPTION": "SATISFACTION_TYPE_description",
    "SEGMENT_CODE": "SEGMENT_code",
    "SEGMENT_LANGUAGE_code": "SEGMENT_LANGUAGE_code",
    "TERRITORY_NAME_EN": "TERRITORY_name",
    "UNIT_COST": "UNIT_COST_money",
    "UNIT_PRICE": "UNIT_PRICE_money",
    "UNIT_SALE_PRICE": "UNIT_SALE_PRICE_money",
    "WORK_PHONE": "WORK_PHONE_phone",
    "YEAR": "YEAR_number",
    "TARGET_id": "TARGET_id",
}

COLUMN_MAPPING = MappingProxyType(_COLUMN_MAPPING)

# Extra entries a caller adds to keep the period and amount of a sales target.
SALES_TARGET_MEASURES = MappingProxyType(
    {
        "SALES_YEAR": "SALES_YEAR_number",
        "SALES_PERIOD": "SALES_PERIOD_number",
        "SALES_TARGET": "SALES_TARGET_money",
    }
)


def extend_mapping(base, extra) -> MappingProxyType:
    """Return a read-only mapping holding ``base`` plus ``extra`` (``extra`` wins)."""
    merged = dict(base)
    merged.update(extra)
    return MappingProxyType(merged)
