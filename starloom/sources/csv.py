"""Comma-separated extracts with a header row (forecast and inventory files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.extract import _schema

# Declared columns of the comma-separated extracts.
CSV_SCHEMAS = {
    "sales_forecast": _schema(
        "PRODUCT_NUMBER BIGINT, YEAR BIGINT, MONTH BIGINT, EXPECTED_VOLUME BIGINT"
    ),
    "inventory_level": _schema(
        "INVENTORY_YEAR BIGINT, INVENTORY_MONTH BIGINT, PRODUCT_NUMBER BIGINT, INVENTORY_COUNT BIGINT"
    ),
}


def scan_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Read a header-row CSV file or folder.

    With ``schema`` the columns are typed as declared (the production path:
    no extra pass over the data); without it types are inferred, which reads
    the data once more.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
