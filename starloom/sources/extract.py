"""Extract the operational sources: declared schemas, checked reads, system split.

The three operational systems (sales, staff, CRM) arrive as one folder of
tables. Two tables exist in two systems (``country``, ``retailer_site``) and
are stored with one row per copy and a ``SOURCE_SYSTEM`` column; they are
split into ``sales_<table>`` and ``crm_<table>`` so the copies stay apart until
they are reconciled. The small code lists of all systems share one
``code_lookup`` table and are split into one source table per list, with the
column names each list has in its own system.

Every read is lazy; filters on ``SOURCE_SYSTEM`` and ``LOOKUP_NAME`` are
pushed into the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.operators.joins import broadcast_if_small


class SourceSchemaError(ValueError):
    """A source table lacks a declared column or holds it with another type."""


_TYPES = {"BIGINT": T.LongType(), "STRING": T.StringType(), "DOUBLE": T.DoubleType(),
          "INT": T.IntegerType(), "BOOLEAN": T.BooleanType()}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"NAME TYPE, NAME TYPE"`` (needs no Spark session)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


# Declared column names and types of each source table, in source order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_details": _schema(
        "ORDER_DETAIL_CODE BIGINT, ORDER_NUMBER BIGINT, PRODUCT_NUMBER BIGINT, QUANTITY BIGINT, "
        "UNIT_COST DOUBLE, UNIT_PRICE DOUBLE, UNIT_SALE_PRICE DOUBLE"
    ),
    "order_header": _schema(
        "ORDER_NUMBER BIGINT, RETAILER_NAME STRING, RETAILER_SITE_CODE BIGINT, "
        "RETAILER_CONTACT_CODE BIGINT, SALES_STAFF_CODE BIGINT, SALES_BRANCH_CODE BIGINT, "
        "ORDER_DATE STRING, ORDER_METHOD_CODE BIGINT, TRIAL477 STRING"
    ),
    "returned_item": _schema(
        "RETURN_CODE BIGINT, RETURN_DATE STRING, ORDER_DETAIL_CODE BIGINT, "
        "RETURN_REASON_CODE BIGINT, RETURN_QUANTITY BIGINT"
    ),
    "sales_target": _schema(
        "Id BIGINT, SALES_STAFF_CODE BIGINT, PRODUCT_NUMBER BIGINT, RETAILER_NAME STRING, "
        "RETAILER_CODE BIGINT, SALES_YEAR BIGINT, SALES_PERIOD BIGINT, SALES_TARGET DOUBLE"
    ),
    "product": _schema(
        "PRODUCT_NUMBER BIGINT, PRODUCT_TYPE_CODE BIGINT, INTRODUCTION_DATE STRING, "
        "PRODUCTION_COST DOUBLE, MARGIN DOUBLE, PRODUCT_IMAGE STRING, LANGUAGE STRING, "
        "PRODUCT_NAME STRING, DESCRIPTION STRING"
    ),
    "product_type": _schema(
        "PRODUCT_TYPE_CODE BIGINT, PRODUCT_LINE_CODE BIGINT, PRODUCT_TYPE_EN STRING"
    ),
    "sales_staff": _schema(
        "SALES_STAFF_CODE BIGINT, FIRST_NAME STRING, LAST_NAME STRING, POSITION_EN STRING, "
        "WORK_PHONE STRING, EXTENSION BIGINT, FAX STRING, EMAIL STRING, DATE_HIRED STRING, "
        "SALES_BRANCH_CODE BIGINT, MANAGER_CODE BIGINT"
    ),
    "sales_branch": _schema(
        "SALES_BRANCH_CODE BIGINT, ADDRESS1 STRING, ADDRESS2 STRING, CITY STRING, "
        "REGION STRING, POSTAL_ZONE STRING, COUNTRY_CODE BIGINT"
    ),
    "country": _schema(
        "COUNTRY_CODE BIGINT, COUNTRY STRING, COUNTRY_EN STRING, LANGUAGE STRING, "
        "CURRENCY_NAME STRING, FLAG_IMAGE STRING, SALES_TERRITORY_CODE BIGINT, "
        "SOURCE_SYSTEM STRING"
    ),
    "retailer_site": _schema(
        "RETAILER_SITE_CODE BIGINT, RETAILER_CODE BIGINT, ADDRESS1 STRING, ADDRESS2 STRING, "
        "CITY STRING, REGION STRING, POSTAL_ZONE STRING, COUNTRY_CODE BIGINT, "
        "ACTIVE_INDICATOR BIGINT, SOURCE_SYSTEM STRING"
    ),
    "retailer_contact": _schema(
        "RETAILER_CONTACT_CODE BIGINT, RETAILER_SITE_CODE BIGINT, FIRST_NAME STRING, "
        "LAST_NAME STRING, JOB_POSITION_EN STRING, EXTENSION BIGINT, FAX STRING, "
        "E_MAIL STRING, GENDER STRING"
    ),
    "code_lookup": _schema("LOOKUP_NAME STRING, CODE BIGINT, LABEL_EN STRING"),
}

# Each code list of code_lookup: list name -> (code column, label column) as
# the list is named in its own system.
CODE_LISTS: dict[str, tuple[str, str]] = {
    "product_line": ("PRODUCT_LINE_CODE", "PRODUCT_LINE_EN"),
    "order_method": ("ORDER_METHOD_CODE", "ORDER_METHOD_EN"),
    "return_reason": ("RETURN_REASON_CODE", "RETURN_DESCRIPTION_EN"),
    "sales_territory": ("SALES_TERRITORY_CODE", "TERRITORY_NAME_EN"),
    "course": ("COURSE_CODE", "COURSE_DESCRIPTION"),
    "satisfaction_type": ("SATISFACTION_TYPE_CODE", "SATISFACTION_TYPE_DESCRIPTION"),
    "retailer_type": ("RETAILER_TYPE_CODE", "RETAILER_TYPE_EN"),
}

# Columns each system's copy of a two-system table holds.
COPY_COLUMNS: dict[tuple[str, str], tuple[str, ...]] = {
    ("country", "sales"): ("COUNTRY_CODE", "COUNTRY", "LANGUAGE", "CURRENCY_NAME"),
    ("country", "crm"): ("COUNTRY_CODE", "COUNTRY_EN", "FLAG_IMAGE", "SALES_TERRITORY_CODE"),
    ("retailer_site", "sales"): (
        "RETAILER_SITE_CODE", "RETAILER_CODE", "ADDRESS1", "ADDRESS2", "CITY", "REGION",
        "POSTAL_ZONE", "COUNTRY_CODE", "ACTIVE_INDICATOR",
    ),
    ("retailer_site", "crm"): (
        "RETAILER_SITE_CODE", "RETAILER_CODE", "ADDRESS1", "ADDRESS2", "CITY", "REGION",
        "POSTAL_ZONE", "COUNTRY_CODE", "ACTIVE_INDICATOR",
    ),
}

SYSTEMS = ("sales", "crm")
SPLIT_TABLES = ("country", "retailer_site")


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SourceSchemaError` on a missing or differently typed column."""
    have = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SourceSchemaError(f"{name}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SourceSchemaError(
                f"{name}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def _footer_fault(name: str, uri: str, declared: T.StructType) -> str | None:
    """What is wrong with the schema of one Parquet file, from its footer alone."""
    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    with store.open_input_file(path) as file:
        columns = pq.read_metadata(file).schema.to_arrow_schema()
    wanted = set(declared.fieldNames())
    try:
        check_schema(f"{name} ({uri})", from_arrow_schema(pa.schema([c for c in columns if c.name in wanted])), declared)
    except SourceSchemaError as fault:
        return str(fault)
    return None


def check_files(spark: SparkSession, name: str, files: Sequence[str], declared: T.StructType) -> None:
    """Raise :class:`SourceSchemaError` if any of the files departs from the declared schema.

    Spark would fill a column that only some files lack with NULL. The footers
    are read by the executors.
    """

    def faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_footer_fault(name, uri, declared) for uri in batch.column("file").to_pylist()]
            yield pa.RecordBatch.from_pydict({"fault": pa.array(found, pa.string())})

    listed = spark.createDataFrame([(f,) for f in files], "file string")
    fault = listed.mapInArrow(faults, "fault string").agg(F.min("fault")).first()[0]
    if fault:
        raise SourceSchemaError(fault)


def read_table(
    spark: SparkSession, path: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one Parquet source table with its declared schema.

    The schema of every file (footer metadata only) is checked first, so a
    missing or mistyped column fails before any row is read.
    """
    declared = schema or SOURCE_SCHEMAS[name]
    found = spark.read.parquet(path)
    check_schema(name, found.schema, declared)
    files = found.inputFiles()
    if len(files) > 1:
        check_files(spark, name, files, declared)
    return spark.read.schema(declared).parquet(path)


def split_copy(df: DataFrame, table: str, system: str) -> DataFrame:
    """The rows and columns of one system's copy of a two-system table."""
    cols = COPY_COLUMNS[(table, system)]
    return df.where(F.col("SOURCE_SYSTEM") == F.lit(system)).select(*cols)


def split_code_list(code_lookup: DataFrame, list_name: str) -> DataFrame:
    """One code list as its own source table, with its system's column names."""
    code, label = CODE_LISTS[list_name]
    return code_lookup.where(F.col("LOOKUP_NAME") == F.lit(list_name)).select(
        F.col("CODE").alias(code), F.col("LABEL_EN").alias(label)
    )


@dataclass
class Sources(Mapping):
    """Lazily read source tables by name (``sales_country``, ``course``, ...)."""

    tables: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def without_rows(self) -> "Sources":
        """The same tables with no rows, for questions that column names and types answer."""
        return Sources({name: df.limit(0) for name, df in self.tables.items()})

    def with_tables(self, **extra: DataFrame) -> "Sources":
        merged = dict(self.tables)
        merged.update(extra)
        return Sources(merged)


def raw_tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """The given tables of ``source_dir`` (``<name>.parquet`` each), schema-checked."""
    names = list(names) if names is not None else list(SOURCE_SCHEMAS)
    base = source_dir.rstrip("/")
    return {n: read_table(spark, f"{base}/{n}.parquet", n) for n in names}


# Tables of which later extracts bring only what has changed, and the columns that name their rows.
CHANGED_TABLES = {
    "product": "PRODUCT_NUMBER",
    "sales_staff": "SALES_STAFF_CODE",
    "order_header": "ORDER_NUMBER",
    "order_details": "ORDER_DETAIL_CODE",
}


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` as it is after an extract of changes.

    ``changes`` has the table's columns and REMOVED: 1 for a row that is gone, else the
    row as it is now. All rows of ``table`` with a ``key`` that occurs there make way;
    other rows stay, repeated ones and those without a key included.
    """
    kept = table.join(broadcast_if_small(changes.select(key)), key, "left_anti").select(*table.columns)
    return kept.unionByName(changes.where(F.col("REMOVED") != 1).select(*table.columns))


def later_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables of ``source_dir`` with the changes applied that lie beside them as ``<table>_changes.parquet``."""
    raw = raw_tables(spark, source_dir)
    for name, key in CHANGED_TABLES.items():
        schema = T.StructType([*SOURCE_SCHEMAS[name].fields, T.StructField("REMOVED", T.LongType())])
        changes = read_table(spark, f"{source_dir.rstrip('/')}/{name}_changes.parquet", f"{name}_changes", schema)
        raw[name] = apply_changes(raw[name], changes, key)
    return raw


def extract_later_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The sources of ``source_dir`` as a later extract holds them, with their changes applied."""
    return split_sources(later_raw_tables(spark, source_dir))


# The system whose copy is used where several hold a table of one name. The copies of
# SPLIT_TABLES are all used: they are reconciled with each other.
PRECEDENCE = {"sales_staff": "staff", "sales_branch": "staff"}


class UnsettledOverlapError(ValueError):
    """Two systems hold a table of one name, and nothing says which copy to use."""


def copies_in_use(
    systems: Mapping[str, Mapping[str, DataFrame]], precedence: Mapping[str, str] = PRECEDENCE
) -> dict[tuple[str, str], bool]:
    """For each (system, table), whether the warehouse is loaded from that copy.

    A copy is replaced whole or not at all, whichever system is read first. Where the
    preferred system lacks the table, the only other copy is used.
    """
    holders: dict[str, list[str]] = {}
    for system, tables in systems.items():
        for name in tables:
            holders.setdefault(name, []).append(system)
    used = {}
    for name, own in holders.items():
        if len(own) > 1 and name not in SPLIT_TABLES and precedence.get(name) not in own:
            raise UnsettledOverlapError(f"{name} comes from {', '.join(sorted(own))}; name the one to use")
        for system in own:
            used[system, name] = len(own) == 1 or name in SPLIT_TABLES or system == precedence[name]
    return used


def sources_of_systems(systems: Mapping[str, Mapping[str, DataFrame]], precedence: Mapping[str, str] = PRECEDENCE) -> Sources:
    """The copies in use as one set of sources; those of ``SPLIT_TABLES`` are named after their system."""
    used = copies_in_use(systems, precedence)
    return Sources({
        f"{system}_{name}" if name in SPLIT_TABLES else name: systems[system][name] for (system, name), use in used.items() if use
    })


def systems_report(systems: Mapping[str, Mapping[str, DataFrame]], precedence: Mapping[str, str] = PRECEDENCE) -> DataFrame:
    """Per system and table, also if it is empty, the rows read and whether this copy is in use."""
    used, rows = copies_in_use(systems, precedence), None
    for (system, name), use in used.items():
        counted = systems[system][name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(system).alias("source_system"), F.lit(name).alias("table_name"), "row_count", F.lit(use).alias("in_use")
        )
        rows = counted if rows is None else rows.union(counted)
    return rows


def split_sources(raw: Mapping[str, DataFrame]) -> Sources:
    """Split two-system tables by system and code lists by list name."""
    out: dict[str, DataFrame] = {}
    for name, df in raw.items():
        if name in SPLIT_TABLES:
            for system in SYSTEMS:
                out[f"{system}_{name}"] = split_copy(df, name, system)
        elif name == "code_lookup":
            for list_name in CODE_LISTS:
                out[list_name] = split_code_list(df, list_name)
        else:
            out[name] = df
    return Sources(out)


def extract_sources(spark: SparkSession, source_dir: str, names=None) -> Sources:
    """Read and split every source table of ``source_dir``."""
    return split_sources(raw_tables(spark, source_dir, names))


def extract_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows read per resulting source table, in one job.

    Both copies of each two-system table and every code list always appear,
    with 0 when empty. Repeated rows count.
    """
    parts = []
    expected = []
    for name, df in raw.items():
        if name in SPLIT_TABLES:
            names = [f"{s}_{name}" for s in SYSTEMS]
            expected += names
            parts.append(
                df.where(F.col("SOURCE_SYSTEM").isin(*SYSTEMS))
                .groupBy(F.concat(F.col("SOURCE_SYSTEM"), F.lit("_" + name)).alias("source_table"))
                .agg(F.count(F.lit(1)).alias("row_count"))
            )
        elif name == "code_lookup":
            expected += list(CODE_LISTS)
            parts.append(
                df.where(F.col("LOOKUP_NAME").isin(*CODE_LISTS))
                .groupBy(F.col("LOOKUP_NAME").alias("source_table"))
                .agg(F.count(F.lit(1)).alias("row_count"))
            )
        else:
            expected.append(name)
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("source_table"), "row_count"
                )
            )
    spark = next(iter(raw.values())).sparkSession
    names = spark.createDataFrame([(n,) for n in expected], "source_table string")
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    return names.join(counted, "source_table", "left").select(
        "source_table", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )
