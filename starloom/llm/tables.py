"""Reading source tables and telling their rows apart."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import staged

#: Word separators of every operator here: the space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, on any file system Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_place(stored_rows: DataFrame) -> Column:
    """Which file a row stands in, as a hash of its path, and where in that file.

    Two reads of a table can be matched by it. A number counted up within
    partitions couldn't: files are split by the cores at hand, which change when
    executors come or go between the reads.
    """
    metadata = stored_rows.metadataColumn("_metadata")
    return F.struct(F.xxhash64(metadata["file_path"]).alias("file"), metadata["row_index"].alias("index"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` itself if its rows have a place in a file, else a stored copy whose rows do."""
    try:
        df.select(row_place(df)).schema
        return df
    except AnalysisException:
        return staged(df, label)


def extended_schema(df: DataFrame, columns: list[str], fields: str) -> StructType:
    """The schema of some columns of ``df``, whatever their names, followed by new ``fields``."""
    return StructType([*(df.schema[c] for c in columns), *StructType.fromDDL(fields).fields])
