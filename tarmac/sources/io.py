"""Scans and sinks.

Raw dumps arrive as header CSV or Parquet; every stored table is Parquet,
written whole with overwrite so a rerun after a stop replaces, never appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The raw airline inputs, one Parquet file or folder each in a data folder.
RAW_TABLES = (
    "flight_records",
    "flight_dump_recent",
    "plane_registry",
    "airport_list",
    "carrier_codes",
    "carrier_names",
)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a folder of header CSV files.

    Without a schema every column is read as text, named by the header line.
    Fields may be quoted with double quotes (a doubled quote inside is one
    quote) and may span lines. An empty field reads as null. Spaces, tabs and
    non-ASCII letters inside and around fields are kept exactly.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder: quotes only where needed; null and '' as an empty unquoted field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its stored types."""
    return spark.read.parquet(path)


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw input ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store ``df`` as Parquet at ``path``, replacing any previous version.

    With ``partition_by`` the table is laid out in one folder per value, so a
    read filtered on those columns lists only the matching folders. Rows are
    first gathered by those columns, large values in several tasks, so that each
    folder gets few files.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table stored by ``write_table``."""
    return spark.read.parquet(path)
