"""File round trips: headed CSV folders, partitioned Parquet and JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL is written as \N and an empty string as "", so the two stay distinct;
# quotes are doubled inside quoted fields, so text with commas or quotes survives.
# White space at the ends of a value and line breaks inside it are kept.
_CSV = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**_CSV, "emptyValue": '""'}
CSV_READ_OPTIONS = {**_CSV, "mode": "FAILFAST", "multiLine": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder; an existing one is an error, never overwritten."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder; its header says which column is which, ``schema`` their types.

    Columns that the schema lacks are left out, and columns that the files lack
    are null.  Files of one folder must have the same header.
    """
    names = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    stored = T.StructType([schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in names])
    read = spark.read.schema(stored).options(**CSV_READ_OPTIONS, enforceSchema="false").csv(path)
    return read.select(*[F.col(f"`{f.name}`") if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the written copy, so that it is computed once."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
