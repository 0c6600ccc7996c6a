"""Readers for the CSV and Parquet directories written by this library."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwatch.schemas import RAW_BARS

# Standard, lossless CSV: doubled quotes, preserved whitespace and microsecond timestamps. A null
# is written as an empty field and an empty string as a pair of quotes.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark reads any field equal to nullValue as null, and the default is the empty string. A sentinel
# that never occurs in the data keeps quoted empty strings distinct from empty fields.
_NULL_MARKER = "\0null\0"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`barwatch.sinks.files.write_csv`, failing on malformed data."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, recursiveFileLookup="true"
    )
    return reader.csv(
        path,
        nullValue=_NULL_MARKER,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_bars_parquet(
    spark: SparkSession, path: str, schema: StructType = RAW_BARS
) -> DataFrame:
    """Read bars from Parquet, using the raw feed schema by default."""
    return read_parquet(spark, path, schema)


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on any Hadoop file system."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]
