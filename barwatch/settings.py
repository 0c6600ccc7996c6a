"""Deployment settings, read from the Spark configuration of the running session."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SLICE_ROWS = "spark.barwatch.sliceRows"
TASK_ROWS = "spark.barwatch.taskRows"
BROADCAST_ROWS = "spark.barwatch.broadcastRows"
TABLE_BUCKETS = "spark.barwatch.tableBuckets"
PLAIN_CSV_ROWS = "spark.barwatch.plainCsvRows"
JDBC_URL = "spark.barwatch.jdbc.url"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth splitting across tasks."""
    return int(spark.conf.get(SLICE_ROWS, "50000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the limit on average rows per task when sorting or aggregating whole series."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "500000"))


def get_table_buckets(spark: SparkSession) -> int:
    """Return the minimum number of hash buckets for a new updatable table."""
    return int(
        spark.conf.get(TABLE_BUCKETS, str(spark.sparkContext.defaultParallelism))
    )


def get_plain_csv_rows(spark: SparkSession) -> int:
    """Return the maximum row count for writing a table as uncompressed CSV."""
    return int(spark.conf.get(PLAIN_CSV_ROWS, "100000"))


def get_jdbc_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL of the SQL database, or ``None`` if it is not configured."""
    return spark.conf.get(JDBC_URL, None) or None


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with the driver and executors in one process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
