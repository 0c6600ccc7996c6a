"""Upserts and deletes by key on a plain Parquet table, using dynamic partition overwrite."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from barwatch import schemas, settings
from barwatch.functions.columns import derive, create_empty_df, named, quoted
from barwatch.plans.shuffles import hash_bucket_expr
from barwatch.plans.skew import join_lookup
from barwatch.plans.staging import row_count, stage, stage_and_measure
from barwatch.sources.files import exists, list_folder, read_parquet

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

ROWS_PER_BUCKET = 1_000_000
# An update compacts files below this size together with the new rows of their bucket.
SMALL_FILE_BYTES = 2_000_000

_BUCKET_PREFIX = "bucket_of_"
_MONTH_BUCKET = f"{_BUCKET_PREFIX}month"
_STAGING_PREFIX = ".spark-staging-"


class SharedKeys:
    """Distinct keys reused across lookups and updates, staged once per bucketing scheme."""

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._located: dict[str, tuple[DataFrame, set[int]]] = {}

    def locate(self, bucket_expr: str) -> tuple[DataFrame, set[int]]:
        """Return the staged keys and the bucket IDs that ``bucket_expr`` maps them to."""
        if bucket_expr not in self._located:
            keys, metrics = stage_and_measure(
                self._keys, buckets=f"collect_set({bucket_expr})"
            )
            self._located[bucket_expr] = keys, set(metrics["buckets"])
        return self._located[bucket_expr]


class KeyedTable:
    """A Parquet table partitioned into buckets, where an update rewrites only the affected ones.

    The directory contains only current rows, so any Parquet reader can use it. The size of the
    first write sets the number of hash buckets, which is recorded in the partition column's name.
    Only one job may open the table at a time. A DataFrame read from it is stale after the next
    write.

    Args:
        key: the non-null columns that identify the rows to replace. Keys need not be unique.
        cluster_by: the columns hashed to assign a bucket. Defaults to the key.
        month_of: a date or timestamp column to partition by month instead of by hash, so updating
            recent rows leaves older months untouched. With either scheme, the key must determine
            the bucketing columns.
        compression: the Parquet codec for new files. Defaults to the session's codec.
        rebalance: let adaptive query execution (AQE) size the write tasks. This avoids a sampling
            pass on each write, but large buckets are split only when AQE is enabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        cluster_by: Sequence[str] | None = None,
        month_of: str | None = None,
        compression: str | None = None,
        rebalance: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._cluster_by = cluster_by or key
        self._month_of = month_of
        self._compression = compression
        self._rebalance = rebalance
        self._finish_interrupted_write()

    def is_new(self) -> bool:
        """Return True if no write to the table has completed yet."""
        return not (
            self._bucket_folders(self.path)
            or exists(self.spark, f"{self.path}/_SUCCESS")
        )

    def bucket_count(self, initial_rows: DataFrame | int | None = None) -> int:
        """Return the table's hash bucket count, or the count that ``initial_rows`` would give it.

        ``initial_rows`` can be a DataFrame or, if already known, its row count.
        """
        if bucket_dirs := self._bucket_folders(self.path):
            return int(bucket_dirs[0].partition("=")[0].removeprefix(_BUCKET_PREFIX))
        num_rows = (
            initial_rows if isinstance(initial_rows, int) else row_count(initial_rows)
        )
        required_buckets = math.ceil(num_rows / ROWS_PER_BUCKET)
        return max(required_buckets, settings.get_table_buckets(self.spark))

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._read_buckets(self._stored_buckets())

    def lookup(self, keys: DataFrame | SharedKeys) -> DataFrame:
        """Return the rows that match ``keys``, which must include the bucketing columns."""
        if not self._stored_buckets():
            return self.read()
        keys, buckets = self._locate(keys)
        matched_df = join_lookup(
            self._read_buckets(buckets), keys, keys.columns, "left_semi"
        )
        return matched_df.selectExpr(*self.schema.names)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys`` map to, for callers doing their own join."""
        buckets = self._stored_buckets()
        if buckets:
            buckets_expr = f"collect_set({self._bucket_of_row(self._bucket_column())})"
            buckets &= set(keys.selectExpr(buckets_expr).first()[0])
        return self._read_buckets(buckets)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "static")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, without reading existing rows."""
        self._write(df, "append")

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame | SharedKeys | None = None,
        buckets: int = 0,
    ) -> None:
        """Replace the existing rows for ``keys`` with ``df``. The operation is idempotent.

        ``keys`` defaults to the keys in ``df``. Pass a superset to also delete keys that no longer
        have rows. ``df`` is read several times, so stage it if it is expensive to compute.

        Args:
            buckets: the number of hash buckets that ``df`` is already partitioned by. Unless the
                table has a different bucket count, it is read once and written without a shuffle.
        """
        keys, prebucketed_df = df if keys is None else keys, create_empty_df(
            self.spark, self.schema
        )
        bucket_col = (
            f"{_BUCKET_PREFIX}{buckets}" if buckets and not self._month_of else None
        )
        existing_buckets = self._stored_buckets()
        if bucket_col and (not existing_buckets or bucket_col == self._bucket_column()):
            df, prebucketed_df = prebucketed_df, df.to(self.schema)
        if not existing_buckets:
            self._write(df, "dynamic", prebucketed_df, bucket_col)
            return
        keys, affected_buckets = self._locate(
            keys if isinstance(keys, SharedKeys) else self._keys_of(keys)
        )
        if not row_count(keys):
            return

        def read_retained_rows(file_filter: str) -> DataFrame:
            return join_lookup(
                self._read_buckets(affected_buckets, file_filter),
                keys,
                keys.columns,
                "left_anti",
            )

        # A broadcast join keeps the rows of a large file colocated, so they need no repartitioning.
        can_broadcast = row_count(keys) <= settings.broadcast_rows(self.spark)
        is_large_file = (
            f"_metadata.file_size >= {SMALL_FILE_BYTES}" if can_broadcast else "false"
        )
        shuffle_df = read_retained_rows(f"NOT ({is_large_file})").unionByName(
            df.selectExpr(*self.schema.names)
        )
        colocated_df = (
            prebucketed_df.unionByName(read_retained_rows(is_large_file))
            if can_broadcast
            else prebucketed_df
        )
        observation = self._write(shuffle_df, "dynamic", colocated_df)
        # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
        for bucket in affected_buckets - set(observation.get["buckets"]):
            self._empty(f"{self.path}/{self._bucket_column()}={bucket}")

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows with the given keys."""
        self.replace(create_empty_df(self.spark, self.schema), keys)

    def changes(self, df: DataFrame, merge_fn: MergeFunction) -> DataFrame:
        """Stage and return the rows of ``merge_fn(existing_df, df)`` that are not in the table.

        ``merge_fn`` receives the existing rows for the keys in ``df`` and returns one row per key.
        """
        existing_df = self.lookup(self._keys_of(df))
        return stage(
            merge_fn(existing_df, df)
            .selectExpr(*self.schema.names)
            .subtract(existing_df)
        )

    def merge(self, df: DataFrame, merge_fn: MergeFunction) -> None:
        """Upsert the result of :meth:`changes`. Unchanged rows trigger no file rewrites."""
        self.replace(self.changes(df, merge_fn))

    def _keys_of(self, df: DataFrame) -> DataFrame:
        bucketing_cols = [self._month_of] if self._month_of else self._cluster_by
        return df.select(*dict.fromkeys([*self.key, *bucketing_cols]))

    def _bucket_folders(self, path: str) -> list[str]:
        return [
            n for n in list_folder(self.spark, path) if n.startswith(_BUCKET_PREFIX)
        ]

    def _stored_buckets(self) -> set[int]:
        return {int(name.partition("=")[2]) for name in self._bucket_folders(self.path)}

    def _bucket_column(self, initial_rows: DataFrame | None = None) -> str:
        if self._month_of:
            return _MONTH_BUCKET
        return f"{_BUCKET_PREFIX}{self.bucket_count(initial_rows)}"

    def _bucket_of_row(self, bucket_col: str) -> str:
        if self._month_of:
            return f"100 * year({quoted(self._month_of)}) + month({quoted(self._month_of)})"
        cast_exprs = (
            f"{quoted(n)}::{self.schema[n].dataType.simpleString()}"
            for n in self._cluster_by
        )
        return hash_bucket_expr(
            cast_exprs, int(bucket_col.removeprefix(_BUCKET_PREFIX))
        )

    def _locate(self, keys: DataFrame | SharedKeys) -> tuple[DataFrame, set[int]]:
        """Return the staged distinct keys and the existing buckets that they map to."""
        shared_keys = (
            keys if isinstance(keys, SharedKeys) else SharedKeys(keys.distinct())
        )
        staged_keys, buckets = shared_keys.locate(
            self._bucket_of_row(self._bucket_column())
        )
        return staged_keys, self._stored_buckets() & buckets

    def _read_buckets(self, buckets: set[int], file_filter: str = "true") -> DataFrame:
        if not buckets:
            return create_empty_df(self.spark, self.schema)
        bucket_col = self._bucket_column()
        read_schema = schemas.schema(self.schema, **{bucket_col: schemas.INT})
        predicate = f"{bucket_col} IN ({', '.join(map(str, sorted(buckets)))}) AND {file_filter}"
        return (
            read_parquet(self.spark, self.path, read_schema)
            .where(predicate)
            .drop(bucket_col)
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        colocated_df: DataFrame | None = None,
        bucket_col: str | None = None,
    ) -> Observation:
        """Write ``df`` and return an observation of the ``buckets`` that received rows.

        Additional rows in ``colocated_df`` keep their partitioning and are written without a
        shuffle. ``bucket_col`` names the partition column of a new table, which is otherwise
        derived from the row count.
        """
        bucket_col, observation = bucket_col or self._bucket_column(df), Observation()

        def with_bucket(input_df: DataFrame) -> DataFrame:
            return derive(
                input_df.to(self.schema),
                **{bucket_col: self._bucket_of_row(bucket_col)},
            )

        # Both strategies write a small bucket to one file and split a large one by input partition.
        if self._rebalance:
            output_df = with_bucket(df).hint("rebalance", bucket_col)
        else:
            tagged_df = derive(with_bucket(df), _source="spark_partition_id()")
            output_df = tagged_df.repartitionByRange(bucket_col, "_source").drop(
                "_source"
            )
        if colocated_df is not None:
            output_df = output_df.unionByName(with_bucket(colocated_df))
        self._save(
            output_df.observe(
                observation, *named(buckets=f"collect_set({bucket_col})")
            ),
            mode,
        )
        return observation

    def _save(self, bucketed_df: DataFrame, mode: str) -> None:
        writer = bucketed_df.write.partitionBy(bucketed_df.columns[-1])
        if mode != "append":
            writer = writer.option("partitionOverwriteMode", mode)
            mode = "overwrite"
        writer.mode(mode).parquet(self.path, compression=self._compression)

    def _empty(self, path: str) -> None:
        create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(path)

    def _finish_interrupted_write(self) -> None:
        """Recover buckets that an interrupted job had fully written but not yet moved into place.

        Spark commits a partition by deleting the old directory and renaming the new one. If the
        application dies in between, the only copy of that bucket is in Spark's staging directory.
        """
        names = list_folder(self.spark, self.path)
        for staging_dir in (
            f"{self.path}/{n}" for n in names if n.startswith(_STAGING_PREFIX)
        ):
            if exists(self.spark, f"{staging_dir}/_SUCCESS") and self._bucket_folders(
                staging_dir
            ):
                self._save(
                    read_parquet(self.spark, staging_dir, self.schema), "dynamic"
                )
                self._empty(staging_dir)
