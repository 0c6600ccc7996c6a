"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so corpus changes need no full recount. An insert adds a document's counts, a
delete subtracts them, and an update does both, which also regroups a document whose source or
language was corrected. A commit processes only its batch, plus one row per group.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from barwatch.functions.columns import create_empty_df, named
from barwatch.sources.files import exists, list_folder, read_parquet

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
TOTALS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in GROUP]
    + [StructField(name, LongType()) for name in MEASURES]
)
_COMMIT_NAME = re.compile(r"commit-(\d{10})-([0-9a-f]{32})")


def build_insert_deltas(token_counts: DataFrame) -> DataFrame:
    """Build deltas that add rows returned by :func:`barwatch.llm.token_counts.count_tokens`."""
    return _build_signed_deltas(token_counts, 1)


def build_delete_deltas(token_counts: DataFrame) -> DataFrame:
    """Build deltas that subtract rows, given the counts they were inserted with."""
    return _build_signed_deltas(token_counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace the previous counts of rows with their current counts."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Token totals stored as Parquet, with one subdirectory per committed batch.

    A single write stores the totals and records the batch as applied, and takes effect once Spark
    writes the ``_SUCCESS`` marker. Commits are therefore idempotent and atomic: a replayed batch or
    a failed write changes nothing. Concurrent reads are safe; only one writer may commit at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply ``deltas``, or return ``False`` without reading data if already committed.

        Can be passed directly to ``foreachBatch``. A null source or language forms its own group.
        Duplicate rows are each counted and an empty batch leaves the totals unchanged. A group is
        dropped once all its totals are 0. Batches are commutative: a delete that arrives before its
        insert leaves the totals too low, possibly negative, until the insert is committed.
        """
        attempts = self._attempts()
        if self._latest(attempts, batch_id):
            return False
        combined = self._read(self._latest(attempts)).unionByName(
            deltas.select(*TOTALS_SCHEMA.names)
        )
        sums = {name: f"coalesce(sum({name}), 0)" for name in MEASURES}
        totals = combined.groupBy(*GROUP).agg(*named(**sums))
        version = int(attempts[-1][1]) + 1 if attempts else 0
        path = f"{self._path}/commit-{version:010d}-{_hash_batch_id(batch_id)}"
        writer = totals.where(" OR ".join(f"{name} <> 0" for name in MEASURES)).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return True

    def totals(self, as_of_batch: int | str | None = None) -> DataFrame:
        """Return the latest totals, or those as of a given batch; empty before the first commit."""
        commit_name = self._latest(self._attempts(), as_of_batch)
        if commit_name is None and as_of_batch is not None:
            raise KeyError(f"batch {as_of_batch} has not been committed")
        return self._read(commit_name)

    def _attempts(self) -> list[re.Match]:
        names = sorted(list_folder(self._spark, self._path))
        return list(filter(None, map(_COMMIT_NAME.fullmatch, names)))

    def _latest(
        self, attempts: list[re.Match], batch_id: int | str | None = None
    ) -> str | None:
        """Return the name of the latest successful commit, optionally filtered by ``batch_id``."""
        for attempt in reversed(attempts):
            matches_batch = batch_id is None or attempt[2] == _hash_batch_id(batch_id)
            if matches_batch and exists(
                self._spark, f"{self._path}/{attempt[0]}/_SUCCESS"
            ):
                return attempt[0]
        return None

    def _read(self, commit_name: str | None) -> DataFrame:
        if commit_name is None:
            return create_empty_df(self._spark, TOTALS_SCHEMA)
        return read_parquet(self._spark, f"{self._path}/{commit_name}", TOTALS_SCHEMA)


def _build_signed_deltas(token_counts: DataFrame, sign: int) -> DataFrame:
    amounts = {"n_docs": "1", "n_tokens": "n_tokens", "n_bytes": "n_bytes"}
    return token_counts.select(
        *GROUP, *named(**{n: f"{sign}L * {a}" for n, a in amounts.items()})
    )


def _hash_batch_id(batch_id: int | str) -> str:
    return hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
