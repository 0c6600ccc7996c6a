"""Shared test helpers for building test data, running DuckDB queries and comparing rows."""

from __future__ import annotations

import contextlib
import io
import itertools
import json
import math
import random
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwatch import schemas
from barwatch.plans import staging
from barwatch.sources.payloads import ENTRY_FIELDS, SERIES_KEY
from barwatch.sources.tables import LANDED_TABLES

START = datetime(2024, 1, 1)
NOW = datetime(2025, 1, 1)


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after Monday, 1 January 2024."""
    return START + timedelta(days=number)


def bar(
    number: float, price: float = 100.0, ticker: str | None = "AAA", **changes
) -> dict:
    """Build a bar with a high-low range of 2 centered on ``price``."""
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, price) | {
        "high": price + 1,
        "low": price - 1,
    }
    return {
        "timestamp": day(number),
        "ticker": ticker,
        **prices,
        "volume": 1000,
        **changes,
    }


def random_walk(ticker: str, num_bars: int, seed: int, step: float = 1.0) -> list[dict]:
    """Generate bars ``step`` days apart, with occasional price and volume spikes."""
    rng, price, rows = random.Random(seed), 100.0, []
    for i in range(num_bars):
        price *= math.exp(rng.gauss(0, 0.08 if rng.random() < 0.04 else 0.008))
        volume = int(rng.lognormvariate(7, 0.4) * (30 if rng.random() < 0.03 else 1))
        rows.append(bar(i * step, round(price, 3), ticker, volume=volume))
    return rows


def with_feed_metadata(bars: Iterable[Mapping]) -> list[dict]:
    """Add ``seq`` and ``loaded_at`` to each bar, assigning ``seq`` in input order."""
    return [{"seq": seq, "loaded_at": NOW, **row} for seq, row in enumerate(bars)]


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, treating missing keys as null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def feed(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    """Create a raw feed DataFrame with the bars sequenced in input order."""
    return make_df(spark, with_feed_metadata(bars), schemas.RAW_BARS)


def make_series_body(bars: Iterable[Mapping]) -> str:
    """Build the JSON body of a successful quote response, with bar values as strings."""
    entries = {
        f"{row['timestamp']:%Y-%m-%d}": {
            key: str(row[name]) for name, key in ENTRY_FIELDS.items()
        }
        for row in bars
    }
    return json.dumps({SERIES_KEY: entries})


def make_payload(
    payload_id: int,
    body: str | None,
    fetched_at: datetime = NOW,
    ticker: str = "AAA",
    output_size: str = "compact",
) -> dict:
    """Build a landed payload row for a quote service response."""
    request = {"ticker": ticker, "output_size": output_size}
    return {"payload_id": payload_id, **request, "fetched_at": fetched_at, "body": body}


def write_landed_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all landed tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in LANDED_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def values(df: DataFrame, *columns: str, by: str | Sequence[str] = "timestamp") -> list:
    """Collect one column as a list, or several as a list of tuples, ordered by ``by``."""
    rows = (
        df.orderBy(by if isinstance(by, str) else list(by)).select(*columns).collect()
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def staged_columns() -> Iterator[list[list[str]]]:
    """Record the columns of every table that is staged inside the block."""
    with mock.patch.object(
        staging, "stage_and_measure", wraps=staging.stage_and_measure
    ) as spy:
        columns_per_table: list[list[str]] = []
        yield columns_per_table
    columns_per_table += [call.args[0].columns for call in spy.call_args_list]


def track_shuffled_rows(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Record the shuffle write row count of each stage that runs inside the block."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_rows_read(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Record the number of rows read from files by each stage that runs inside the block."""
    return _track_stage_metric(spark, "inputRecords")


@contextlib.contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metric_values = []
    sc.addJobTag(tag)
    try:
        yield metric_values
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = sc._jsc.sc().statusStore()
    attempts = {}
    for job_id in sc._jsc.sc().statusTracker().getJobIdsForTag(tag):
        num_completed = 0
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            # In long sessions the status store evicts skipped stages first, even recent ones.
            with contextlib.suppress(Py4JJavaError):
                attempts[stage_id] = status_store.lastStageAttempt(stage_id)
                num_completed += attempts[stage_id].status().name() == "COMPLETE"
        assert (
            num_completed == status_store.job(job_id).numCompletedStages()
        ), "a stage that ran was forgotten"
    metric_values += [getattr(attempt, metric)() for attempt in attempts.values()]


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    rows = df.selectExpr("spark_partition_id()", "*").collect()
    return list(Counter(row[0] for row in rows).values())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextlib.contextmanager
def stop_after_write(count: int) -> Iterator[None]:
    """Raise :class:`SimulatedCrash` as soon as ``count`` Parquet writes have finished."""
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count(1)

    def write_then_crash(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        if next(write_counter) == count:
            raise SimulatedCrash

    with mock.patch.object(DataFrameWriter, "parquet", write_then_crash):
        yield


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the landed tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in LANDED_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats to 8 digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    dtypes = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert dtypes[0] == dtypes[1], dtypes
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    float_cols = [name for name, dtype in dtypes[0] if pa.types.is_floating(dtype)]
    exact_cols = [
        name
        for name, dtype in dtypes[0]
        if name not in float_cols and not dtype.num_fields
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if name in float_cols:
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-10, equal_nan=True
            )
            matches &= np.equal(actual_col.is_null(), expected_col.is_null())
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = [
                a == b
                for a, b in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
            ]
        mismatches = np.flatnonzero(np.logical_not(matches))
        examples = [
            table.take(mismatches[:1]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows, as in {examples}"
