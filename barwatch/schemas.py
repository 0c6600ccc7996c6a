"""Schemas of the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("timestamp", "ticker", *BAR_VALUE_COLUMNS)
BAR_KEY = ("ticker", "timestamp")
REQUEST_KEY = ("ticker", "output_size")

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def double_schema(*names: str) -> StructType:
    """Build a schema with a double column for each name."""
    return schema(**dict.fromkeys(names, DOUBLE))


_PRICE_SCHEMA = schema(
    schema(timestamp=TIMESTAMP_NTZ, ticker=STRING), double_schema(*PRICE_COLUMNS)
)
BARS = schema(_PRICE_SCHEMA, volume=LONG)

# Input schemas.
RAW_BARS = schema(schema(seq=LONG, loaded_at=TIMESTAMP_NTZ), BARS)
QUOTE_PAYLOADS = schema(
    payload_id=LONG,
    ticker=STRING,
    output_size=STRING,
    fetched_at=TIMESTAMP_NTZ,
    body=STRING,
)
BAR_CSV_LINES = schema(file_id=LONG, line_no=LONG, line=STRING)
SNAPSHOT_MANIFEST = schema(
    snapshot_id=LONG,
    ticker=STRING,
    output_size=STRING,
    fetched_at=TIMESTAMP_NTZ,
    row_count=LONG,
    column_names=ArrayType(STRING),
)
SNAPSHOT_BARS = schema(schema(snapshot_id=LONG), BARS)
WATCHLISTS = schema(
    watchlist_id=LONG,
    title=STRING,
    symbols=ArrayType(STRING),
    output_size=STRING,
    profile_id=LONG,
)
CACHE_CLEARS = schema(clear_id=LONG, ticker=STRING, requested_at=TIMESTAMP_NTZ)
ALERT_PROFILES = schema(
    profile_id=LONG,
    title=STRING,
    price_zscore_threshold=DOUBLE,
    volume_ratio_threshold=DOUBLE,
    vwap_divergence_threshold=DOUBLE,
)

# Output schemas.
INGESTED_BARS = schema(BARS, output_size=STRING, fetched_at=TIMESTAMP_NTZ)
CLEAN_BARS = schema(_PRICE_SCHEMA, volume=DOUBLE, is_clean=BOOLEAN)
INDICATORS = schema(
    double_schema(
        "daily_return",
        "log_return",
        "typical_price",
        "vwap",
        "returns_5d",
        "returns_20d",
        "volatility_5d",
        "volatility_20d",
        "vwap_premium",
        "volume_ma_5",
        "volume_ma_20",
        "volume_ratio",
        "high_low_range",
        "high_5d",
        "low_5d",
        "price_position",
    ),
    day_of_week=INT,
    month=INT,
)
FEATURED_BARS = schema(CLEAN_BARS, INDICATORS)
ALERTS = schema(
    FEATURED_BARS,
    double_schema("price_ma_20", "price_std_20", "z_score"),
    anomaly_type=STRING,
    severity=DOUBLE,
    priority=STRING,
)
