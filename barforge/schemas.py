"""Schemas of the bar data as it moves from the API to the models.

All columns are nullable: the data tests, not the schema, police NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve raw bar columns, in the order the loader writes them.
RAW_COLUMNS: tuple[str, ...] = (
    "symbol", "trading_volume", "volume_weighted", "open_price", "close_price",
    "highest_price", "lowest_price", "timestamp_unix", "number_of_transaction",
    "date", "request_id", "adjusted",
)

RAW_BAR = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trading_volume", T.DoubleType()),
    T.StructField("volume_weighted", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("highest_price", T.DoubleType()),
    T.StructField("lowest_price", T.DoubleType()),
    T.StructField("timestamp_unix", T.LongType()),
    T.StructField("number_of_transaction", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("adjusted", T.BooleanType()),
])

# Raw history: the raw bar plus the load time.
RAW_HISTORY = T.StructType(RAW_BAR.fields + [T.StructField("extracted_at", T.TimestampType())])
RAW_HISTORY_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("extracted_at",)

# Short keys of one bar in the grouped-daily response, in wire order.  ``T``
# (ticker) and ``t`` (timestamp) differ only in case.
WIRE_BAR_KEYS: tuple[str, ...] = ("T", "v", "vw", "o", "c", "h", "l", "t", "n")

# Long names for the wire keys above, position by position.
WIRE_TO_RAW: tuple[tuple[str, str], ...] = (
    ("T", "symbol"), ("v", "trading_volume"), ("vw", "volume_weighted"),
    ("o", "open_price"), ("c", "close_price"), ("h", "highest_price"),
    ("l", "lowest_price"), ("t", "timestamp_unix"), ("n", "number_of_transaction"),
)

# Column order shared by pre-staging (symbol first) and staging (request_id first).
_STAGED_TAIL = ("date", "timestamp_unix", "open_price", "close_price", "lowest_price",
                "highest_price", "adjusted", "number_of_transaction", "trading_volume",
                "volume_weighted")
PRESTAGE_COLUMNS: tuple[str, ...] = ("id", "symbol", "request_id") + _STAGED_TAIL
STAGE_COLUMNS: tuple[str, ...] = ("id", "request_id", "symbol") + _STAGED_TAIL

# Declared column types of the staged tables, as Spark simple type names.
STAGED_DECLARED_TYPES: dict[str, str] = {
    "id": "string", "request_id": "string", "symbol": "string", "date": "date",
    "timestamp_unix": "bigint", "open_price": "double", "close_price": "double",
    "lowest_price": "double", "highest_price": "double", "adjusted": "boolean",
    "number_of_transaction": "bigint", "trading_volume": "double",
    "volume_weighted": "double",
}

DATE_DIM_COLUMNS: tuple[str, ...] = (
    "date", "year", "month", "day", "weekday", "quarter", "week_number",
    "weekday_weekend", "holiday", "leap_year", "season",
)

PRICE_COLUMNS: tuple[str, ...] = ("open_price", "close_price", "lowest_price", "highest_price")

MART_COLUMNS: tuple[str, ...] = (
    "symbol", "avg_open_price", "avg_close_price", "avg_lowest_price",
    "avg_highest_price", "avg_number_of_transaction",
)

QUALITY_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])
