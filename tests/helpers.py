"""Small inputs built by the tests."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

RESPONSE_DDL = ("response_id bigint, market string, date date, fetched_at timestamp, "
                "status int, body string")

# A two-day golden case; values are made up for the test.  A missing key is
# left out of the JSON.
DAY1 = [
    {"T": "AAA", "o": 10, "c": 11, "l": 9, "h": 12, "n": 7, "v": 100, "vw": 10.5},
    {"T": "BBB", "o": 20, "c": 19, "l": 18, "h": 21, "v": 50},
    {"T": "CCC", "o": 5, "c": 5, "l": 5, "h": 5, "v": 0},
]
DAY2 = [
    {"T": "AAA", "o": 12, "c": 13, "l": 11, "h": 14, "n": 2.5, "v": 200, "vw": 12.5},
    {"T": "BBB", "c": 21, "l": 20, "h": 23, "n": 4, "v": 0.25, "vw": 21.5},
]


def body(request_id: str, t: int, bars: list[dict]) -> str:
    return json.dumps({"request_id": request_id, "adjusted": False, "status": "OK",
                       "results": [dict(b, t=t) for b in bars]})


def golden_responses(spark: SparkSession):
    import datetime as dt
    at = dt.datetime(2023, 11, 22, 0, 30)
    rows = [
        (1, "stock", dt.date(2023, 11, 20), at, 200, body("r1", 1700438400000, DAY1)),
        (2, "stock", dt.date(2023, 11, 21), at, 200, body("r2", 1700524800000, DAY2)),
    ]
    return spark.createDataFrame(rows, RESPONSE_DDL)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else \
        sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))
