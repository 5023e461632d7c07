import datetime as dt
import json

import pytest
from barforge.sources import day_files
from tests.helpers import RESPONSE_DDL

DAY = dt.date(2024, 1, 2)
AT = dt.datetime(2024, 1, 3, 0, 30)


def _responses(spark, cases):
    return spark.createDataFrame(
        [(i, "stock", DAY, AT, status, text) for i, (status, text) in enumerate(cases)],
        RESPONSE_DDL)


def test_day_file_lines_parse_good_bad_and_empty(spark):
    # a made-up bar record and corrupted variants of it
    good = json.dumps({"symbol": "AAA", "trading_volume": 1.0, "volume_weighted": None,
                       "open_price": 1, "close_price": 2, "highest_price": 3, "lowest_price": 1,
                       "timestamp_unix": 1704229200000, "number_of_transaction": 2.5,
                       "date": "2024-01-02", "request_id": "r", "adjusted": False, "otc": True})
    lines = [good, good[:30], "", good.replace('"2024-01-02"', '"2024/01/02"'),
             good.replace('"adjusted": false', '"adjusted": "no"'), "[1, 2]",
             good.replace('"symbol": "AAA"', '"symbol": 5'),
             good.replace('"request_id": "r"', '"request_id": null'),
             good + good, good + " tail", good.replace('"open_price": 1', '"open_price": NaN'),
             good.replace('"open_price": 1', '"open_price": "NaN"')]
    df = spark.createDataFrame([("exports/stock/2024-01-02/bars-x.json", i + 1, line, AT)
                                for i, line in enumerate(lines)],
                               "path string, line_number long, line string, modified_at timestamp")
    parsed = day_files.parse_lines(df)
    assert [r.line_status for r in parsed.orderBy("line_number").collect()] == \
        ["good", "bad", "empty", "bad", "bad", "bad", "bad", "good"] + ["bad"] * 4
    recs = day_files.good_records(parsed).collect()
    assert recs[0].date == DAY and recs[0].number_of_transaction == 2.5
    inv = day_files.day_file_inventory(df).first()
    assert (inv.market, inv.date, inv.lines, inv.good_lines, inv.bad_lines, inv.empty_lines,
            inv.exports) == ("stock", DAY, 12, 2, 9, 1, 1)


def test_lines_from_files_number_lines(spark, scratch):
    import os
    d = f"{scratch}/exports/forex/2024-01-02"
    os.makedirs(d)
    with open(f"{d}/bars-1.json", "w") as fh:
        fh.write('{"a": 1}\n\n{"a": 2}\n')
    got = sorted((r.path, r.line_number, r.line) for r in
                 day_files.lines_from_files(spark, scratch).collect())
    assert got == [("exports/forex/2024-01-02/bars-1.json", 1, '{"a": 1}'),
                   ("exports/forex/2024-01-02/bars-1.json", 2, ""),
                   ("exports/forex/2024-01-02/bars-1.json", 3, '{"a": 2}')]


def test_line_numbers_of_files_read_in_many_splits(spark, scratch):
    import os
    files = {"stock/2024-01-02/a.json": 3000, "stock/2024-01-03/b.json": 1, "forex/2024-01-02/c.json": 700}
    for name, n in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/exports/{name}"), exist_ok=True)
        with open(f"{scratch}/exports/{name}", "w") as fh:
            fh.writelines(f"{name} {k}{'é' * (k % 50)}\n" if k % 7 else "\n" for k in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = day_files.lines_from_files(spark, scratch)
        got = {(r.path, r.line_number): r.line for r in lines.collect()}
        assert lines.select("path").distinct().count() == 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(f"exports/{name}", k): f"{name} {k}{'é' * (k % 50)}" if k % 7 else ""
                   for name, n in files.items() for k in range(1, n + 1)}
