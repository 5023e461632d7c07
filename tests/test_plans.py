import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from barforge.streaming.day_files import DayFileIngest, run_day_file_ingest


def _table(df):
    return sorted(map(tuple, df.collect()), key=str)


def _close(df):
    """Rows with doubles rounded: means summed in another order may differ in the last bits."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.collect()), key=str)


def _write_file(root, rel, lines, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (when, when))


def _record(symbol, day):
    """A made-up day-file record."""
    return json.dumps({"symbol": symbol, "trading_volume": 1.0, "volume_weighted": 1.0,
                       "open_price": 1.0, "close_price": 1.0, "highest_price": 1.0,
                       "lowest_price": 1.0, "timestamp_unix": 1, "number_of_transaction": 1.0,
                       "date": day, "request_id": "r", "adjusted": False})


def test_many_small_day_files_are_loaded_in_one_batch(spark, scratch):
    src = f"{scratch}/incoming"
    job = DayFileIngest(src, f"{scratch}/raw", f"{scratch}/quarantine", f"{scratch}/ck")
    for k in range(12):
        _write_file(src, f"exports/stock/2024-01-02/bars-{k}.json", [_record(f"S{k}", "2024-01-02")], 1_700_000_000 + k)
    assert run_day_file_ingest(spark, job).count() == 12
    assert spark.read.parquet(job.batch_log).filter("state = 'done'").count() == 1


def _only_file(folder, state):
    """The log file that holds this state."""
    found = [f for f in glob.glob(f"{folder}/*.parquet") if pq.read_table(f)["state"][0].as_py() == state]
    assert len(found) == 1
    return found[0]


MODEL_TABLES = ("prestaged", "staged", "dates", "prices", "fact", "mart")


def _files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/**/*.parquet", recursive=True)}
