import datetime as dt
import random

from barforge.operators.trades import BAR_COLUMNS, daily_bars


def brute_force(trades, market):
    groups = {}
    for t in trades:
        if any(v is None for v in t):
            continue
        symbol, ts, seq, price, size = t
        groups.setdefault((symbol, ts.date()), []).append(t)
    out = {}
    for (symbol, day), rows in groups.items():
        ordered = sorted(rows, key=lambda r: (r[1], r[2], r[3]))
        volume = float(sum(r[4] for r in rows))
        out[(symbol, day)] = (
            volume, sum(r[3] * r[4] for r in rows) / volume, ordered[0][3], ordered[-1][3],
            max(r[3] for r in rows), min(r[3] for r in rows),
            int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 1000,
            float(len(rows)), f"{market}-{day.isoformat()}", False)
    return out


def test_daily_bars_match_a_brute_force_roll_up(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 2, 9, 30)
    trades = []
    for i in range(300):
        ts = base + dt.timedelta(hours=rng.choice([0, 0, 1, 30, 31]))   # ties on ts
        seq = rng.choice([1, 2, 3])                                      # ties on (ts, seq)
        trades.append((rng.choice(["S1", "S2", "S3"]), ts, seq,
                       float(rng.randint(100, 200)), rng.randint(1, 9)))
    trades += [("S1", None, 1, 150.0, 1), (None, base, 1, 150.0, 1), ("S2", base, 1, None, 1)]
    df = spark.createDataFrame(trades, "symbol string, ts timestamp_ntz, seq long, price double, size long")
    bars = daily_bars(df, "stock")
    assert tuple(bars.columns) == BAR_COLUMNS
    got = {(r.symbol, r.date): (r.trading_volume, r.volume_weighted, r.open_price, r.close_price,
                                r.highest_price, r.lowest_price, r.timestamp_unix,
                                r.number_of_transaction, r.request_id, r.adjusted)
           for r in bars.collect()}
    want = brute_force(trades, "stock")
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9
        assert got[k][2:] == want[k][2:], k


def test_roll_up_moves_the_first_and_last_price_only_with_their_trades(spark):
    df = spark.createDataFrame([("S1", dt.datetime(2024, 1, 2), 1, 150.0, 1)],
                               "symbol string, ts timestamp_ntz, seq long, price double, size long")
    plan = daily_bars(df, "stock")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(struct(" in plan and "min_by" not in plan and "max_by" not in plan
