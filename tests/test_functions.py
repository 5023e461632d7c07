import datetime as dt
from pyspark.sql import functions as F

from barforge.functions.calendar import calendar_columns
from barforge.functions.counts import whole_count
from barforge.functions.ids import number_copies
from barforge.functions.time import utc_date_of_millis

# Calendar edge dates and the attributes they must get.
CALENDAR_EDGES = [
    ("2022-01-01", "Saturday", 0, "Weekend", "Non-Holiday", "Non-Leap Year", "Winter"),
    ("2023-01-01", "Sunday", 1, "Weekend", "Non-Holiday", "Non-Leap Year", "Winter"),
    ("2023-11-20", "Monday", 47, "Weekday", "Non-Holiday", "Non-Leap Year", "Fall"),
    ("2023-12-24", "Sunday", 52, "Weekend", "Non-Holiday", "Non-Leap Year", "Winter"),
    ("2023-12-25", "Monday", 52, "Weekday", "Holiday", "Non-Leap Year", "Winter"),
    ("2023-12-26", "Tuesday", 52, "Weekday", "Holiday", "Non-Leap Year", "Winter"),
    ("2023-12-31", "Sunday", 53, "Weekend", "Holiday", "Non-Leap Year", "Winter"),
    ("2024-01-01", "Monday", 0, "Weekday", "Non-Holiday", "Non-Leap Year", "Winter"),
    ("2024-02-29", "Thursday", 8, "Weekday", "Non-Holiday", "Leap Year", "Winter"),
    ("2024-03-01", "Friday", 8, "Weekday", "Non-Holiday", "Non-Leap Year", "Spring"),
    ("2024-07-04", "Thursday", 26, "Weekday", "Non-Holiday", "Non-Leap Year", "Summer"),
    ("2100-02-01", "Monday", 5, "Weekday", "Non-Holiday", "Leap Year", "Winter"),
    (None, None, None, "Weekday", "Non-Holiday", "Non-Leap Year", "Unknown"),
]


def test_calendar_edges(spark):
    df = spark.createDataFrame([(e[0],) for e in CALENDAR_EDGES], "d string") \
        .select(F.to_date("d").alias("d"))
    out = df.select(F.col("d").cast("string").alias("d"),
                    *[c.alias(n) for n, c in calendar_columns(F.col("d")).items()])
    got = {r.d: (r.d, r.weekday, r.week_number, r.weekday_weekend, r.holiday, r.leap_year,
                 r.season) for r in out.collect()}
    for edge in CALENDAR_EDGES:
        assert got[edge[0]] == edge


def test_week_number_matches_sunday_weeks_for_every_day(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1999-12-25', DATE'2031-01-07')) AS d")
    wk = calendar_columns(F.col("d"))["week_number"]
    for r in days.select("d", wk.alias("w")).collect():
        assert r.w == int(r.d.strftime("%U")), r.d


def test_whole_count_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (2.4,), (7.0,), (None,), (float("nan"),)],
                               "x double")
    got = [r.y for r in df.select(whole_count(F.col("x")).alias("y")).collect()]
    assert got == [3, -3, 2, 7, None, None]


def test_utc_date_of_millis_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1700438400000,), (1700524799999,), (-1,)], "t long")
    got = [r.d for r in df.select(utc_date_of_millis(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2023, 11, 20), dt.date(2023, 11, 20), dt.date(1969, 12, 31)]


def test_number_copies_gives_each_copy_its_own_occurrence(spark):
    # five identical rows spread over three partitions, plus singles and NULLs
    rows = [("a", 1.0)] * 5 + [("b", 2.0), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "s string, x double").repartition(3)
    out = number_copies(df, ["s", "x"]).select("s", "x", "_fp", "_occ").collect()
    by_fp = {}
    for r in out:
        by_fp.setdefault(r._fp, []).append(r._occ)
    assert sorted(sorted(v) for v in by_fp.values()) == [[1], [1, 2], [1, 2, 3, 4, 5]]


def test_ids_do_not_depend_on_the_split(spark):
    from barforge.operators.staging import prestage
    from barforge.schemas import RAW_BAR

    # 40 rows with many exact copies, plus three all-NULL rows
    rows = [("a", float(i % 3)) for i in range(40)] + [(None, None)] * 3
    base = spark.createDataFrame(rows, "symbol string, open_price double")
    raw = base.select(*[F.col(f.name) if f.name in base.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_BAR.fields])

    def ids(df):
        return sorted((str(r.symbol), str(r.open_price), r.id) for r in prestage(df, "stock").collect())

    one = ids(raw.coalesce(1))
    many = ids(raw.repartition(7))
    assert one == many
    assert len({r[2] for r in one}) == 43


def test_copy_numbers_are_one_to_k_for_any_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=30),
           st.integers(min_value=1, max_value=6))
    def check(values, parts):
        df = spark.createDataFrame([(v,) for v in values], "v string").repartition(parts)
        got = {}
        for r in number_copies(df, ["v"]).collect():
            got.setdefault(r.v, []).append(r._occ)
        for v, occ in got.items():
            assert sorted(occ) == list(range(1, values.count(v) + 1))

    check()
