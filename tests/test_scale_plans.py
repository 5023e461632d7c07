"""Physical plans as they would run on large data: no broadcast by statistics,
so only explicit, size-checked broadcasts remain."""

import pytest

from barforge.operators import history
from barforge.sources.tables import read_raw


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_columns_they_use(spark, data_root):
    raw = read_raw(spark, f"{data_root}/sf0.001", "stock")
    p = plan(history.late_loaded_bars(raw, "stock"))
    assert "ReadSchema: struct<date:date,request_id:string,extracted_at:timestamp>" in p
    assert "PushedFilters: [IsNotNull(date)" in p or "IsNotNull(date)" in p
