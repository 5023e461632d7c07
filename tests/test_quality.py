import pytest
from barforge.operators.upsert import DuplicateKeyError, check_unique_keys, merge_on_key
from barforge.plans.models import MarketModels
from barforge.plans.reports import test_models as run_model_tests
from barforge.workspace import Workspace


def _report(spark, raw):
    ws = Workspace(spark)
    models = [MarketModels(raw, m, ws) for m in ("stock", "forex", "crypto")]
    return run_model_tests(models, ws, raise_on_failure=False)


def test_merge_replaces_matches_inserts_new_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    got = sorted(tuple(r) for r in merge_on_key(target, source, "k").collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]


def test_merge_never_matches_null_keys(spark):
    target = spark.createDataFrame([(None, "a")], "k int, v string")
    source = spark.createDataFrame([(None, "b")], "k int, v string")
    got = sorted(r.v for r in merge_on_key(target, source, "k").collect())
    assert got == ["a", "b"]


def test_merge_rejects_repeated_source_keys(spark):
    source = spark.createDataFrame([(2, "c"), (2, "d")], "k int, v string")
    with pytest.raises(DuplicateKeyError):
        check_unique_keys(source, "k")
