"""Fan-out, pipeline steps, parameters and column specifications."""

import pytest
from pyspark.sql import functions as F

from quayside.operators.columns import ColumnSpec, apply_columns, enforce_required, split_required, stringify
from quayside.operators.fanout import FanoutError, for_each, views_by_key
from quayside.operators.params import ParameterError, check_yyyymmdd, resolve_params
from quayside.operators.pipeline import Step, StepFailed, run_chain, sql_step


def test_child_query_with_unmatched_parent(spark):
    spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None)], "k STRING, x DOUBLE").createOrReplaceTempView("ops_child")
    parents = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k STRING")
    got = {r["k"]: (r["n"], r["s"]) for r in for_each(
        spark, parents, "SELECT count(1) AS n, sum(x) AS s FROM ops_child WHERE k = {k}", "ops_parents"
    ).collect()}
    assert got == {"a": (2, 3.0), "b": (1, None), "c": (0, None), None: (0, None)}


def test_child_query_unknown_placeholder(spark):
    with pytest.raises(FanoutError):
        for_each(spark, spark.createDataFrame([("a",)], "k STRING"), "SELECT {nope} AS x", "ops_parents2")


def test_views_by_key_and_cap(spark):
    df = spark.createDataFrame([("a/1", 1), ("a/1", 2), ("b", 3)], "k STRING, v INT")
    views = views_by_key(df, "k", ["a/1", "b"], prefix="ops_v")
    assert spark.table(views["a/1"]).count() == 2 and spark.table(views["b"]).count() == 1
    with pytest.raises(FanoutError):
        views_by_key(df, "k", ["a/1", "b"], prefix="ops_v", cap=1)


def test_chain_names_failing_step(spark):
    steps = [
        Step("one", source=lambda s: s.range(3), view="ops_one"),
        Step("two", source="SELECT no_such_column FROM ops_one"),
    ]
    with pytest.raises(StepFailed) as err:
        run_chain(spark, steps)
    assert err.value.step == "two"


def test_chain_process_and_views(spark):
    steps = [
        Step("load", source=lambda s: s.range(10), view="ops_src", process="SELECT id FROM ops_src WHERE id >= :lo", result_view="ops_res"),
        Step("sum", source="SELECT sum(id) AS s FROM ops_res"),
    ]
    out = run_chain(spark, steps, {"lo": 5})
    assert out["sum"].first()["s"] == 35


def test_missing_sql_parameter_is_an_error(spark):
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER|min_entries"):
        sql_step(spark, "SELECT 1 AS x WHERE 1 >= :min_entries", {"other": 1}).collect()


def test_resolve_params_precedence(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, "job", "conf", "date", "20240101", t1),
        (1, "job", "cli", "date", "20240105", t0),
        (1, "job", "cli", "date", "20240105", t0),
        (1, "job", "conf", "Date", "x:y", t0),
        (2, "job", "conf", "date", None, t0),
        (2, "job", "conf", "date", "20240102", t0),
    ]
    df = spark.createDataFrame(rows, "run_id BIGINT, job_name STRING, origin STRING, param_key STRING, param_value STRING, given_at TIMESTAMP_NTZ")
    got = {(r["run_id"], r["param_key"]): (r["param_value"], r["origin"]) for r in resolve_params(df).collect()}
    assert got == {(1, "date"): ("20240105", "cli"), (1, "Date"): ("x:y", "conf"), (2, "date"): ("20240102", "conf")}


def test_check_date():
    assert check_yyyymmdd("20240229") == "20240229"
    for bad in [None, "", "20240230", "2024-02-01", "2024021"]:
        with pytest.raises(ParameterError):
            check_yyyymmdd(bad)


def test_column_specs(spark):
    df = spark.createDataFrame([("1", "10.5", "20240105093000"), ("x", None, "bad")], "a STRING, b STRING, c STRING")
    specs = [
        ColumnSpec("a", "id", "int", nullable=False),
        ColumnSpec("b", "amount", "decimal(18,2)"),
        ColumnSpec("c", "ts", "timestamp", fmt="yyyyMMddHHmmss", nullable=False),
    ]
    typed = apply_columns(df, specs)
    valid, rejected = split_required(typed, specs)
    assert valid.count() == 1 and rejected.first()["reason"] == "id"
    with pytest.raises(Exception, match="required column"):
        enforce_required(typed, specs).collect()
    assert stringify(valid).first()["ts"] == "2024-01-05 09:30:00"
    assert [f.dataType.simpleString() for f in stringify(valid).schema.fields] == ["string"] * 3
    assert valid.filter(F.col("amount") == 10.5).count() == 1


def test_read_only_folders_parents_name(spark, scratch):
    from quayside.operators.fanout import read_for_parents
    from quayside.sinks.files import write_by_key

    data = spark.createDataFrame([(i, f"K{i % 20}") for i in range(200)], "v INT, k STRING")
    root = write_by_key(data, f"{scratch}/by_k", ["k"])
    # Parents come from a filtered query, as they would from a parent step.
    parents = spark.createDataFrame([("K1", 1), ("K3", 1), ("K3", 1), ("ZZ", 1), ("K5", 0)], "k STRING, active INT").filter("active = 1")
    df = read_for_parents(spark, root, "v INT, k STRING", parents, "k")
    got = sorted((r["k"], r["v"]) for r in df.collect())
    assert got == sorted((f"K{i % 20}", i) for i in range(200) if i % 20 in (1, 3))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "dynamicpruning" in plan.lower()


def test_child_aggregate_mixing_parent_and_child_columns_is_refused(spark):
    spark.createDataFrame([("a", 1.0), ("a", 2.0)], "k STRING, x DOUBLE").createOrReplaceTempView("ops_mixed_child")
    parents = spark.createDataFrame([("a", 2.0), ("z", 1.0)], "k STRING, w DOUBLE")
    with pytest.raises(FanoutError, match="mixes parent and child columns"):
        for_each(spark, parents, "SELECT sum(x * {w}) AS s FROM ops_mixed_child WHERE k = {k}", "ops_mixed_parents")
    moved = for_each(spark, parents, "SELECT {w} * s AS s FROM (SELECT sum(x) AS s FROM ops_mixed_child WHERE k = {k})", "ops_mixed_parents")
    assert {r["k"]: r["s"] for r in moved.collect()} == {"a": 6.0, "z": None}


def test_child_top_k_per_parent_through_the_lateral_join(spark):
    spark.createDataFrame([("a", 1.0), ("a", 5.0), ("a", 3.0), ("b", 2.0)], "k STRING, x DOUBLE").createOrReplaceTempView("ops_topk_child")
    parents = spark.createDataFrame([("a", 2.0), ("b", 9.0), ("z", 0.0)], "k STRING, floor DOUBLE")
    df = for_each(
        spark, parents,
        "SELECT x FROM ops_topk_child WHERE k = {k} AND x >= {floor} ORDER BY x DESC LIMIT 2",
        "ops_topk_parents",
    )
    got = sorted((r["k"], r["x"]) for r in df.collect())
    assert got == [("a", 3.0), ("a", 5.0), ("b", None), ("z", None)]


def test_stringify_with_rename_and_date_pattern_columns(spark):
    import datetime
    from decimal import Decimal

    df = spark.createDataFrame([(1, Decimal("-1.50"), "20240229"), (None, None, "20240230")], "JOIN BIGINT, amt DECIMAL(18,2), d STRING")
    text = stringify(df.select("JOIN", "amt"), rename={"JOIN": "JOIN2"})
    assert text.columns == ["JOIN2", "amt"]
    assert [tuple(r) for r in text.collect()] == [("1", "-1.50"), (None, None)]
    dated = apply_columns(df, [ColumnSpec("d", "day", "date", fmt="yyyyMMdd")])
    assert [r["day"] for r in dated.collect()] == [datetime.date(2024, 2, 29), None]


def test_error_in_the_data_names_the_lazy_steps_that_ran(spark):
    steps = [
        Step("priced", source="SELECT raise_error('no price') AS price", view="chain_priced"),
        Step("unused", source="SELECT 1 AS one", view="chain_unused"),
        Step("rounded", source="SELECT concat(price, '') AS price FROM chain_priced", view="chain_rounded"),
        Step("written", source="SELECT * FROM chain_rounded", sink=lambda df: df.collect()),
    ]
    with pytest.raises(StepFailed) as err:
        run_chain(spark, steps)
    assert err.value.step == "written" and err.value.ran == ["priced", "rounded"]
    assert "'priced', 'rounded'" in str(err.value)
