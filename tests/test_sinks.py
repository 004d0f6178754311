"""Save modes, per-key folders, self-overwrite guard and external tables."""

import os

import pytest

from quayside.operators.fanout import read_by_key
from quayside.sinks.files import SinkError, save_mode, write_by_key, write_dataset
from quayside.sinks.tables import publish_external_table, qualified


def test_save_mode_sequence(spark, sf_small, scratch):
    nation = spark.read.parquet(f"{sf_small}/nation.parquet")
    out = f"{scratch}/nation"
    counts = []
    for mode in ["overwrite", "append", "ignore", "Override"]:
        write_dataset(nation, out, "parquet", mode=mode)
        counts.append(spark.read.parquet(out).count())
    assert counts == [25, 50, 50, 25]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write_dataset(nation, out, "parquet", mode="error")
    assert spark.read.parquet(out).count() == 25


def test_unknown_mode_is_an_error():
    with pytest.raises(SinkError):
        save_mode("replace")
    assert save_mode(None) == "overwrite"


def test_refuses_to_overwrite_own_input(spark, sf_small, scratch):
    out = f"{scratch}/region"
    write_dataset(spark.read.parquet(f"{sf_small}/region.parquet"), out, "parquet")
    with pytest.raises(SinkError):
        write_dataset(spark.read.parquet(out), out, "parquet")
    assert spark.read.parquet(out).count() == 5


def test_key_folders_are_escaped_and_replaced_per_key(spark, scratch):
    out = f"{scratch}/by_key"
    df = spark.createDataFrame([("007", 1), ("a/b", 2), ("o'k", 3), (None, 4)], "k STRING, v INT")
    write_by_key(df, out, ["k"])
    names = sorted(os.listdir(out))
    assert "k=007" in names and "k=a%2Fb" in names and "k=o%27k" in names and "k=__HIVE_DEFAULT_PARTITION__" in names
    write_by_key(spark.createDataFrame([("007", 9)], "k STRING, v INT"), out, ["k"])
    back = {(r["k"], r["v"]) for r in read_by_key(spark, out, "v INT, k STRING").collect()}
    assert back == {("007", 9), ("a/b", 2), ("o'k", 3), (None, 4)}


def test_external_table_over_partitioned_folder(spark, scratch):
    df = spark.createDataFrame([(1, "P-1"), (2, "P-2"), (3, "P-2")], "id BIGINT, p STRING")
    out = write_by_key(df, f"{scratch}/t", ["p"])
    spark.createDataFrame([(0,)], "x INT").createOrReplaceTempView("case_table")
    name = publish_external_table(spark, "case_table", out, "parquet", df.schema, partition_by=["p"])
    assert name == qualified("case_table")
    assert sorted(map(tuple, spark.table(name).select("id", "p").collect())) == [(1, "P-1"), (2, "P-2"), (3, "P-2")]


def test_invalid_table_names_rejected():
    with pytest.raises(ValueError):
        qualified("bad-name; drop")


def test_refuses_overwrite_read_only_inside_a_subquery(spark, sf_small, scratch):
    a, b = f"{scratch}/sub_a", f"{scratch}/sub_b"
    write_dataset(spark.range(10), a, "parquet")
    write_dataset(spark.range(5), b, "parquet")
    spark.read.parquet(a).createOrReplaceTempView("guard_case_a")
    df = spark.read.parquet(b).selectExpr("id", "(SELECT max(id) FROM guard_case_a) AS m")
    with pytest.raises(SinkError):
        write_dataset(df, a, "parquet")
    assert spark.read.parquet(a).count() == 10


def test_one_column_text_keeps_null_rows(spark, scratch):
    from quayside.sources.delimited import PIPE, read_delimited

    df = spark.createDataFrame([("a",), (None,), ("b",)], "v STRING")
    out = write_dataset(df, f"{scratch}/one_col", "csv", dialect=PIPE)
    back = sorted(r["v"] or "" for r in read_delimited(spark, out, "v STRING", PIPE).collect())
    assert back == ["", "a", "b"]


def test_json_sink_and_declared_schema_source_round_trip(spark, scratch):
    import datetime

    from quayside.sources.files import read_dataset

    schema = "id BIGINT, name STRING, born DATE, seen TIMESTAMP_NTZ"
    rows = [
        (1, "朱芳", datetime.date(2001, 2, 3), datetime.datetime(2024, 1, 2, 3, 4, 5, 120001)),
        (2, None, None, datetime.datetime(2024, 1, 2, 3, 4, 5)),
    ]
    out = write_dataset(spark.createDataFrame(rows, schema), f"{scratch}/json", "json")
    back = sorted(map(tuple, read_dataset(spark, out, "json", schema=schema).collect()))
    assert back == sorted(rows)
