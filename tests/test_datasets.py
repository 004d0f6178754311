"""Copy, move, compaction and single-file export keep rows, order and sources."""

import os
import time

import pytest
from pyspark.sql import functions as F

from quayside.operators.datasets import (
    DatasetError,
    copy_dataset,
    export_single_file,
    merge_dataset,
    move_dataset,
    number_lines,
)
from quayside.workspace import Workspace, WorkspaceError, list_data_files, path_exists


def _lineitem(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/lineitem.parquet")


def test_saving_a_dataset_leaves_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = shuffled()
    cached = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count().cache()
    saved = Workspace(spark, "t-save").save(spark.range(50_000).groupBy("id").count(), "counts")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert saved.count() == 50_000
    again = Workspace(spark, "t-save").save(cached.repartition(3, "k"), "cached")
    assert again.count() == cached.count() == 10


def test_copy_refuses_existing_destination(spark, sf_small):
    ws = Workspace(spark, "t-copy")
    src = ws.path("src")
    _lineitem(spark, sf_small).repartition(40).write.parquet(src)
    out = copy_dataset(spark, src, ws.path("dst"))
    assert out.count() == _lineitem(spark, sf_small).count()
    with pytest.raises(DatasetError):
        copy_dataset(spark, src, ws.path("dst"))
    assert path_exists(spark, src)


def test_move_reconciles_then_deletes_only_own_source(spark, sf_small, scratch):
    ws = Workspace(spark, "t-move")
    src = ws.path("src")
    li = _lineitem(spark, sf_small)
    li.write.parquet(src)
    out = move_dataset(spark, ws, src, ws.path("dst"))
    assert not path_exists(spark, src)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, li.collect()))
    foreign = f"{scratch}/foreign"
    li.write.parquet(foreign)
    with pytest.raises(WorkspaceError):
        move_dataset(spark, ws, foreign, ws.path("dst2"))
    assert path_exists(spark, foreign)


def test_merge_to_requested_file_count(spark, sf_small):
    ws = Workspace(spark, "t-merge")
    src = ws.path("src")
    _lineitem(spark, sf_small).repartition(40).write.parquet(src)
    for files in (1, 3):
        dst = ws.path(f"dst{files}")
        out = merge_dataset(spark, src, dst, files=files)
        assert len(list_data_files(spark, dst)) == files
        assert out.count() == _lineitem(spark, sf_small).count()
    merge_dataset(spark, src, ws.path("dst_final"), ws=ws, delete_source=True)
    assert not path_exists(spark, src)


def test_single_file_export_keeps_part_then_line_order(spark, sf_small):
    ws = Workspace(spark, "t-export")
    src = ws.path("parts")
    orders = spark.read.parquet(f"{sf_small}/orders.parquet")
    orders.repartitionByRange(10, "o_orderkey").sortWithinPartitions("o_orderkey").selectExpr(
        "CAST(o_orderkey AS STRING) AS value"
    ).write.text(src)
    expected = []
    for name in sorted(n for n in os.listdir(src) if n.startswith("part-")):
        with open(os.path.join(src, name), encoding="utf-8") as fh:
            expected.extend(fh.read().splitlines())
    single = export_single_file(spark, src, ws.path("out"), ws, delete_source=True)
    got = [r["line"] for r in number_lines(spark, single).orderBy("line_no").collect()]
    assert got == expected
    assert not path_exists(spark, src)
    assert len(list_data_files(spark, os.path.dirname(single))) == 1


def test_single_file_export_keeps_order_of_parts_of_any_size(spark, scratch):
    expected = []
    os.makedirs(f"{scratch}/parts")
    for part, count in enumerate([3, 40_000, 0, 25_000, 1, 60_000]):
        lines = [f"{part} {i}" for i in range(count)]
        expected += lines
        with open(f"{scratch}/parts/part-{part} [{count}].txt", "w", encoding="utf-8") as fh:
            fh.writelines(f"{line}\n" for line in lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        single = export_single_file(spark, f"{scratch}/parts", f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with open(single.removeprefix("file:"), encoding="utf-8") as fh:
        assert fh.read().splitlines() == expected


def test_number_lines_across_splits(spark, scratch):
    path = f"{scratch}/big.txt"
    with open(path, "w", encoding="utf-8") as fh:
        for i in range(200000):
            fh.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        rows = number_lines(spark, path)
        bad = rows.filter("line <> concat('line ', CAST(line_no - 1 AS STRING))").count()
        assert rows.count() == 200000 and bad == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_workspace_close_removes_only_its_own_folder(spark, scratch):
    ws = Workspace(spark, "t-close")
    path = ws.path("data")
    spark.range(3).write.parquet(path)
    outside = f"{scratch}/keep"
    spark.range(3).write.parquet(outside)
    ws.close()
    assert not path_exists(spark, ws.root) and path_exists(spark, outside)
