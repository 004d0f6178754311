"""Current deliveries, recovery from quarantine, catch-up loads and files of a target size."""

import os

import pytest
from pyspark.sql import functions as F

from quayside.operators.datasets import DatasetError, merge_text_to_size, read_text_folders
from quayside.operators.fanout import for_each_aggregate, read_by_key, read_for_parents
from quayside.plans import landing_recovery as recovery
from quayside.plans.deliveries import current_versions, with_channel_id
from quayside.plans.landing_jobs import landing_key_fanout, landing_quarantine, landing_validated_load, validate_landing
from quayside.plans.landing_runs import due_dates, listed_dates, load_landing_dates
from quayside.sinks.files import write_by_key
from quayside.workspace import Workspace


def test_the_last_delivery_of_a_file_is_current(spark):
    rows = [
        ("20240101", "/a/1.txt", 0, 5), ("20240101", "/a/1.r1.txt", 1, 6), ("20240101", "/a/1.r2.txt", 1, 6),
        ("20240101", "/a/2.txt", 1, 1), ("20240101", "/a/2.r1.txt", 0, 9), ("20240102", "/a/1.txt", 0, 1),
        ("20240101", "/a/3.r1.txt.bak", 0, 1), ("20240101", "/a/3.txt.bak", 1, 1),
    ]
    files = spark.createDataFrame(rows, "biz_date STRING, file_path STRING, delivery INT, landed_at INT")
    found = {(r["biz_date"], r["file_path"]) for r in current_versions(files).collect()}
    assert found == {
        ("20240101", "/a/1.r2.txt"), ("20240101", "/a/2.txt"), ("20240102", "/a/1.txt"), ("20240101", "/a/3.r1.txt.bak"), ("20240101", "/a/3.txt.bak")
    }


def test_channel_lookup_prefers_the_exact_code_and_keeps_every_row(spark):
    channels = spark.createDataFrame([(5, "AG/1"), (3, "ag/1"), (2, " AG/1 "), (9, "É1"), (7, "X"), (8, "X")], "channel_id LONG, channel_code STRING")
    rows = spark.createDataFrame([(c,) for c in ["AG/1", "ag/1", "Ag/1 ", "é1", "X", " x", None, "", "none", "X"]], "code STRING")
    found = [tuple(r) for r in with_channel_id(rows, channels, "code").collect()]
    assert sorted(found, key=str) == sorted(
        [("AG/1", 5), ("ag/1", 3), ("Ag/1 ", 2), ("é1", None), ("X", 7), (" x", 7), (None, None), ("", None), ("none", None), ("X", 7)], key=str
    )


def test_retried_lines_leave_the_quarantine_and_none_is_lost(spark, data_root):
    folder = os.path.join(data_root, "odd")
    root = Workspace(spark, "retry-case").path("landing")
    validate_landing(spark, folder, recovery.next_load(spark, root))
    valid, held = landing_validated_load(spark, folder).count(), landing_quarantine(spark, folder).count()
    assert (recovery.valid_rows(spark, root).count(), recovery.quarantine(spark, root).count()) == (valid, held)
    # A retry that broke off has rows but no mark of completion.
    recovery.valid_rows(spark, root).limit(5).write.parquet(f"{root}/load=1/outcome=valid")
    found = recovery.retry_event_times(spark, root).count()
    assert found > 0 and recovery.next_load(spark, root).endswith("load=3")
    assert (recovery.valid_rows(spark, root).count(), recovery.quarantine(spark, root).count()) == (valid + found, held - found)
    assert recovery.retry_event_times(spark, root).count() == 0
    assert (recovery.valid_rows(spark, root).count(), recovery.quarantine(spark, root).count()) == (valid + found, held - found)


def test_catching_up_replaces_the_due_dates_only(spark, sf_small, scratch):
    out = f"{scratch}/typed"
    load_landing_dates(spark, sf_small, out, listed_dates(spark, sf_small))
    before = {d: sorted(os.listdir(f"{out}/{d}")) for d in os.listdir(out) if d.startswith("biz_date=")}
    due = [r["biz_date"] for r in due_dates(spark, sf_small).collect()][:1]
    load_landing_dates(spark, sf_small, out, due)
    after = {d: sorted(os.listdir(f"{out}/{d}")) for d in before}
    assert [d for d in before if before[d] != after[d]] == [f"biz_date={d}" for d in due]


def test_text_files_merge_to_a_target_size(spark):
    ws = Workspace(spark, "size-case")
    src, target = ws.path("src"), 1000
    # Invented lines: a folder that fits one file, one with lines over half the target and over all of it, and one with short lines only.
    rows = [("1", f, "x" * 20) for f in range(5)] + [("2", i % 9, "é" * n) for i, n in enumerate([0, 10, 300, 2000, 90, 260, 499, 500] * 12)]
    rows += [("003", i % 2, f"line {i}\r") for i in range(900)]
    spark.createDataFrame(rows, "day STRING, file INT, line STRING").repartition(4).write.partitionBy("day", "file").option("lineSep", "\n").text(src)
    source = sorted(map(tuple, read_text_folders(spark, src, "day").select("day", "value").collect()))
    assert len(source) == len(rows)
    with pytest.raises(DatasetError):
        merge_text_to_size(spark, src, ws.path("none"), "day", target, delete_source=True)
    dst = ws.path("dst")
    report = {r["day"]: r for r in merge_text_to_size(spark, src, dst, "day", target, ws, delete_source=True).collect()}
    merged = read_text_folders(spark, dst, "day")
    assert sorted(map(tuple, merged.select("day", "value").collect())) == source and not os.path.exists(src)
    sizes = merged.groupBy("day", "_file").agg(F.count("*").alias("lines"), F.first("_size").alias("size")).collect()
    assert all(r["size"] <= target or r["lines"] == 1 for r in sizes)
    for day, r in report.items():
        total = sum(len(line.encode()) + 1 for d, line in source if d == day)
        allowed = 1 if total <= target else -(-2 * total // target)
        assert (r["lines"], r["bytes"]) == (sum(d == day for d, _ in source), total)
        assert r["files_after"] == sum(s["day"] == day for s in sizes) <= allowed
    assert report["1"]["files_before"] >= 5 and report["1"]["files_after"] == 1


def test_child_aggregates_use_the_parents_values(spark):
    spark.createDataFrame([("a", 1, 10.0), ("a", 2, 20.0), ("a", 5, 40.0), ("b", 1, None)], "k STRING, at INT, x DOUBLE").createOrReplaceTempView("period_child")
    parents = [(1, "a", 2), (2, "a", 2), (3, "a", 9), (4, "b", 1), (5, "z", 1), (6, None, 1), (7, "a", None)]
    found = for_each_aggregate(
        spark, spark.createDataFrame(parents, "id INT, k STRING, until INT"), "SELECT at, x FROM period_child WHERE k = {k} AND at <= {until}",
        {"same": "sum(CASE WHEN child.at = {until} THEN child.x END)", "weighted": "sum(child.x * {until})", "n": "count(child.at)"}, "period_parents",
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, "a", 2, 20.0, 60.0, 2), (2, "a", 2, 20.0, 60.0, 2), (3, "a", 9, None, 630.0, 3), (4, "b", 1, None, None, 1),
        (5, "z", 1, None, None, 0), (6, None, 1, None, None, 0), (7, "a", None, None, None, 0),
    ]


def test_a_key_of_any_length_gets_a_folder(spark, scratch):
    keys = ["k" * 64, "k" * 65, "k" * 300, "k" * 299 + "x", "渠道" * 80, "/%=" * 90, "short", None]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "v INT, k STRING")
    for fmt, options in (("parquet", None), ("csv", {"sep": "|"})):
        out = write_by_key(rows, f"{scratch}/{fmt}", ["k"], fmt=fmt)
        assert len([d for d in os.listdir(out) if d.startswith("k=")]) == len(keys)
        assert {r["v"]: r["k"] for r in read_by_key(spark, out, "v INT, k STRING", fmt, options).collect()} == dict(enumerate(keys))
        some = read_for_parents(spark, out, "v INT, k STRING", rows.where("v IN (2, 4)"), "k", fmt, options)
        assert {r["v"]: r["k"] for r in some.collect()} == {2: keys[2], 4: keys[4]}


def test_a_landed_line_without_delimiters_does_not_stop_the_key_listing(spark, scratch):
    # An invented line of 300 characters, which is all channel code.
    lines = [("/f.txt", 1, "c" * 300), ("/f.txt", 2, "c" * 300), ("/f.txt", 3, "A|1|1.00||||")]
    spark.createDataFrame(lines, "file_path STRING, line_no LONG, line STRING").write.parquet(f"{scratch}/landing_lines.parquet")
    assert {tuple(r) for r in landing_key_fanout(spark, scratch).collect()} == {("c" * 300, 2), ("A", 1)}
