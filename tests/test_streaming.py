"""Streaming ingest resumes after a stop: every file once, none lost."""

import os

from quayside.streaming.landing_stream import channel_totals_available, ingest_available
from quayside.workspace import Workspace

# Landing files made up for the test: (business date, file name, lines).
FILES = [
    ("20240105", "a.txt", ["HQ0001|1|10.00|20240105090000|E1|P1|", "HQ0001|1|10.00|20240105090000|E1|P1|", ""]),
    ("20240105", "b.txt", ["AG/0031|2|1,0|20240231000000|E2|P2|\"x|y\""]),
    ("20240106", "c.txt", ["|3|5.00|20240106000000|E3|P3|", "BJ1|4|N/A"]),
    ("20240107", "d.txt", ["HQ0001|5|-2.50|20240107000000|E4|P4|r"]),
]


def stage(root, files):
    """Write files aside, then move each whole file into the watched folder."""
    for date, name, lines in files:
        folder = os.path.join(root, date)
        os.makedirs(folder, exist_ok=True)
        aside = os.path.join(os.path.dirname(root), f".{date}-{name}")
        with open(aside, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.rename(aside, os.path.join(folder, name))


def listing(spark):
    rows = [(f"/landing/premium/{date}/{name}", date) for date, name, _ in FILES]
    return spark.createDataFrame(rows, "file_path STRING, biz_date STRING")


def test_ingest_resumes_without_loss_or_duplicates(spark):
    ws = Workspace(spark, "t-stream")
    root, out, chk = ws.path("landing"), ws.path("typed"), ws.path("chk")
    stage(root, FILES[:2])
    ingest_available(spark, root, listing(spark), out, chk, max_files_per_trigger=1)
    stage(root, FILES[2:])
    ingest_available(spark, root, listing(spark), out, chk, max_files_per_trigger=1)
    ingest_available(spark, root, listing(spark), out, chk, max_files_per_trigger=1)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 6
    assert sorted(r["biz_date"] for r in rows) == ["20240105"] * 3 + ["20240106"] * 2 + ["20240107"]


def test_many_small_files_share_a_batch(spark):
    ws = Workspace(spark, "t-stream-batches")
    root, out, chk = ws.path("landing"), ws.path("totals"), ws.path("checkpoint")
    # Landing files made up for the test.
    stage(root, [("20240105", f"{i}.txt", [f"HQ0001|{i}|1.00|20240105090000|E1|P1|"]) for i in range(250)])
    channel_totals_available(spark, root, listing(spark), out, chk)
    assert [r["lines"] for r in spark.read.parquet(out).collect()] == [250]
    assert len([name for name in os.listdir(os.path.join(chk, "commits")) if name.isdigit()]) == 1


def test_running_totals_survive_restart(spark):
    ws = Workspace(spark, "t-stream-totals")
    root, out, chk = ws.path("landing"), ws.path("totals"), ws.path("chk")
    stage(root, FILES[:2])
    channel_totals_available(spark, root, listing(spark), out, chk, max_files_per_trigger=1)
    stage(root, FILES[2:])
    channel_totals_available(spark, root, listing(spark), out, chk, max_files_per_trigger=1)
    got = {r["channel_code"]: (r["lines"], r["amount_sum"]) for r in spark.read.parquet(out).collect()}
    from decimal import Decimal

    assert got == {
        "HQ0001": (3, Decimal("17.50")),
        "AG/0031": (1, None),
        None: (1, Decimal("5.00")),
        "BJ1": (1, None),
    }
