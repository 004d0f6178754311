"""Audited publishing, erasure, spells and forecasts on rows made up here."""

import datetime as dt
import os
import random
from itertools import groupby

import pyarrow.dataset
import pytest

from quayside.operators.spells import spells
from quayside.plans.deliveries import landing_audited_publish
from quayside.plans.erasure import erase_departed_staff


def test_only_dates_within_the_limit_are_published(spark, scratch):
    good, bad = "A|1|1.00|20240101120000|||", "A|1|1.00||||"
    lines = {"a": [good] * 19 + [bad, ""], "b": [good] * 18 + [bad], "c": [bad], "d": [good]}
    rows = [(f"/{f}.txt", i, line) for f, each in lines.items() for i, line in enumerate(each)]
    spark.createDataFrame(rows, "file_path STRING, line_no LONG, line STRING").write.parquet(f"{scratch}/landing_lines.parquet")
    files = [(f"/{f}.txt", f"2024010{i}", 0, 1) for i, f in enumerate("abcde")]
    spark.createDataFrame(files, "file_path STRING, biz_date STRING, delivery INT, landed_at INT").write.parquet(f"{scratch}/landing_files.parquet")

    def published(limit):
        return [tuple(r)[1:] for r in landing_audited_publish(spark, scratch, limit).orderBy("biz_date").collect()]

    assert published("5") == [(20, 1, 19), (19, 1, 0), (1, 1, 0), (1, 0, 1), (0, 0, 0)]
    assert published("0") == [(20, 1, 0), (19, 1, 0), (1, 1, 0), (1, 0, 1), (0, 0, 0)]
    assert published("100")[2] == (1, 1, 0)


def test_erased_staff_are_in_no_file_any_more(spark, scratch):
    # Invented staff: gone, gone and back, still there, and one who left later.
    past, later = dt.date(2020, 1, 1), dt.date(2024, 5, 1)
    staff = [(1, "E1", "N1", "e1@x", past), (2, "E1", "N1", "e1@x", past), (3, "E2", "N2", "e2@x", past), (4, "E2", "N2", "e2@x", None)]
    staff += [(5, "E3", "N3", None, None), (6, "E4", "N4", "e4@x", later), (7, None, "N5", "e5@x", past)]
    spark.createDataFrame(staff, "staff_id LONG, empno STRING, name STRING, email STRING, left_on DATE").write.parquet(f"{scratch}/staff")
    numbers = ["E1", "E2", "E3", "E4", "EX", None]
    spark.createDataFrame([(i, e) for i, e in enumerate(numbers)], "entry_id LONG, empno STRING").write.parquet(f"{scratch}/ledger")
    schema = "channel_code STRING, record_no STRING, amount DECIMAL(18,2), event_time TIMESTAMP, empno STRING, product_code STRING, remark STRING, biz_date STRING"
    landed = [("A", str(i), None, None, e, None, None, "20240101" if e in ("E2", "EX") else "20240102") for i, e in enumerate(numbers)]
    spark.createDataFrame(landed, schema).write.partitionBy("biz_date").parquet(f"{scratch}/landing")
    kept = os.listdir(f"{scratch}/landing/biz_date=20240101")
    for _ in range(2):
        found = erase_departed_staff(spark, f"{scratch}/landing", f"{scratch}/ledger", f"{scratch}/staff")
        assert {r["record_no"]: r["empno"] for r in found.collect()} == dict(zip("012345", [None, *numbers[1:]]))
        assert {r["entry_id"]: r["empno"] for r in spark.read.parquet(f"{scratch}/ledger").collect()} == dict(enumerate([None, *numbers[1:]]))
        roster = {r["staff_id"]: tuple(r)[1:4] for r in spark.read.parquet(f"{scratch}/staff").collect()}
        assert roster == {s[0]: (None, None, None) if s[1] == "E1" else s[1:4] for s in staff}
    assert os.listdir(f"{scratch}/landing/biz_date=20240101") == kept
    for part in ("landing", "ledger", "staff"):
        assert "E1" not in pyarrow.dataset.dataset(f"{scratch}/{part}", format="parquet", exclude_invalid_files=True).to_table()["empno"].to_pylist()


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_spells_join_across_ranges(spark, coalesced):
    rng, setting = random.Random(3), "spark.sql.adaptive.coalescePartitions.enabled"
    rows = [("large" if i % 4 else f"k{i % 3}", i, rng.choice("aaab"), rng.randint(1, 3)) for i in range(2000)]
    want = []
    for key in {r[0] for r in rows}:
        found = [(v, list(g)) for v, g in groupby((r for r in rows if r[0] == key), key=lambda r: r[2])]
        ends = [g[0][1] for _, g in found[1:]] + [None]
        want += [(key, v, g[0][1], end, sum(r[3] for r in g)) for (v, g), end in zip(found, ends)]
    spark.conf.set(setting, coalesced)
    try:
        made = spark.createDataFrame(rows, "k STRING, t INT, v STRING, n INT").repartition(3)
        assert sorted(map(tuple, spells(made, ["k"], "t", "v", "n").collect()), key=str) == sorted(want, key=str)
    finally:
        spark.conf.unset(setting)
