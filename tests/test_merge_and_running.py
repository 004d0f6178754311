"""Keyed merges, running totals and range joins against plain versions, on rows made up here."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.operators.merge import merge_versions
from quayside.operators.ranges import range_join
from quayside.operators.running import with_running_totals
from quayside.plans.ledger_changes import merge_ledger_extracts

VERSIONS = "entry_id LONG, amount DECIMAL(18,2), status STRING, booked_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"


def made_versions():
    """Up to four versions of 60 entries over ten days, some on one day, some without an amount."""
    rng, rows = random.Random(4), []
    for entry in range(60):
        at = booked = dt.datetime(2024, 1, 1 + rng.randrange(7), rng.randrange(24))
        for _ in range(rng.randint(1, 4)):
            amount = rng.choice([None, Decimal(rng.randint(-500, 500)) / 4])
            rows.append((entry, amount, rng.choice(["posted", "pending", "reversed"]), booked, at))
            at += dt.timedelta(hours=rng.randint(1, 30))
    return rows


def replay(rows):
    """Load day by day into a dictionary."""
    held, report = {}, []
    for day in sorted({r[4].date() for r in rows}):
        before, loaded = set(held), set()
        for row in sorted((r for r in rows if r[4].date() == day), key=lambda r: r[4]):
            held[row[0]] = row
            loaded.add(row[0])
        posted = sum((r[1] or 0 for r in held.values() if r[2] == "posted"), Decimal(0))
        report.append((day, len(loaded - before), len(loaded & before), len(held), posted))
    return sorted(held.values()), report


def stored_rows(spark, store):
    return sorted(tuple(r) for r in spark.read.parquet(store).select("entry_id", "amount", "status", "booked_at", "updated_at").collect())


@pytest.mark.parametrize("days_at_once", [1, 4, 99])
def test_extracts_merge_to_the_newest_versions(spark, scratch, days_at_once):
    rows = made_versions()
    want, report = replay(rows)
    versions, store, found = spark.createDataFrame(rows, VERSIONS), f"{scratch}/ledger", []
    day = F.datediff(F.to_date("updated_at"), F.lit("2024-01-01").cast("date"))
    for first in range(0, 15, days_at_once) if days_at_once > 1 else range(3):
        found += merge_ledger_extracts(spark, store, versions.where(day.between(first, first + days_at_once - 1))).collect()
    assert sorted(map(tuple, found)) == report[: len(found)] and len(found) >= 3
    if days_at_once > 1:
        assert stored_rows(spark, store) == want


def test_an_extract_loaded_again_changes_nothing(spark, scratch):
    rows = made_versions()
    versions, store = spark.createDataFrame(rows, VERSIONS), f"{scratch}/ledger"
    merge_ledger_extracts(spark, store, versions)
    before = stored_rows(spark, store)
    again = merge_ledger_extracts(spark, store, versions.where("updated_at < '2024-01-04'")).collect()
    assert again and all((r["inserted"], r["updated"], r["rows_after"]) == (0, 0, 60) for r in again)
    assert stored_rows(spark, store) == before


def test_a_merge_leaves_other_partitions_alone(spark, scratch):
    import os

    store = f"{scratch}/store"
    merge_versions(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k INT, v INT, p STRING"), store, ["k"], "v", "p")
    untouched = os.listdir(f"{store}/p=a")
    merge_versions(spark.createDataFrame([(2, 2, "b"), (3, 1, "b"), (3, 1, "b")], "k INT, v INT, p STRING"), store, ["k"], "v", "p")
    assert os.listdir(f"{store}/p=a") == untouched
    assert sorted(map(tuple, spark.read.parquet(store).collect())) == [(1, 1, "a"), (2, 2, "b"), (3, 1, "b")]


def test_running_totals_carry_over_the_ranges_of_a_large_key(spark):
    rng = random.Random(8)
    rows = [(None if i % 50 == 0 else "large" if i % 3 else f"k{i % 7}", i, rng.choice([None, 1, 5, -3])) for i in range(3000)]
    want, sums = {}, defaultdict(lambda: [0, None])
    for key, i, value in rows:
        total = sums[key]
        total[0] += 1
        total[1] = total[1] if value is None else (total[1] or 0) + value
        want[i] = (key, *total)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        made = spark.createDataFrame(rows, "k STRING, i LONG, v LONG").repartition(5)
        found = with_running_totals(made, ["k"], ["i"], {"n": F.lit(1).cast("long"), "total": F.col("v")})
        assert {r["i"]: (r["k"], r["n"], r["total"]) for r in found.collect()} == want
    finally:
        spark.conf.unset(coalesce)
    assert with_running_totals(made.limit(0), ["k"], ["i"], {"n": F.lit(1)}).collect() == []


def test_range_join_finds_every_pair_once(spark):
    rng = random.Random(9)
    points = [(i, rng.choice([None, rng.randint(-70, 300)])) for i in range(80)]
    starts = [rng.randint(-80, 250) for _ in range(150)]
    ranges = [(i, s, s + rng.choice([-3, 0, 1, 2, 7, 64, rng.randint(0, 400)])) for i, s in enumerate(starts)] + [(150, None, 4), (151, 4, None)]
    found = range_join(spark.createDataFrame(points, "p INT, at INT"), spark.createDataFrame(ranges, "r INT, low INT, high INT"), "at", "low", "high")
    want = [(p, r) for p, at in points for r, low, high in ranges if None not in (at, low, high) and low <= at < high]
    assert sorted((r["p"], r["r"]) for r in found.collect()) == sorted(want) and want
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    none = spark.createDataFrame([], "r INT, low INT, high INT")
    assert range_join(spark.createDataFrame(points, "p INT, at INT"), none, "at", "low", "high").collect() == []
