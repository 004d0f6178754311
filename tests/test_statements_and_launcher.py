"""Statement files per channel and month, and the job launcher."""

import datetime
import os
from decimal import Decimal

from quayside.__main__ import main
from quayside.plans.ledger_io import PREMIUM_ENTRIES_SCHEMA, write_monthly_statements


def test_one_statement_file_per_key_in_booking_order(spark, scratch):
    t = datetime.datetime
    # Ledger rows made up for the test; a channel code holding '/' and a hot channel.
    rows = [
        (i, "HQ0001" if i % 3 else "AG/0031", f"PL{i}", "PRD-A1", Decimal("1.00"), "CNY",
         t(2024, 1 + i % 2, 28 - i % 20, i % 24, 0, 0, i), None, "posted", None, t(2024, 3, 1))
        for i in range(1, 121)
    ]
    ledger = spark.createDataFrame(rows, PREMIUM_ENTRIES_SCHEMA).repartition(7)
    out = f"{scratch}/statements"
    months = write_monthly_statements(spark, ledger, out)
    assert months == ["202401", "202402"]
    for m in months:
        for key_dir in os.listdir(os.path.join(out, m)):
            files = [f for f in os.listdir(os.path.join(out, m, key_dir)) if f.startswith("part-")]
            assert len(files) == 1, (m, key_dir)
            with open(os.path.join(out, m, key_dir, files[0]), encoding="utf-8") as fh:
                lines = fh.read().splitlines()
            stamps = [(line.split("|")[5], int(line.split("|")[0])) for line in lines]
            assert stamps == sorted(stamps)
    assert sorted(os.listdir(os.path.join(out, "202401"))) == ["channel_code=AG%2F0031", "channel_code=HQ0001"]


def test_launcher_writes_a_job_result(spark, sf_small, scratch):
    out = f"{scratch}/report"
    assert main(["sql_file_channel_report", sf_small, "--out", out, "--param", "min_entries=1"]) == 0
    assert spark.read.parquet(out).count() > 0
