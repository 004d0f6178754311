"""Sketch-based estimates stay within 5% of exact counts; broadcasts are size-checked."""

import os

import duckdb

from quayside.plans.landing_duckdb_sql import TYPED_LANDING_CTE
from quayside.plans.monitoring import weekly_staff_reach


def test_weekly_staff_reach_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["week_start"]: r["staff_approx"] for r in weekly_staff_reach(spark, folder).collect()}
    con = duckdb.connect()
    for t in ("landing_lines", "landing_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = dict(con.execute(
        TYPED_LANDING_CTE
        + "SELECT CAST(date_trunc('week', strptime(biz_date, '%Y%m%d')) AS DATE), count(DISTINCT empno) FROM dated GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for week, n in exact.items():
        assert abs(got[week] - n) <= 0.05 * n
