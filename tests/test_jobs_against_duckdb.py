"""Every job with a DuckDB statement of its result returns the same rows.

Jobs run on the small scale and on the table copy holding NULLs, repeated
rows and repeated keys; results are compared as multisets.
"""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from quayside.plans import deliveries
from quayside.plans import landing_jobs as lj
from quayside.plans import landing_duckdb_sql as lref
from quayside.plans import landing_recovery as recovery
from quayside.plans import landing_runs as runs
from quayside.plans import ledger_changes as changes
from quayside.plans import ledger_io as io
from quayside.plans import ledger_reports as lr
from quayside.plans import monitoring as mon
from quayside.plans import run_reports as reports


def first_date(spark, data_dir):
    """The dated load of the earliest listed date."""
    dates = runs.listed_dates(spark, data_dir)
    return runs.dated_landing_load(spark, data_dir, {"date": dates[0]})


JOBS = [
    (lj.landing_text_read, lref.LANDING_TEXT_READ_ORACLE),
    (lj.landing_key_fanout, lref.LANDING_KEY_FANOUT_ORACLE),
    (lj.landing_typed_load, lref.LANDING_TYPED_LOAD_ORACLE),
    (lj.landing_ledger_feed, lref.LANDING_LEDGER_FEED_ORACLE),
    (lj.landing_validated_load, lref.LANDING_VALIDATED_LOAD_ORACLE),
    (lj.landing_quarantine, lref.LANDING_QUARANTINE_ORACLE),
    (lj.daily_channel_totals, lref.DAILY_CHANNEL_TOTALS_ORACLE),
    (lj.landing_dedup_load, lref.LANDING_DEDUP_LOAD_ORACLE),
    (lj.late_records_report, lref.LATE_RECORDS_REPORT_ORACLE),
    (lj.manifest_reconciliation, lref.MANIFEST_RECONCILIATION_ORACLE),
    (lj.duplicate_file_detection, lref.DUPLICATE_FILE_DETECTION_ORACLE),
    (lj.orphan_landing_codes, lref.ORPHAN_LANDING_CODES_ORACLE),
    (lj.channel_codes_union, lref.CHANNEL_CODES_UNION_ORACLE),
    (lj.channel_codes_except_intersect, lref.CHANNEL_CODES_EXCEPT_INTERSECT_ORACLE),
    (lj.landing_vs_ledger_by_channel, lref.LANDING_VS_LEDGER_BY_CHANNEL_ORACLE),
    (lj.landing_dataset_copy, lref.LANDING_TYPED_LOAD_ORACLE),
    (lj.landing_dataset_move, lref.LANDING_TYPED_LOAD_ORACLE),
    (lj.landing_dialect_roundtrip, lref.LANDING_TYPED_LOAD_ORACLE),
    (lj.publish_landing_text_table, lref.LANDING_TYPED_LOAD_ORACLE),
    (lj.premium_daily_chain, lref.PREMIUM_DAILY_CHAIN_ORACLE),
    (first_date, lref.DATED_LANDING_LOAD_ORACLE),
    (runs.dated_load_rerun, lref.DATED_LOAD_RERUN_ORACLE),
    (runs.landing_append_parquet, lref.LANDING_APPEND_PARQUET_ORACLE),
    (runs.run_param_resolve, lref.RUN_PARAM_RESOLVE_ORACLE),
    (runs.run_date_loads, lref.RUN_DATE_LOADS_ORACLE),
    (lj.landing_column_profile, lref.LANDING_COLUMN_PROFILE_SQL),
    (runs.landing_catch_up_load, lref.LANDING_CATCH_UP_LOAD_SQL),
    (recovery.landing_quarantine_retry, recovery.LANDING_QUARANTINE_RETRY_SQL),
    (deliveries.latest_delivery_load, deliveries.LATEST_DELIVERY_LOAD_SQL),
    (deliveries.premium_fact_publish, deliveries.PREMIUM_FACT_PUBLISH_SQL),
    (deliveries.late_premium_forecast, deliveries.LATE_PREMIUM_FORECAST_SQL),
    (deliveries.staff_channel_history, deliveries.STAFF_CHANNEL_HISTORY_SQL),
    (changes.policy_balance_statement, changes.POLICY_BALANCE_STATEMENT_SQL),
    (reports.stale_export_entries, reports.STALE_EXPORT_ENTRIES_SQL),
    (reports.run_channel_period_totals, reports.RUN_CHANNEL_PERIOD_TOTALS_SQL),
    (lr.premium_parquet_read, io.PREMIUM_ENTRIES_ORACLE),
    (lr.distinct_policies_per_channel, lr.DISTINCT_POLICIES_PER_CHANNEL_ORACLE),
    (lr.channel_amount_stats, lr.CHANNEL_AMOUNT_STATS_ORACLE),
    (lr.largest_entries_top20, lr.LARGEST_ENTRIES_TOP20_ORACLE),
    (lr.channels_above_average, lr.CHANNELS_ABOVE_AVERAGE_ORACLE),
    (lr.staff_name_normalize, lr.STAFF_NAME_NORMALIZE_ORACLE),
    (lr.weekly_booking_calendar, lr.WEEKLY_BOOKING_CALENDAR_ORACLE),
    (lr.amount_rounding_report, lr.AMOUNT_ROUNDING_REPORT_ORACLE),
    (lr.premium_projection, lr.PREMIUM_PROJECTION_ORACLE),
    (lr.reversed_large_entries, lr.REVERSED_LARGE_ENTRIES_ORACLE),
    (lr.entry_size_bands, lr.ENTRY_SIZE_BANDS_ORACLE),
    (lr.entry_channel_region, lr.ENTRY_CHANNEL_REGION_ORACLE),
    (lr.channel_entry_coverage, lr.CHANNEL_ENTRY_COVERAGE_ORACLE),
    (lr.staff_with_entries, lr.STAFF_WITH_ENTRIES_ORACLE),
    (lr.entries_during_employment, lr.ENTRIES_DURING_EMPLOYMENT_ORACLE),
    (lr.ledger_totals, lr.LEDGER_TOTALS_ORACLE),
    (lr.product_totals_having, lr.PRODUCT_TOTALS_HAVING_ORACLE),
    (lr.rider_counts, lr.RIDER_COUNTS_ORACLE),
    (lr.policy_terms_from_json, lr.POLICY_TERMS_FROM_JSON_ORACLE),
    (lr.staff_channel_activity, lr.STAFF_CHANNEL_ACTIVITY_ORACLE),
    (lr.premium_stringify_extract, lr.PREMIUM_STRINGIFY_ORACLE),
    (io.premium_orc_roundtrip, io.PREMIUM_ENTRIES_ORACLE),
    (io.premium_text_export, io.PREMIUM_ENTRIES_ORACLE),
    (io.staff_save_modes, io.STAFF_SAVE_MODES_ORACLE),
    (io.publish_premium_parquet_table, io.PREMIUM_ENTRIES_ORACLE),
    (io.publish_staff_orc_table, io.STAFF_ORACLE),
    (io.premium_by_channel_folders, io.PREMIUM_ENTRIES_ORACLE),
    (io.staff_insert_overwrite, io.STAFF_INSERT_OVERWRITE_ORACLE),
    (io.sql_file_channel_report, io.SQL_FILE_CHANNEL_REPORT_ORACLE),
    (io.source_sql_narrow, io.SOURCE_SQL_NARROW_ORACLE),
    (io.channel_child_stats, io.CHANNEL_CHILD_STATS_ORACLE),
    (io.channel_key_views, io.CHANNEL_KEY_VIEWS_ORACLE),
    (io.channel_monthly_statements, io.CHANNEL_MONTHLY_STATEMENTS_ORACLE),
    (mon.file_arrival_report, mon.FILE_ARRIVAL_REPORT_ORACLE),
    (mon.entries_outside_employment, mon.ENTRIES_OUTSIDE_EMPLOYMENT_ORACLE),
    (mon.channel_hierarchy_totals, mon.CHANNEL_HIERARCHY_TOTALS_ORACLE),
]

TABLES = ["landing_lines", "landing_files", "channels", "staff", "premium_entries", "run_params"]


def norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v).normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.3e}") if isinstance(v, float) else (2, str(v)) for v in row)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want)
    exact_got = Counter(r for r in got if not any(isinstance(v, float) for v in r))
    exact_want = Counter(r for r in want if not any(isinstance(v, float) for v in r))
    assert exact_got == exact_want
    fg = sorted((r for r in got if any(isinstance(v, float) for v in r)), key=sort_key)
    fw = sorted((r for r in want if any(isinstance(v, float) for v in r)), key=sort_key)
    for x, y in zip(fg, fw):
        assert all(same(a, b) for a, b in zip(x, y)), (x, y)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_duckdb(spark, folder, job, sql):
    df = job(spark, folder)
    cols = df.columns
    got = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    res = duck(folder).execute(sql)
    names = [d[0] for d in res.description]
    want = [tuple(norm(row[names.index(c)]) for c in cols) for row in res.fetchall()]
    assert_same_rows(got, want)
