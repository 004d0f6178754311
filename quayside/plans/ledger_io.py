"""Jobs that store, publish, export and fan out the ledger and staff roster."""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.fanout import for_each, read_by_key, views_by_key
from quayside.operators.pipeline import sql_file_step
from quayside.plans.tables import register, table
from quayside.sinks.files import SinkError, write_by_key, write_dataset
from quayside.sinks.tables import create_table, insert_into, publish_external_table
from quayside.sources.delimited import PIPE
from quayside.sources.files import narrow, read_dataset
from quayside.workspace import Workspace

# Declared schemas of the stored tables, for readers that must not infer.
PREMIUM_ENTRIES_SCHEMA = (
    "entry_id BIGINT, channel_code STRING, policy_no STRING, product_code STRING, amount DECIMAL(18,2), "
    "currency STRING, booked_at TIMESTAMP_NTZ, empno STRING, status STRING, attrs STRING, updated_at TIMESTAMP_NTZ"
)
STAFF_SCHEMA = (
    "staff_id BIGINT, empno STRING, name STRING, channel_code STRING, email STRING, "
    "hired_on DATE, left_on DATE, updated_at TIMESTAMP_NTZ"
)
PREMIUM_COLUMNS = [c.split()[0] for c in PREMIUM_ENTRIES_SCHEMA.split(", ")]
SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def premium_orc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger written as ORC (overwrite) and read back with its stored schema."""
    ws = Workspace(spark, "orc-roundtrip")
    out = write_dataset(table(spark, data_dir, "premium_entries"), ws.path("orc"), "orc")
    return spark.read.orc(out)


def premium_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger exported as headerless pipe text, read back with the declared schema."""
    ws = Workspace(spark, "text-export")
    out = write_dataset(table(spark, data_dir, "premium_entries"), ws.path("text"), "csv", dialect=PIPE)
    return read_dataset(spark, out, "csv", schema=PREMIUM_ENTRIES_SCHEMA, dialect=PIPE)


# Save modes written in turn by the save-mode job, as a user would spell them.
SAVE_MODE_SEQUENCE = ["overwrite", "append", "ignore", "Overwrite", "error"]


def staff_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staff to one folder under each save mode in turn; rows after each."""
    ws = Workspace(spark, "save-modes")
    staff = table(spark, data_dir, "staff")
    out = ws.path("staff")
    report = []
    for step, mode in enumerate(SAVE_MODE_SEQUENCE, start=1):
        failed = False
        try:
            write_dataset(staff, out, "parquet", mode=mode)
        except SinkError:
            raise
        except Exception as exc:
            if "PATH_ALREADY_EXISTS" not in str(exc) and "already exists" not in str(exc):
                raise
            failed = True
        rows_after = spark.read.parquet(out).count()
        report.append((step, mode, failed, rows_after))
    return spark.createDataFrame(report, "step INT, mode STRING, failed BOOLEAN, rows_after BIGINT")


def publish_premium_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as Parquet folders per product, published with every partition."""
    ws = Workspace(spark, "premium-table")
    ledger = table(spark, data_dir, "premium_entries")
    out = write_dataset(ledger, ws.path("by_product"), "parquet", partition_by=["product_code"], balance=True)
    name = publish_external_table(spark, f"premium_by_product_{ws.tag}", out, "parquet", ledger.schema, partition_by=["product_code"])
    return spark.table(name).select(*PREMIUM_COLUMNS)


def publish_staff_orc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staff roster as ORC, published as an external ORC table."""
    ws = Workspace(spark, "staff-table")
    staff = table(spark, data_dir, "staff")
    out = write_dataset(staff, ws.path("orc"), "orc")
    name = publish_external_table(spark, f"staff_orc_{ws.tag}", out, "orc", staff.schema)
    return spark.table(name)


def premium_by_channel_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's ledger rows in its own ``channel_code=<escaped>`` folder, read back."""
    ws = Workspace(spark, "by-channel")
    out = write_by_key(table(spark, data_dir, "premium_entries"), ws.path("by_channel"), ["channel_code"], fmt="parquet")
    return read_by_key(spark, out, PREMIUM_ENTRIES_SCHEMA).select(*PREMIUM_COLUMNS)


def staff_insert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two appending inserts into a catalog table, then an overwrite insert."""
    ws = Workspace(spark, "staff-insert")
    staff = table(spark, data_dir, "staff")
    name = create_table(spark, f"staff_current_{ws.tag}", staff.schema, ws.path("table"))
    cutoff = F.lit("2015-01-01").cast("date")
    insert_into(staff.filter(F.col("hired_on") < cutoff), name)
    insert_into(staff.filter(F.col("hired_on") >= cutoff), name)
    insert_into(staff.filter(F.col("left_on").isNull()), name, overwrite=True)
    return spark.table(name)


def sql_file_channel_report(spark: SparkSession, data_dir: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Channels with at least ``min_entries`` (default 100) ledger rows, from a stored SQL file."""
    bound = {"min_entries": 100, **(params or {})}
    register(spark, data_dir, "premium_entries")
    return sql_file_step(spark, os.path.join(SQL_DIR, "channel_report.sql"), bound)


# Source SQL for the booking-window load; {source} is the scan being loaded.
BOOKING_WINDOW_SQL = """
SELECT entry_id, policy_no, amount, booked_at
FROM {source}
WHERE channel_code = :channel
  AND booked_at >= CAST(:from AS TIMESTAMP_NTZ)
  AND booked_at < CAST(:to AS TIMESTAMP_NTZ)
"""


def source_sql_narrow(spark: SparkSession, data_dir: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """One channel's entries in a booking window, narrowed as the Parquet source loads."""
    bound = {"channel": "HQ0001", "from": "2024-02-01 00:00:00", "to": "2024-03-01 00:00:00", **(params or {})}
    scan = read_dataset(spark, f"{data_dir}/premium_entries.parquet", "parquet")
    return narrow(spark, scan, BOOKING_WINDOW_SQL, bound)


# Child query evaluated for every channel row; {channel_code} binds the parent's value.
CHANNEL_CHILD_SQL = """
SELECT count(1) AS entries, sum(e.amount) AS amount_sum, max(e.booked_at) AS last_booked_at
FROM premium_entries e
WHERE e.channel_code = {channel_code}
"""


def channel_child_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel row, the ledger child query bound to its key; unmatched parents kept."""
    register(spark, data_dir, "premium_entries")
    ws = Workspace(spark, "child-stats")
    parents = table(spark, data_dir, "channels").select("channel_code")
    out = for_each(spark, parents, CHANNEL_CHILD_SQL, parent_view=ws.view("channels"))
    return out.select("channel_code", "entries", "amount_sum", "last_booked_at")


def channel_key_views(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """A named view per key of the top channels by ledger rows; rows seen through each."""
    ledger = table(spark, data_dir, "premium_entries")
    ws = Workspace(spark, "key-views")
    top_keys = (
        ledger.groupBy("channel_code").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("channel_code")).limit(top)
    )
    keys = [r["channel_code"] for r in top_keys.collect()]
    views = views_by_key(ledger, "channel_code", keys, prefix=f"ledger_{ws.tag}")
    result = spark.createDataFrame([], "channel_code STRING, rows BIGINT")
    for k, name in views.items():
        seen = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(k).cast("string").alias("channel_code"), "rows")
        result = result.unionByName(seen)
    return result


def write_monthly_statements(spark: SparkSession, ledger: DataFrame, out: str) -> list[str]:
    """Write one pipe-text statement per (booking month, channel) of ``ledger``.

    Files sit under ``<yyyyMM>/channel_code=<escaped>/`` with lines in booking
    order.  One file per key means one writer task per key: rows are
    clustered by a hash of the key over an explicit number of partitions
    (adaptive execution keeps that number, so the many statement files are
    written by many tasks in parallel), and sorted within each task by key,
    booking time and entry id.  Returns the months.
    """
    rows = ledger.withColumn("month", F.date_format("booked_at", "yyyyMM"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = rows.repartition(n, F.xxhash64("month", "channel_code")).sortWithinPartitions(
        "month", "channel_code", "booked_at", "entry_id"
    )
    clustered.select(*[c for c in PREMIUM_COLUMNS if c != "channel_code"], "month", "channel_code").write.partitionBy(
        "month", "channel_code"
    ).options(**PIPE.write_options()).csv(out)
    return _unprefix_month_folders(spark, out)


def channel_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement files of posted entries per channel and month, summarised per file."""
    ws = Workspace(spark, "statements")
    posted = table(spark, data_dir, "premium_entries").filter(F.col("status") == "posted")
    staged = ws.path("statements")
    months = write_monthly_statements(spark, posted, staged)
    line_schema = ", ".join(c for c in PREMIUM_ENTRIES_SCHEMA.split(", ") if not c.startswith("channel_code"))
    per_month = [
        read_dataset(spark, f"{staged}/{m}", "csv", schema=f"{line_schema}, channel_code STRING", dialect=PIPE).select(
            F.lit(m).alias("month"), "channel_code", "amount"
        )
        for m in months
    ]
    if not per_month:
        return spark.createDataFrame([], "month STRING, channel_code STRING, entries BIGINT, amount_sum DECIMAL(28,2)")
    files = per_month[0]
    for part in per_month[1:]:
        files = files.unionByName(part)
    return files.groupBy("month", "channel_code").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount_sum")
    )


def _unprefix_month_folders(spark: SparkSession, root: str) -> list[str]:
    """Rename ``month=<yyyyMM>`` folders this job wrote to plain ``<yyyyMM>``; return the months."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    months = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("month="):
            month = name[len("month="):]
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(hroot, month))
            months.append(month)
    return sorted(months)


# DuckDB statements of what the jobs above return, for tests against an independent engine.
PREMIUM_ENTRIES_ORACLE = "SELECT * FROM premium_entries"
STAFF_ORACLE = "SELECT * FROM staff"
CHANNELS_ORACLE = "SELECT * FROM channels"
STAFF_INSERT_OVERWRITE_ORACLE = "SELECT * FROM staff WHERE left_on IS NULL"
STAFF_SAVE_MODES_ORACLE = """
WITH n AS (SELECT count(*) AS n FROM staff)
SELECT step, mode, failed, k * n AS rows_after FROM (VALUES (1, 'overwrite', false, 1), (2, 'append', false, 2), (3, 'ignore', false, 2),
                      (4, 'Overwrite', false, 1), (5, 'error', true, 1)) AS t(step, mode, failed, k)
CROSS JOIN n
"""
SQL_FILE_CHANNEL_REPORT_ORACLE = """
SELECT channel_code, count(*) AS entries, sum(amount) AS amount_sum FROM premium_entries
GROUP BY channel_code HAVING count(*) >= 100
"""
SOURCE_SQL_NARROW_ORACLE = """
SELECT entry_id, policy_no, amount, booked_at FROM premium_entries
WHERE channel_code = 'HQ0001' AND booked_at >= TIMESTAMP '2024-02-01 00:00:00' AND booked_at < TIMESTAMP '2024-03-01 00:00:00'
"""
CHANNEL_CHILD_STATS_ORACLE = """
SELECT c.channel_code, count(e.entry_id) AS entries, sum(e.amount) AS amount_sum, max(e.booked_at) AS last_booked_at
FROM channels c LEFT JOIN premium_entries e ON e.channel_code = c.channel_code
GROUP BY c.channel_id, c.channel_code
"""
CHANNEL_KEY_VIEWS_ORACLE = """
SELECT channel_code, count(*) AS rows FROM premium_entries GROUP BY channel_code
ORDER BY rows DESC, channel_code LIMIT 5
"""
CHANNEL_MONTHLY_STATEMENTS_ORACLE = """
SELECT strftime(booked_at, '%Y%m') AS month, channel_code, count(*) AS entries, sum(amount) AS amount_sum
FROM premium_entries WHERE status = 'posted' GROUP BY 1, 2
"""
