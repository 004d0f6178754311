"""Operational monitoring: delivery punctuality, attribution gaps, channel hierarchy totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sketches import HLL_LG_BUCKETS
from quayside.operators.pipeline import sql_step
from quayside.plans.landing_jobs import typed_rows_with_date
from quayside.plans.tables import frames
from quayside.sinks.files import write_dataset
from quayside.workspace import Workspace

# Per sending system: files delivered, re-deliveries, files landed after the
# morning (noon) following their business date, files without records, and the
# largest delay in days.  Lines are counted per file before the join.
FILE_ARRIVAL_REPORT_SQL = """
WITH per_file AS (
  SELECT file_path, sum(CASE WHEN line <> '' THEN 1 ELSE 0 END) AS lines
  FROM {landing_lines} GROUP BY file_path
), listed AS (
  SELECT f.sender, f.delivery, coalesce(p.lines, 0) AS lines,
         datediff(to_date(f.landed_at), try_to_date(f.biz_date, 'yyyyMMdd')) AS delay_days,
         f.landed_at > CAST(try_to_date(f.biz_date, 'yyyyMMdd') AS TIMESTAMP_NTZ) + INTERVAL '36' HOUR AS late
  FROM {landing_files} f LEFT JOIN per_file p ON f.file_path = p.file_path
)
SELECT sender,
       count(1) AS files,
       count_if(delivery = 1) AS redelivered,
       count_if(late) AS late,
       count_if(lines = 0) AS empty,
       max(delay_days) AS max_delay_days
FROM listed GROUP BY sender
"""
FILE_ARRIVAL_REPORT_ORACLE = """
WITH per_file AS (SELECT file_path, sum(CASE WHEN line <> '' THEN 1 ELSE 0 END) AS lines FROM landing_lines GROUP BY file_path),
listed AS (
  SELECT f.sender, f.delivery, coalesce(p.lines, 0) AS lines,
         CAST(CAST(f.landed_at AS DATE) - CAST(strptime(f.biz_date, '%Y%m%d') AS DATE) AS INTEGER) AS delay_days,
         f.landed_at > strptime(f.biz_date, '%Y%m%d') + INTERVAL 36 HOUR AS late
  FROM landing_files f LEFT JOIN per_file p USING (file_path))
SELECT sender, count(*) AS files, count(*) FILTER (WHERE delivery = 1) AS redelivered,
       count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE lines = 0) AS empty,
       max(delay_days) AS max_delay_days
FROM listed GROUP BY sender
"""


def file_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery punctuality and completeness per sending system."""
    return sql_step(spark, FILE_ARRIVAL_REPORT_SQL, frames=frames(spark, data_dir, "landing_lines", "landing_files"))


# Ledger entries with a staff number that no employment spell covers on the
# booking date: 'unknown_empno' when no staff row has the number, else
# 'outside_spell'.  The equi-join on empno carries the date range as a
# condition, so no pair is built across different staff numbers.
ENTRIES_OUTSIDE_EMPLOYMENT_SQL = """
SELECT e.entry_id, e.empno,
       CASE WHEN count(s.staff_id) = 0 THEN 'unknown_empno' ELSE 'outside_spell' END AS reason
FROM {premium_entries} e
LEFT JOIN {staff} s ON e.empno = s.empno
WHERE e.empno IS NOT NULL
GROUP BY e.entry_id, e.empno
HAVING count_if(to_date(e.booked_at) >= s.hired_on AND (s.left_on IS NULL OR to_date(e.booked_at) <= s.left_on)) = 0
"""
ENTRIES_OUTSIDE_EMPLOYMENT_ORACLE = """
SELECT e.entry_id, e.empno,
       CASE WHEN NOT EXISTS (SELECT 1 FROM staff s WHERE s.empno = e.empno) THEN 'unknown_empno' ELSE 'outside_spell' END AS reason
FROM premium_entries e
WHERE e.empno IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM staff s WHERE s.empno = e.empno AND CAST(e.booked_at AS DATE) >= s.hired_on
     AND (s.left_on IS NULL OR CAST(e.booked_at AS DATE) <= s.left_on))
"""


def entries_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries whose staff number is unknown or outside every employment spell."""
    return sql_step(spark, ENTRIES_OUTSIDE_EMPLOYMENT_SQL, frames=frames(spark, data_dir, "premium_entries", "staff"))


# Posted totals of every channel and of its whole subtree of descendant
# channels.  Ancestor pairs come from a recursive query over the (small,
# bounded) channel master; a path check stops at cycles in parent codes.
# The ledger is aggregated per channel before it meets the pairs.
CHANNEL_HIERARCHY_TOTALS_SQL = """
WITH RECURSIVE up(channel_code, ancestor, path) AS (
  SELECT channel_code, channel_code, array(channel_code) FROM {channels}
  UNION ALL
  SELECT u.channel_code, c.parent_code, array_append(u.path, c.parent_code)
  FROM up u JOIN {channels} c ON u.ancestor = c.channel_code
  WHERE c.parent_code IS NOT NULL AND NOT array_contains(u.path, c.parent_code)
), own AS (
  SELECT channel_code, count(1) AS entries, sum(amount) AS amount_sum
  FROM {premium_entries} WHERE status = 'posted' GROUP BY channel_code
)
SELECT a.ancestor AS channel_code,
       coalesce(max(CASE WHEN a.channel_code = a.ancestor THEN o.entries END), 0) AS own_entries,
       sum(CASE WHEN a.channel_code = a.ancestor THEN o.amount_sum END) AS own_amount,
       count(DISTINCT a.channel_code) AS subtree_channels,
       coalesce(sum(o.entries), 0) AS subtree_entries,
       sum(o.amount_sum) AS subtree_amount
FROM up a
JOIN {channels} m ON a.ancestor = m.channel_code
LEFT JOIN own o ON a.channel_code = o.channel_code
GROUP BY a.ancestor
"""
CHANNEL_HIERARCHY_TOTALS_ORACLE = """
WITH RECURSIVE up(channel_code, ancestor, path) AS (
  SELECT channel_code, channel_code, [channel_code] FROM channels
  UNION ALL
  SELECT u.channel_code, c.parent_code, list_append(u.path, c.parent_code)
  FROM up u JOIN channels c ON u.ancestor = c.channel_code
  WHERE c.parent_code IS NOT NULL AND NOT list_contains(u.path, c.parent_code)
), own AS (
  SELECT channel_code, count(*) AS entries, sum(amount) AS amount_sum
  FROM premium_entries WHERE status = 'posted' GROUP BY channel_code
)
SELECT a.ancestor AS channel_code,
       coalesce(max(CASE WHEN a.channel_code = a.ancestor THEN o.entries END), 0) AS own_entries,
       sum(CASE WHEN a.channel_code = a.ancestor THEN o.amount_sum END) AS own_amount,
       count(DISTINCT a.channel_code) AS subtree_channels,
       coalesce(sum(o.entries), 0) AS subtree_entries,
       sum(o.amount_sum) AS subtree_amount
FROM up a JOIN channels m ON a.ancestor = m.channel_code
LEFT JOIN own o ON a.channel_code = o.channel_code
GROUP BY a.ancestor
"""


def channel_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted ledger totals per channel and over its subtree of descendant channels."""
    return sql_step(spark, CHANNEL_HIERARCHY_TOTALS_SQL, frames=frames(spark, data_dir, "channels", "premium_entries"))


def daily_staff_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HLL sketch of distinct staff numbers per business day of the extract."""
    rows = typed_rows_with_date(spark, data_dir)
    return rows.groupBy("biz_date").agg(F.hll_sketch_agg("empno", HLL_LG_BUCKETS).alias("staff_sketch"))


def weekly_staff_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active staff per week, from stored daily sketches.

    Daily sketches are written once; weeks are answered by merging the days'
    sketches (``hll_union_agg``) instead of re-reading the extract, so any
    period rollup costs a scan of one small sketch per day.
    """
    ws = Workspace(spark, "staff-sketches")
    stored = write_dataset(daily_staff_sketches(spark, data_dir), ws.path("daily_staff_sketches"), "parquet")
    days = spark.read.parquet(stored).withColumn(
        "week_start", F.to_date(F.date_trunc("WEEK", F.try_to_timestamp("biz_date", F.lit("yyyyMMdd"))))
    )
    return days.groupBy("week_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("staff_sketch", True)).alias("staff_approx"),
        F.count(F.lit(1)).alias("days"),
    )
