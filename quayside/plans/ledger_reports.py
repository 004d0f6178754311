"""Reports over the booked premium ledger, the staff roster and channel master data.

Each report is SQL run through :func:`quayside.operators.pipeline.sql_step`;
its ``{table}`` references are bound to the stored tables' DataFrames, so
Catalyst plans the scans, filters, joins and aggregates and no session-wide
view is created.  Next to each query is a DuckDB statement of the same
result, used to test it against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sketches import HLL_LG_BUCKETS
from quayside.operators.columns import stringify
from quayside.operators.pipeline import sql_step
from quayside.plans.tables import table


def _run(spark: SparkSession, data_dir: str, sql: str, *tables: str) -> DataFrame:
    """Run ``sql`` with each ``{table}`` bound to that stored table's DataFrame."""
    return sql_step(spark, sql, frames={t: table(spark, data_dir, t) for t in tables})


def premium_parquet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger read from Parquet with its stored schema."""
    return table(spark, data_dir, "premium_entries")


DISTINCT_POLICIES_PER_CHANNEL_SQL = """
SELECT channel_code, count(DISTINCT policy_no) AS policies
FROM {premium_entries}
GROUP BY channel_code
"""
DISTINCT_POLICIES_PER_CHANNEL_ORACLE = """
SELECT channel_code, count(DISTINCT policy_no) AS policies FROM premium_entries GROUP BY channel_code
"""


def distinct_policies_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, DISTINCT_POLICIES_PER_CHANNEL_SQL, "premium_entries")


# Estimated from mergeable HLL sketches (see quayside.functions.sketches).
APPROX_POLICIES_PER_CHANNEL_SQL = f"""
SELECT channel_code, hll_sketch_estimate(hll_sketch_agg(policy_no, {HLL_LG_BUCKETS})) AS policies_approx
FROM {{premium_entries}}
GROUP BY channel_code
"""


def approx_policies_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct policies per channel estimated with HLL sketches."""
    return _run(spark, data_dir, APPROX_POLICIES_PER_CHANNEL_SQL, "premium_entries")


CHANNEL_AMOUNT_STATS_SQL = """
SELECT channel_code,
       count(amount) AS n,
       avg(CAST(amount AS DOUBLE)) AS mean,
       stddev_samp(amount) AS stddev,
       var_samp(amount) AS variance
FROM {premium_entries}
GROUP BY channel_code
"""
CHANNEL_AMOUNT_STATS_ORACLE = """
SELECT channel_code, count(amount) AS n, avg(amount)::DOUBLE AS mean,
       stddev_samp(amount::DOUBLE) AS stddev, var_samp(amount::DOUBLE) AS variance
FROM premium_entries GROUP BY channel_code
"""


def channel_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, CHANNEL_AMOUNT_STATS_SQL, "premium_entries")


# Top-k: a distributed take-ordered of 20 rows, then ranks over those 20 only.
LARGEST_ENTRIES_TOP20_SQL = """
WITH top AS (
  SELECT entry_id, amount FROM {premium_entries}
  WHERE amount IS NOT NULL
  ORDER BY amount DESC, entry_id ASC
  LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, entry_id ASC) AS INT) AS rank, entry_id, amount
FROM top
"""
LARGEST_ENTRIES_TOP20_ORACLE = """
SELECT CAST(rn AS INTEGER) AS rank, entry_id, amount FROM (
  SELECT entry_id, amount, row_number() OVER (ORDER BY amount DESC, entry_id ASC) AS rn
  FROM premium_entries WHERE amount IS NOT NULL) WHERE rn <= 20
"""


def largest_entries_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, LARGEST_ENTRIES_TOP20_SQL, "premium_entries")


CHANNELS_ABOVE_AVERAGE_SQL = """
WITH totals AS (
  SELECT channel_code, sum(amount) AS amount_sum FROM {premium_entries} GROUP BY channel_code
)
SELECT channel_code, amount_sum
FROM totals
WHERE amount_sum > (SELECT avg(amount_sum) FROM totals)
"""
CHANNELS_ABOVE_AVERAGE_ORACLE = """
WITH t AS (SELECT channel_code, sum(amount) AS amount_sum FROM premium_entries GROUP BY channel_code)
SELECT channel_code, amount_sum FROM t WHERE amount_sum > (SELECT avg(amount_sum) FROM t)
"""


def channels_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, CHANNELS_ABOVE_AVERAGE_SQL, "premium_entries")


STAFF_NAME_NORMALIZE_SQL = """
SELECT staff_id,
       upper(trim(name)) AS name_clean,
       CASE WHEN d IS NULL THEN NULL WHEN length(d) >= 10 THEN d ELSE lpad(d, 10, '0') END AS empno_digits,
       lower(md5(email)) AS email_md5
FROM (SELECT staff_id, name, email, nullif(regexp_extract(empno, '[0-9]+', 0), '') AS d FROM {staff})
"""
STAFF_NAME_NORMALIZE_ORACLE = """
SELECT staff_id, upper(trim(name, ' ')) AS name_clean,
       CASE WHEN d IS NULL THEN NULL WHEN length(d) >= 10 THEN d ELSE lpad(d, 10, '0') END AS empno_digits,
       md5(email) AS email_md5
FROM (SELECT staff_id, name, email, nullif(regexp_extract(empno, '[0-9]+', 0), '') AS d FROM staff)
"""


def staff_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, STAFF_NAME_NORMALIZE_SQL, "staff")


WEEKLY_BOOKING_CALENDAR_SQL = """
SELECT CAST(date_trunc('WEEK', booked_at) AS DATE) AS week_start,
       count(1) AS entries,
       CAST(count(DISTINCT to_date(booked_at)) AS INT) AS days_active,
       max(datediff(to_date(updated_at), to_date(booked_at))) AS max_update_lag_days
FROM {premium_entries}
GROUP BY 1
"""
WEEKLY_BOOKING_CALENDAR_ORACLE = """
SELECT CAST(date_trunc('week', booked_at) AS DATE) AS week_start, count(*) AS entries,
       CAST(count(DISTINCT CAST(booked_at AS DATE)) AS INTEGER) AS days_active,
       CAST(max(CAST(updated_at AS DATE) - CAST(booked_at AS DATE)) AS INTEGER) AS max_update_lag_days
FROM premium_entries GROUP BY 1
"""


def weekly_booking_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, WEEKLY_BOOKING_CALENDAR_SQL, "premium_entries")


AMOUNT_ROUNDING_REPORT_SQL = """
SELECT entry_id,
       abs(amount) AS amount_abs,
       CAST(floor(amount) AS BIGINT) AS amount_floor,
       CAST(ceil(amount) AS BIGINT) AS amount_ceil,
       CAST(round(amount, 0) AS BIGINT) AS amount_round,
       sqrt(abs(amount)) AS amount_sqrt,
       CAST(pmod(entry_id, 16) AS INT) AS bucket
FROM {premium_entries}
"""
AMOUNT_ROUNDING_REPORT_ORACLE = """
SELECT entry_id, abs(amount) AS amount_abs, CAST(floor(amount) AS BIGINT) AS amount_floor,
       CAST(ceil(amount) AS BIGINT) AS amount_ceil,
       CAST(sign(amount) * floor(abs(amount) + 0.5) AS BIGINT) AS amount_round,
       sqrt(abs(amount)::DOUBLE) AS amount_sqrt, CAST(((entry_id % 16) + 16) % 16 AS INTEGER) AS bucket
FROM premium_entries
"""


def amount_rounding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, AMOUNT_ROUNDING_REPORT_SQL, "premium_entries")


PREMIUM_PROJECTION_SQL = """
SELECT entry_id,
       CAST(amount * 100 AS BIGINT) AS amount_fen,
       to_date(booked_at) AS booked_date,
       amount < 0 AS is_refund
FROM {premium_entries}
"""
PREMIUM_PROJECTION_ORACLE = """
SELECT entry_id, CAST(amount * 100 AS BIGINT) AS amount_fen, CAST(booked_at AS DATE) AS booked_date,
       amount < 0 AS is_refund
FROM premium_entries
"""


def premium_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, PREMIUM_PROJECTION_SQL, "premium_entries")


REVERSED_LARGE_ENTRIES_SQL = """
SELECT entry_id, product_code, amount
FROM {premium_entries}
WHERE status = 'reversed' AND (abs(amount) >= 1000 OR product_code LIKE 'PRD-A%')
"""
REVERSED_LARGE_ENTRIES_ORACLE = """
SELECT entry_id, product_code, amount FROM premium_entries
WHERE status = 'reversed' AND (abs(amount) >= 1000 OR product_code LIKE 'PRD-A%')
"""


def reversed_large_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, REVERSED_LARGE_ENTRIES_SQL, "premium_entries")


ENTRY_SIZE_BANDS_SQL = """
SELECT band, count(1) AS entries, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_sum
FROM (
  SELECT amount,
         CASE WHEN amount IS NULL THEN 'unknown'
              WHEN amount < 0 THEN 'refund'
              WHEN amount < 100 THEN 'small'
              WHEN amount < 1000 THEN 'medium'
              WHEN amount < 10000 THEN 'large'
              ELSE 'jumbo' END AS band
  FROM {premium_entries}
)
GROUP BY band
"""
ENTRY_SIZE_BANDS_ORACLE = """
SELECT CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 0 THEN 'refund' WHEN amount < 100 THEN 'small'
            WHEN amount < 1000 THEN 'medium' WHEN amount < 10000 THEN 'large' ELSE 'jumbo' END AS band,
       count(*) AS entries, coalesce(sum(amount), 0) AS amount_sum
FROM premium_entries GROUP BY 1
"""


def entry_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, ENTRY_SIZE_BANDS_SQL, "premium_entries")


# The channel master is small and bounded; the view is marked for broadcast
# after its size is checked.
ENTRY_CHANNEL_REGION_SQL = """
SELECT c.region, c.channel_type, count(1) AS entries, sum(e.amount) AS amount_sum
FROM {premium_entries} e
JOIN {channels} c ON e.channel_code = c.channel_code
GROUP BY c.region, c.channel_type
"""
ENTRY_CHANNEL_REGION_ORACLE = """
SELECT c.region, c.channel_type, count(*) AS entries, sum(e.amount) AS amount_sum
FROM premium_entries e JOIN channels c ON e.channel_code = c.channel_code
GROUP BY c.region, c.channel_type
"""


def entry_channel_region(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = {"premium_entries": table(spark, data_dir, "premium_entries"),
              "channels": table(spark, data_dir, "channels")}
    return sql_step(spark, ENTRY_CHANNEL_REGION_SQL, frames=frames)


CHANNEL_ENTRY_COVERAGE_SQL = """
WITH used AS (SELECT channel_code, count(1) AS entries FROM {premium_entries} GROUP BY channel_code),
     master AS (SELECT DISTINCT channel_code FROM {channels})
SELECT coalesce(m.channel_code, u.channel_code) AS channel_code,
       m.channel_code IS NOT NULL AS in_master,
       coalesce(u.entries, 0) AS entries
FROM master m FULL OUTER JOIN used u ON m.channel_code = u.channel_code
"""
CHANNEL_ENTRY_COVERAGE_ORACLE = """
SELECT coalesce(m.channel_code, u.channel_code) AS channel_code, m.channel_code IS NOT NULL AS in_master,
       coalesce(u.entries, 0) AS entries
FROM (SELECT DISTINCT channel_code FROM channels) m
FULL OUTER JOIN (SELECT channel_code, count(*) AS entries FROM premium_entries GROUP BY 1) u
  ON m.channel_code = u.channel_code
"""


def channel_entry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, CHANNEL_ENTRY_COVERAGE_SQL, "premium_entries", "channels")


STAFF_WITH_ENTRIES_SQL = """
SELECT s.staff_id, s.empno
FROM {staff} s
LEFT SEMI JOIN (SELECT DISTINCT empno FROM {premium_entries} WHERE empno IS NOT NULL) e
  ON s.empno = e.empno
"""
STAFF_WITH_ENTRIES_ORACLE = """
SELECT staff_id, empno FROM staff s
WHERE EXISTS (SELECT 1 FROM premium_entries e WHERE e.empno = s.empno)
"""


def staff_with_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, STAFF_WITH_ENTRIES_SQL, "staff", "premium_entries")


ENTRIES_DURING_EMPLOYMENT_SQL = """
SELECT e.entry_id, s.staff_id
FROM {premium_entries} e
JOIN {staff} s
  ON e.empno = s.empno
 AND to_date(e.booked_at) >= s.hired_on
 AND (s.left_on IS NULL OR to_date(e.booked_at) <= s.left_on)
"""
ENTRIES_DURING_EMPLOYMENT_ORACLE = """
SELECT e.entry_id, s.staff_id FROM premium_entries e JOIN staff s
  ON e.empno = s.empno AND CAST(e.booked_at AS DATE) >= s.hired_on
 AND (s.left_on IS NULL OR CAST(e.booked_at AS DATE) <= s.left_on)
"""


def entries_during_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries paired with the employment spells they fall in: an equi-join on
    empno with the date range as a join condition, so no pair is built for
    different staff numbers."""
    return _run(spark, data_dir, ENTRIES_DURING_EMPLOYMENT_SQL, "premium_entries", "staff")


LEDGER_TOTALS_SQL = """
SELECT count(1) AS entries,
       count(amount) AS with_amount,
       sum(amount) AS amount_sum,
       CAST(sum(amount) / count(amount) AS DOUBLE) AS amount_avg,
       min(amount) AS amount_min,
       max(amount) AS amount_max
FROM {premium_entries}
"""
LEDGER_TOTALS_ORACLE = """
SELECT count(*) AS entries, count(amount) AS with_amount, sum(amount) AS amount_sum,
       (sum(amount)::DOUBLE / count(amount)) AS amount_avg, min(amount) AS amount_min, max(amount) AS amount_max
FROM premium_entries
"""


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, LEDGER_TOTALS_SQL, "premium_entries")


PRODUCT_TOTALS_HAVING_SQL = """
SELECT product_code, count(1) AS entries, sum(amount) AS amount_sum
FROM {premium_entries}
WHERE status = 'posted'
GROUP BY product_code
HAVING count(1) >= 50
"""
PRODUCT_TOTALS_HAVING_ORACLE = """
SELECT product_code, count(*) AS entries, sum(amount) AS amount_sum FROM premium_entries
WHERE status = 'posted' GROUP BY product_code HAVING count(*) >= 50
"""


def product_totals_having(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, PRODUCT_TOTALS_HAVING_SQL, "premium_entries")


RIDER_COUNTS_SQL = """
SELECT rider, count(1) AS entries
FROM (
  SELECT explode(CASE WHEN size(parsed) = 1 THEN parsed[0].riders END) AS rider
  FROM (
    SELECT from_json(concat('[', attrs, ']'), 'ARRAY<STRUCT<riders: ARRAY<STRING>>>') AS parsed
    FROM {premium_entries}
  )
)
GROUP BY rider
"""
RIDER_COUNTS_ORACLE = """
SELECT rider, count(*) AS entries FROM (
  SELECT unnest(CAST(json_extract(attrs, '$.riders') AS VARCHAR[])) AS rider
  FROM premium_entries WHERE json_valid(attrs) AND json_type(attrs, '$.riders') = 'ARRAY')
GROUP BY rider
"""


def rider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, RIDER_COUNTS_SQL, "premium_entries")


# In brackets, text after a complete object makes the whole invalid or a second element.
POLICY_TERMS_FROM_JSON_SQL = """
SELECT entry_id, j.term AS term, j.pay AS pay
FROM (
  SELECT entry_id, CASE WHEN size(parsed) = 1 THEN parsed[0] END AS j
  FROM (
    SELECT entry_id, from_json(concat('[', attrs, ']'), 'ARRAY<STRUCT<term: INT, pay: STRING>>') AS parsed
    FROM {premium_entries}
  )
)
"""
POLICY_TERMS_FROM_JSON_ORACLE = """
SELECT entry_id,
       CASE WHEN json_valid(attrs) AND json_type(attrs, '$.term') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(attrs, '$.term') AS INTEGER) END AS term,
       CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.pay') END AS pay
FROM premium_entries
"""


def policy_terms_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, POLICY_TERMS_FROM_JSON_SQL, "premium_entries")


# The ledger is aggregated per staff number before the join, so each staff row
# meets one pre-summed row and rehires sharing a number each get the totals.
STAFF_CHANNEL_ACTIVITY_SQL = """
WITH per_empno AS (
  SELECT empno, count(1) AS entries, sum(amount) AS amount_sum, max(booked_at) AS last_booked_at
  FROM {premium_entries} WHERE empno IS NOT NULL GROUP BY empno
)
SELECT s.staff_id, coalesce(p.entries, 0) AS entries, p.amount_sum, p.last_booked_at
FROM {staff} s LEFT JOIN per_empno p ON s.empno = p.empno
"""
STAFF_CHANNEL_ACTIVITY_ORACLE = """
SELECT s.staff_id, count(e.entry_id) AS entries, sum(e.amount) AS amount_sum, max(e.booked_at) AS last_booked_at
FROM staff s LEFT JOIN premium_entries e ON s.empno = e.empno
GROUP BY s.staff_id
"""


def staff_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, STAFF_CHANNEL_ACTIVITY_SQL, "staff", "premium_entries")


PREMIUM_STRINGIFY_ORACLE = """
SELECT CAST(entry_id AS VARCHAR) AS entry_id, channel_code, policy_no, product_code,
       CAST(amount AS VARCHAR) AS amount, currency,
       CASE WHEN booked_at IS NULL THEN NULL
            WHEN microsecond(booked_at) % 1000000 = 0 THEN strftime(booked_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(booked_at, '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(microsecond(booked_at) % 1000000 AS VARCHAR), 6, '0'), '0') END AS booked_at,
       empno, status, attrs,
       CASE WHEN updated_at IS NULL THEN NULL
            WHEN microsecond(updated_at) % 1000000 = 0 THEN strftime(updated_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(updated_at, '%Y-%m-%d %H:%M:%S') || '.' || rtrim(lpad(CAST(microsecond(updated_at) % 1000000 AS VARCHAR), 6, '0'), '0') END AS updated_at
FROM premium_entries
"""


def premium_stringify_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger extract landed with every column as nullable canonical text."""
    return stringify(table(spark, data_dir, "premium_entries"))
