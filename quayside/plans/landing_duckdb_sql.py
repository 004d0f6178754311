"""DuckDB statements of what the landing and run jobs return.

They parse the landed lines with a regular expression instead of a CSV
parser, so they check the Spark jobs against an independent implementation
of the same text dialect and typing rules.  Tables are views named as the
stored tables.
"""

# Fields of each non-blank line, quotes resolved, empty as NULL, typed.
TYPED_LANDING_CTE = r"""
WITH split AS (
  SELECT file_path, line_no, line,
         regexp_extract_all('|' || line, '\|("(?:[^"]|"")*"|[^|]*)', 1) AS f
  FROM landing_lines WHERE line <> ''
), fields AS (
  SELECT file_path, line_no, line, len(f) AS n_fields,
         list_transform(f, lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS v
  FROM split
), raw AS (
  SELECT file_path, line_no, line, n_fields,
         v[1] AS channel_code, v[2] AS record_no, v[3] AS amount, v[4] AS event_time,
         v[5] AS empno, v[6] AS product_code, v[7] AS remark
  FROM fields
), typed AS (
  SELECT file_path, line_no, line, n_fields, channel_code, record_no,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match(event_time, '[0-9]{14}') THEN try_strptime(event_time, '%Y%m%d%H%M%S') END AS event_time,
         empno, product_code, remark
  FROM raw
), dated AS (
  SELECT t.*, f.biz_date FROM typed t LEFT JOIN landing_files f USING (file_path)
)
"""

TYPED_COLUMNS = "channel_code, record_no, amount, event_time, empno, product_code, remark"

LANDING_TEXT_READ_ORACLE = TYPED_LANDING_CTE + f"SELECT {TYPED_COLUMNS} FROM raw"

LANDING_TYPED_LOAD_ORACLE = TYPED_LANDING_CTE + f"SELECT {TYPED_COLUMNS} FROM typed"

LANDING_LEDGER_FEED_ORACLE = TYPED_LANDING_CTE + """
SELECT channel_code, record_no AS source_record, amount, event_time AS booked_at, empno, product_code, remark AS note
FROM typed
"""

LANDING_VALIDATED_LOAD_ORACLE = TYPED_LANDING_CTE + f"""
SELECT {TYPED_COLUMNS} FROM typed
WHERE n_fields = 7 AND channel_code IS NOT NULL AND record_no IS NOT NULL AND event_time IS NOT NULL
"""

LANDING_QUARANTINE_ORACLE = TYPED_LANDING_CTE + """
SELECT file_path, line,
       CASE WHEN n_fields <> 7 THEN 'field_count' WHEN channel_code IS NULL THEN 'channel_code'
            WHEN record_no IS NULL THEN 'record_no' ELSE 'event_time' END AS reason
FROM typed
WHERE n_fields <> 7 OR channel_code IS NULL OR record_no IS NULL OR event_time IS NULL
"""

LANDING_KEY_FANOUT_ORACLE = TYPED_LANDING_CTE + """
SELECT k.channel_code, (SELECT count(*) FROM raw r WHERE r.channel_code = k.channel_code) AS n
FROM (SELECT DISTINCT channel_code FROM raw) k
"""

DAILY_CHANNEL_TOTALS_ORACLE = TYPED_LANDING_CTE + """
SELECT biz_date, channel_code, count(*) AS lines, sum(amount) AS amount_sum, max(event_time) AS last_event
FROM dated GROUP BY biz_date, channel_code
"""

LANDING_DEDUP_LOAD_ORACLE = TYPED_LANDING_CTE + f"SELECT DISTINCT biz_date, {TYPED_COLUMNS} FROM dated"

LATE_RECORDS_REPORT_ORACLE = TYPED_LANDING_CTE + """
SELECT biz_date, channel_code, count(*) AS late_lines, CAST(max(d) AS INTEGER) AS max_days_late FROM (
  SELECT biz_date, channel_code, strptime(biz_date, '%Y%m%d')::DATE - event_time::DATE AS d
  FROM dated WHERE event_time IS NOT NULL)
WHERE d >= 2 GROUP BY biz_date, channel_code
"""

MANIFEST_RECONCILIATION_ORACLE = """
WITH per_file AS (SELECT file_path, sum(CASE WHEN line <> '' THEN 1 ELSE 0 END) AS lines FROM landing_lines GROUP BY file_path)
SELECT coalesce(f.file_path, p.file_path) AS file_path, f.biz_date, CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CASE WHEN f.file_path IS NULL THEN 'unlisted' WHEN coalesce(p.lines, 0) = 0 THEN 'empty'
            WHEN f.delivery = 1 THEN 'redelivered' ELSE 'ok' END AS status
FROM landing_files f FULL OUTER JOIN per_file p ON f.file_path = p.file_path
"""

DUPLICATE_FILE_DETECTION_ORACLE = """
WITH content AS (
  SELECT file_path, count(*) AS n, string_agg(line_no::VARCHAR || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM landing_lines GROUP BY file_path
), ranked AS (
  SELECT c.file_path, c.n, c.body,
         first_value(c.file_path) OVER (PARTITION BY c.n, c.body ORDER BY f.landed_at NULLS LAST, c.file_path) AS first_path
  FROM content c LEFT JOIN landing_files f USING (file_path)
)
SELECT file_path, first_path AS duplicate_of FROM ranked WHERE file_path <> first_path
"""

ORPHAN_LANDING_CODES_ORACLE = TYPED_LANDING_CTE + """
SELECT channel_code, count(*) AS lines FROM typed
WHERE channel_code IS NOT NULL AND channel_code NOT IN (SELECT channel_code FROM channels)
GROUP BY channel_code
"""

CHANNEL_CODES_UNION_ORACLE = TYPED_LANDING_CTE + """
SELECT channel_code, count(*) AS rows FROM (
  SELECT channel_code FROM typed UNION ALL SELECT channel_code FROM premium_entries)
WHERE channel_code IS NOT NULL GROUP BY channel_code
"""

CHANNEL_CODES_EXCEPT_INTERSECT_ORACLE = TYPED_LANDING_CTE + """
SELECT channel_code, 'both' AS relation FROM (
  SELECT channel_code FROM typed WHERE channel_code IS NOT NULL INTERSECT SELECT channel_code FROM premium_entries)
UNION ALL
SELECT channel_code, 'landing_only' FROM (
  SELECT channel_code FROM typed WHERE channel_code IS NOT NULL EXCEPT SELECT channel_code FROM premium_entries)
"""

LANDING_VS_LEDGER_BY_CHANNEL_ORACLE = TYPED_LANDING_CTE + """
, l AS (SELECT channel_code, coalesce(sum(amount), 0) AS s FROM typed WHERE channel_code IS NOT NULL GROUP BY 1),
  g AS (SELECT channel_code, coalesce(sum(amount) FILTER (WHERE status = 'posted'), 0) AS s
        FROM premium_entries WHERE channel_code IS NOT NULL GROUP BY 1)
SELECT coalesce(l.channel_code, g.channel_code) AS channel_code,
       CAST(coalesce(l.s, 0) AS DECIMAL(28,2)) AS landing_sum, CAST(coalesce(g.s, 0) AS DECIMAL(28,2)) AS ledger_sum,
       CAST(coalesce(l.s, 0) - coalesce(g.s, 0) AS DECIMAL(29,2)) AS diff
FROM l FULL OUTER JOIN g ON l.channel_code = g.channel_code
"""

PREMIUM_DAILY_CHAIN_ORACLE = TYPED_LANDING_CTE + """
SELECT d.biz_date, c.region, count(*) AS lines, sum(d.amount) AS amount_sum
FROM dated d JOIN channels c ON d.channel_code = c.channel_code
GROUP BY d.biz_date, c.region
"""

TYPED_WITH_DATE_ORACLE = TYPED_LANDING_CTE + f"SELECT {TYPED_COLUMNS}, biz_date FROM dated"

DATED_LANDING_LOAD_ORACLE = TYPED_LANDING_CTE + f"""
SELECT {TYPED_COLUMNS}, biz_date FROM dated WHERE biz_date = (SELECT min(biz_date) FROM landing_files)
"""

DATED_LOAD_RERUN_ORACLE = TYPED_LANDING_CTE + "SELECT biz_date, count(*) AS lines FROM dated GROUP BY biz_date"

LANDING_APPEND_PARQUET_ORACLE = TYPED_LANDING_CTE + """
SELECT biz_date, CAST(sum(n) OVER (ORDER BY biz_date) AS BIGINT) AS rows_after
FROM (SELECT biz_date, count(*) AS n FROM dated GROUP BY biz_date)
"""

LANDING_STREAM_CHANNEL_COUNTS_ORACLE = TYPED_LANDING_CTE + """
SELECT channel_code, count(*) AS lines, sum(amount) AS amount_sum FROM dated GROUP BY channel_code
"""

RUN_PARAM_RESOLVE_ORACLE = """
SELECT run_id, param_key, param_value, origin FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, param_key
           ORDER BY CASE origin WHEN 'cli' THEN 0 WHEN 'conf' THEN 1 ELSE 2 END, given_at DESC, param_value DESC NULLS LAST) AS rn
  FROM run_params) WHERE rn = 1
"""

RUN_DATE_LOADS_ORACLE = """
WITH runs AS (SELECT DISTINCT run_id FROM run_params WHERE job_name = 'premium_daily'),
resolved AS (
  SELECT run_id, param_value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY CASE origin WHEN 'cli' THEN 0 WHEN 'conf' THEN 1 ELSE 2 END,
                                 given_at DESC, param_value DESC NULLS LAST) AS rn
    FROM run_params WHERE param_key = 'date' AND run_id IN (SELECT run_id FROM runs)) WHERE rn = 1
),
per_date AS (
  SELECT f.biz_date, count(*) AS n FROM landing_lines l JOIN landing_files f USING (file_path) WHERE l.line <> '' GROUP BY 1
)
SELECT r.run_id, d.param_value AS biz_date,
       CASE WHEN regexp_full_match(d.param_value, '[0-9]{8}') AND try_strptime(d.param_value, '%Y%m%d') IS NOT NULL
            THEN 'loaded' ELSE 'invalid_date' END AS status,
       CASE WHEN regexp_full_match(d.param_value, '[0-9]{8}') AND try_strptime(d.param_value, '%Y%m%d') IS NOT NULL
            THEN CAST(coalesce(p.n, 0) AS BIGINT) END AS lines
FROM runs r LEFT JOIN resolved d USING (run_id) LEFT JOIN per_date p ON p.biz_date = d.param_value
"""

LANDING_CATCH_UP_LOAD_SQL = """
WITH runs AS (
  SELECT p.run_id, max(p.given_at) AS taken_at FROM run_params p
  WHERE p.run_id IN (SELECT run_id FROM run_params WHERE job_name = 'premium_daily') GROUP BY p.run_id
), dated AS (
  SELECT run_id, param_value AS biz_date, row_number() OVER (PARTITION BY run_id ORDER BY
    CASE origin WHEN 'cli' THEN 0 WHEN 'conf' THEN 1 ELSE 2 END, given_at DESC, param_value DESC NULLS LAST) AS place
  FROM run_params WHERE param_key = 'date'
), last AS (
  SELECT biz_date, max(taken_at) AS last_run_at FROM runs JOIN dated USING (run_id) WHERE place = 1 GROUP BY biz_date
), n AS (
  SELECT biz_date, count(*) AS lines FROM landing_lines JOIN landing_files USING (file_path) WHERE line <> '' GROUP BY biz_date
)
SELECT f.biz_date, last_run_at, count(*) AS files, coalesce(any_value(lines), 0) AS lines
FROM landing_files f LEFT JOIN last USING (biz_date) LEFT JOIN n ON n.biz_date = f.biz_date
WHERE regexp_full_match(f.biz_date, '[0-9]{8}') AND try_strptime(f.biz_date, '%Y%m%d') IS NOT NULL
  AND (last_run_at IS NULL OR landed_at > last_run_at)
GROUP BY f.biz_date, last_run_at
"""

LANDING_COLUMN_PROFILE_SQL = TYPED_LANDING_CTE + r"""
, names AS (SELECT unnest(['channel_code', 'record_no', 'amount', 'event_time', 'empno', 'product_code', 'remark']) AS column_name),
cells AS (UNPIVOT (SELECT channel_code, record_no, amount, event_time, empno, product_code, remark FROM raw)
          ON channel_code, record_no, amount, event_time, empno, product_code, remark INTO NAME column_name VALUE v)
SELECT column_name, (SELECT count(*) FROM raw) - count(v) AS nulls, count(DISTINCT v) AS distinct_values, CAST(max(length(v)) AS INTEGER) AS max_chars,
       count(*) FILTER (regexp_full_match(trim(v), '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(v) AS DECIMAL(18,2)) IS NOT NULL) AS as_amount,
       count(*) FILTER (regexp_full_match(v, '[0-9]{14}') AND try_strptime(v, '%Y%m%d%H%M%S') IS NOT NULL) AS as_time
FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
"""
