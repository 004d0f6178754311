"""Reports about what past job runs delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.typing import is_real_yyyymmdd
from quayside.operators.fanout import for_each_aggregate
from quayside.operators.params import resolve_params
from quayside.operators.ranges import range_join
from quayside.plans.landing_runs import run_dates
from quayside.plans.tables import table
from quayside.workspace import Workspace


def stale_export_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated ledger export, the entries that have changed since it went out.

    An export holds what was booked up to the end of its date, so an entry is
    outdated in the exports from its booking day to the day before its last change.
    """
    dates = run_dates(table(spark, data_dir, "run_params"), "premium_export").where(is_real_yyyymmdd(F.col("biz_date")))
    exports = dates.select(F.to_date("biz_date", "yyyyMMdd").alias("export_date")).distinct()
    entries = table(spark, data_dir, "premium_entries").select(
        "entry_id", "amount", "status", F.unix_date(F.to_date("booked_at")).alias("booked"), F.unix_date(F.to_date("updated_at")).alias("changed")
    )
    stale = range_join(exports.withColumn("day", F.unix_date("export_date")), entries, "day", "booked", "changed")
    return stale.select("export_date", "entry_id", "amount", "status")


# Each run's effective value of one parameter, for the statements below.
_RESOLVED = """
SELECT run_id, param_key, param_value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, param_key
           ORDER BY CASE origin WHEN 'cli' THEN 0 WHEN 'conf' THEN 1 ELSE 2 END, given_at DESC, param_value DESC NULLS LAST) AS place
  FROM run_params) WHERE place = 1
"""
_REAL_DATE = "CASE WHEN regexp_full_match(param_value, '[0-9]{8}') THEN try_strptime(param_value, '%Y%m%d')::DATE END"

STALE_EXPORT_ENTRIES_SQL = f"""
WITH exports AS (
  SELECT DISTINCT {_REAL_DATE} AS export_date FROM ({_RESOLVED})
  WHERE param_key = 'date' AND run_id IN (SELECT run_id FROM run_params WHERE job_name = 'premium_export')
)
SELECT export_date, entry_id, amount, status FROM exports JOIN premium_entries
ON booked_at < export_date + INTERVAL 1 DAY AND updated_at >= export_date + INTERVAL 1 DAY
"""


# Sums of a run's channel by how a booking day compares with the run's date.
PERIOD_SUMS = {
    "day_sum": "sum(CASE WHEN child.day = {report_date} THEN child.amount END)",
    "month_sum": "sum(CASE WHEN child.day >= trunc({report_date}, 'month') THEN child.amount END)",
    "total_sum": "sum(child.amount)",
}


def run_channel_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel extract run, its channel's posted premium on the run's date, in the month so far, and in total so far.

    The ledger is summed per channel and day first, so a run meets one row per
    day of its channel, not every entry.
    """
    params = table(spark, data_dir, "run_params")
    runs = params.where("job_name = 'channel_extract'").select("run_id").distinct()
    given = resolve_params(params.join(runs, "run_id", "left_semi")).groupBy("run_id").agg(
        *[F.max(F.when(F.col("param_key") == k, F.col("param_value"))).alias(k) for k in ("channel", "date")]
    )
    parents = runs.join(given, "run_id", "left").select(
        "run_id", F.col("channel").alias("channel_code"), F.when(is_real_yyyymmdd(F.col("date")), F.try_to_date("date", "yyyyMMdd")).alias("report_date")
    )
    ws = Workspace(spark, "period-totals")
    daily = ws.view("daily_premium")
    posted = table(spark, data_dir, "premium_entries").where("status = 'posted'")
    posted.groupBy("channel_code", F.to_date("booked_at").alias("day")).agg(F.sum("amount").alias("amount")).createOrReplaceTempView(daily)
    child = f"SELECT day, amount FROM {daily} WHERE channel_code = {{channel_code}} AND day <= {{report_date}}"
    totals = for_each_aggregate(spark, parents, child, PERIOD_SUMS, parent_view=ws.view("extract_runs"))
    return totals.select("run_id", "channel_code", "report_date", *[F.col(c).cast("decimal(28,2)").alias(c) for c in PERIOD_SUMS])


RUN_CHANNEL_PERIOD_TOTALS_SQL = f"""
WITH resolved AS ({_RESOLVED}), runs AS (
  SELECT run_id, max(param_value) FILTER (param_key = 'channel') AS channel_code, max({_REAL_DATE}) FILTER (param_key = 'date') AS report_date
  FROM resolved WHERE run_id IN (SELECT run_id FROM run_params WHERE job_name = 'channel_extract') GROUP BY run_id
)
SELECT r.run_id, r.channel_code, r.report_date,
       CAST(sum(amount) FILTER (booked_at::DATE = report_date) AS DECIMAL(28,2)) AS day_sum,
       CAST(sum(amount) FILTER (date_trunc('month', booked_at) = date_trunc('month', report_date) AND booked_at::DATE <= report_date) AS DECIMAL(28,2)) AS month_sum,
       CAST(sum(amount) FILTER (booked_at::DATE <= report_date) AS DECIMAL(28,2)) AS total_sum
FROM runs r LEFT JOIN premium_entries e ON e.channel_code = r.channel_code AND e.status = 'posted'
GROUP BY r.run_id, r.channel_code, r.report_date
"""
