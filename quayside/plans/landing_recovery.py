"""Quarantined landing lines retried with other date formats.

Checked lines are stored as numbered loads, ``<root>/load=<n>/outcome=valid`` and
``outcome=rejected``.  Valid rows are those of all loads together; the
quarantine is what the last load rejected.  A retry is one more load: one write
holds both the recovered rows and the lines that stay in quarantine, and
counts only once Spark has marked it as complete.  So a retry that breaks off
neither loses nor doubles a line, and can simply be run again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.typing import strict_timestamp
from quayside.plans.landing_duckdb_sql import TYPED_COLUMNS, TYPED_LANDING_CTE
from quayside.plans.landing_jobs import TYPED_LANDING_SCHEMA, split_outcomes, validate_landing
from quayside.sinks.files import write_dataset
from quayside.sources.landing import LANDING_FIELDS, landing_rows, type_landing
from quayside.workspace import Workspace, list_folders, path_exists

# Ways that senders write event_time besides the declared one; a date alone means midnight.
OTHER_TIME_PATTERNS = ["yyyy-MM-dd HH:mm:ss", "yyyyMMdd"]
QUARANTINE_SCHEMA = "file_path STRING, line STRING, reason STRING"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    found = (re.fullmatch(r"load=([0-9]+)", name) for name in list_folders(spark, root))
    return sorted(int(m.group(1)) for m in found if m)


def complete_loads(spark: SparkSession, root: str) -> list[str]:
    """Folders of the loads that were written to the end, oldest first."""
    loads = [f"{root}/load={n}" for n in _numbers(spark, root)]
    return [load for load in loads if path_exists(spark, f"{load}/_SUCCESS")]


def next_load(spark: SparkSession, root: str) -> str:
    """The folder for one more load; numbers of loads that broke off are not used again."""
    return f"{root}/load={max(_numbers(spark, root), default=-1) + 1}"


def _outcome(spark: SparkSession, loads: list[str], outcome: str, schema: str) -> DataFrame:
    paths = [path for path in (f"{load}/outcome={outcome}" for load in loads) if path_exists(spark, path)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every line that has passed, at first or when retried."""
    return _outcome(spark, complete_loads(spark, root), "valid", TYPED_LANDING_SCHEMA)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines still held, with their file and the first rule that they break."""
    return _outcome(spark, complete_loads(spark, root)[-1:], "rejected", QUARANTINE_SCHEMA)


def retry_event_times(spark: SparkSession, root: str, patterns: list[str] | None = None) -> DataFrame:
    """Move quarantined lines whose event time is written in one of ``patterns`` to the valid rows; return those rows.

    Only lines held for their event time are tried.  All other fields are typed as ever.
    """
    held = quarantine(spark, root)
    rows = landing_rows(held, keep=("file_path", "line", "reason"))
    found = F.coalesce(*[strict_timestamp(F.col("event_time"), p) for p in patterns or OTHER_TIME_PATTERNS])
    retried = F.when(F.col("reason") == "event_time", found)
    typed = type_landing(rows.withColumn("retried", retried)).withColumn("event_time", F.col("retried")).drop("retried")
    typed = typed.withColumn("reason", F.when(F.col("event_time").isNull(), F.col("reason")))
    load = next_load(spark, root)
    write_dataset(split_outcomes(typed), load, "parquet", mode="error", partition_by=["outcome"])
    return _outcome(spark, [load], "valid", TYPED_LANDING_SCHEMA).select(LANDING_FIELDS)


def landing_quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows recovered from the quarantine of all landed lines."""
    root = Workspace(spark, "quarantine-retry").path("landing")
    validate_landing(spark, data_dir, next_load(spark, root))
    return retry_event_times(spark, root)


LANDING_QUARANTINE_RETRY_SQL = TYPED_LANDING_CTE + f"""
SELECT {TYPED_COLUMNS} FROM (
  SELECT t.* REPLACE (
    CASE WHEN regexp_full_match(r.event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(r.event_time, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(r.event_time, '[0-9]{{8}}') THEN try_strptime(r.event_time, '%Y%m%d') END AS event_time)
  FROM typed t JOIN raw r USING (file_path, line_no)
  WHERE t.n_fields = 7 AND t.channel_code IS NOT NULL AND t.record_no IS NOT NULL AND t.event_time IS NULL
) WHERE event_time IS NOT NULL
"""
