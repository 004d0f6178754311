"""Erasure of departed staff from the stored datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.merge import rewrite
from quayside.plans.landing_duckdb_sql import TYPED_LANDING_CTE
from quayside.plans.landing_runs import TYPED_WITH_DATE_SCHEMA

# Roster columns that hold personal data.
PERSONAL = ["empno", "name", "email"]


def departed(staff: DataFrame, cutoff: str) -> DataFrame:
    """Staff numbers whose every spell of employment ended before ``cutoff``."""
    still_there = F.coalesce(F.col("left_on") >= F.lit(cutoff).cast("date"), F.lit(True))
    people = staff.where("empno IS NOT NULL").groupBy("empno").agg(F.bool_or(still_there).alias("stays"))
    return people.where("NOT stays").select(F.col("empno").alias("_gone"))


def _erased(rows: DataFrame, gone: DataFrame, columns: list[str]) -> DataFrame:
    marked = rows.join(gone, F.col("empno") == F.col("_gone"), "left")
    return marked.withColumns({c: F.when(F.col("_gone").isNull(), F.col(c)) for c in columns}).select(rows.columns)


def erase_departed_staff(spark: SparkSession, landing: str, ledger: str, staff: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Erase everyone who left before ``cutoff`` from three stored datasets; the landing rows after that.

    Their numbers become NULL in landing rows and ledger, and number, name and
    email in the roster.  Of the landing rows, only the business dates that
    name them are rewritten.  Replaced files are deleted, so none with an erased
    value is left.  The roster tells who is to be erased, so it comes last:
    after a run that broke off, the next one still finds everybody.
    """
    roster = spark.read.parquet(staff)
    gone = departed(roster, cutoff)
    rows = spark.read.schema(TYPED_WITH_DATE_SCHEMA).parquet(landing)
    named = rows.join(gone, F.col("empno") == F.col("_gone"), "left_semi").select("biz_date").distinct()
    # The calendar bounds the number of dates.
    dates = [r["biz_date"] for r in named.collect()]
    known = [d for d in dates if d is not None]
    touched = F.col("biz_date").isin(known) | (F.col("biz_date").isNull() if None in dates else F.lit(False))
    if dates:
        rewrite(_erased(rows.where(touched), gone, ["empno"]), landing, "biz_date")
    rewrite(_erased(spark.read.parquet(ledger), gone, ["empno"]), ledger)
    rewrite(_erased(roster, gone, PERSONAL), staff)
    return spark.read.schema(TYPED_WITH_DATE_SCHEMA).parquet(landing)


# DuckDB statement of the landing rows after everyone who left before 2024 is erased.
LANDING_AFTER_ERASURE_SQL = TYPED_LANDING_CTE + """
SELECT channel_code, record_no, amount, event_time,
       CASE WHEN empno NOT IN (SELECT empno FROM staff WHERE empno IS NOT NULL GROUP BY empno
                               HAVING bool_and(left_on IS NOT NULL AND left_on < DATE '2024-01-01')) THEN empno END AS empno,
       product_code, remark, biz_date
FROM dated
"""
