"""Jobs that follow the ledger through time: merged daily extracts and running policy balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.merge import applied_changes, merge_versions, read_store
from quayside.operators.running import with_running_totals
from quayside.plans.tables import table

def zero() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def _posted(status: str, amount: str) -> Column:
    """The amount of a posted entry, and nothing for any other."""
    return F.when(F.col(status) == "posted", F.col(amount)).otherwise(zero())


def merge_ledger_extracts(spark: SparkSession, store: str, versions: DataFrame) -> DataFrame:
    """Merge extracts of changed ledger entries into the copy at ``store``; what each extract changed.

    A day's extract holds the versions whose ``updated_at`` falls on that day.
    ``versions`` may span any number of days: they are merged at once, with the
    outcome of merging them day by day.  The copy is partitioned by booking day,
    which an entry keeps for good.  Per day with versions: entries ``inserted``
    and ``updated``, and the copy's ``rows_after`` and ``posted_sum``.
    """
    versions = versions.withColumn("booked_on", F.to_date("booked_at"))
    stored = read_store(spark, store, versions)
    held, posted = stored.agg(F.count("*"), F.coalesce(F.sum(_posted("status", "amount")), zero())).first()
    columns = ["entry_id", "status", "amount", "updated_at"]
    loads = versions.select(*columns, F.to_date("updated_at").alias("load_date"))
    changes = applied_changes(stored.select(columns), loads, ["entry_id"], "updated_at", "load_date").select(
        "load_date", F.col("before").isNull().alias("new"),
        (F.coalesce(_posted("status", "amount"), zero()) - F.coalesce(_posted("before.status", "before.amount"), zero())).alias("added"),
    )
    # A day whose versions change nothing still has its row.
    days = changes.unionByName(loads.select("load_date", F.lit(None).cast("boolean").alias("new"), zero().alias("added")))
    days = days.groupBy("load_date").agg(
        F.count_if("new").alias("inserted"), F.count_if(~F.col("new")).alias("updated"), F.sum("added").alias("added")
    )
    # One row per day of the calendar.
    so_far = Window.orderBy("load_date")
    report = days.select(
        "load_date", "inserted", "updated", (F.lit(held) + F.sum("inserted").over(so_far)).alias("rows_after"),
        (F.lit(posted) + F.sum("added").over(so_far)).cast("decimal(28,2)").alias("posted_sum"),
    )
    # The report is about the copy as it was, so it is computed before the merge.
    report = spark.createDataFrame(report.collect(), report.schema)
    merge_versions(versions, store, ["entry_id"], "updated_at", "booked_on")
    return report


# DuckDB statement of what merging the ledger's history day by day reports: an entry is first pending, then as given.
LEDGER_MERGE_BY_DAY_SQL = """
WITH e AS (
  SELECT *, CASE WHEN updated_at > booked_at THEN booked_at ELSE updated_at END::DATE AS first_on, updated_at::DATE AS given_on
  FROM premium_entries
), d AS (SELECT first_on AS load_date FROM e UNION SELECT given_on FROM e)
SELECT load_date, count(*) FILTER (first_on = load_date) AS inserted,
       count(*) FILTER (given_on = load_date AND first_on < load_date) AS updated,
       count(*) FILTER (first_on <= load_date) AS rows_after,
       CAST(coalesce(sum(amount) FILTER (given_on <= load_date AND status = 'posted'), 0) AS DECIMAL(28,2)) AS posted_sum
FROM d CROSS JOIN e GROUP BY load_date
"""


def policy_balance_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posted ledger entry with its position in its policy's statement and the balance after it.

    A statement holds the entries of one policy and currency in booking order.
    An entry without an amount takes a position and leaves the balance as it was.
    """
    posted = table(spark, data_dir, "premium_entries").where("status = 'posted'")
    entries = posted.select("entry_id", "policy_no", "currency", "booked_at", "amount")
    totals = {"entry_no": F.lit(1).cast("long"), "balance": F.col("amount")}
    statement = with_running_totals(entries, ["policy_no", "currency"], ["booked_at", "entry_id"], totals)
    return statement.select("entry_id", "policy_no", "currency", "entry_no", F.coalesce("balance", zero()).alias("balance"))


POLICY_BALANCE_STATEMENT_SQL = """
SELECT entry_id, policy_no, currency, row_number() OVER s AS entry_no,
       CAST(coalesce(sum(amount) OVER (s ROWS UNBOUNDED PRECEDING), 0) AS DECIMAL(28,2)) AS balance
FROM premium_entries WHERE status = 'posted' WINDOW s AS (PARTITION BY policy_no, currency ORDER BY booked_at, entry_id)
"""
