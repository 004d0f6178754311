"""Jobs that move data between a relational database and files.

Each takes a :class:`~quayside.sources.jdbc.Connection` to the database
holding the master and ledger tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks.files import write_dataset
from quayside.sources.jdbc import Connection, read_partitioned, read_query, read_table, write_table
from quayside.workspace import Workspace


def channels_extract_to_parquet(spark: SparkSession, conn: Connection, ws: Workspace, view: str = "channels_extract") -> DataFrame:
    """Whole channel master to Parquet (overwrite), as a view, with its count written as pipe text."""
    out = write_dataset(read_table(spark, conn, "channels"), ws.path("channels"), "parquet", mode="overwrite")
    result = spark.read.parquet(out)
    result.createOrReplaceTempView(view)
    write_dataset(spark.sql(f"SELECT count(1) AS n FROM {view}"), ws.path("channels_count"), "csv")
    return result


# Current staff of one channel, selected inside the database.
CURRENT_STAFF_SQL = "SELECT staff_id, empno, name, hired_on FROM staff WHERE left_on IS NULL AND channel_code = '{channel}'"


def current_staff_of_channel(spark: SparkSession, conn: Connection, channel: str = "HQ0001") -> DataFrame:
    safe = channel.replace("'", "''")
    return read_query(spark, conn, CURRENT_STAFF_SQL.format(channel=safe))


def posted_entries_parallel(spark: SparkSession, conn: Connection, partitions: int = 10) -> DataFrame:
    """Posted ledger rows in ``partitions`` concurrent entry_id ranges."""
    return read_partitioned(spark, conn, "premium_entries", "entry_id", partitions, condition="status = 'posted'")


def export_channel_summary(ledger: DataFrame, conn: Connection, table: str = "channel_summary", mode: str | None = None) -> None:
    """Per-channel entries and amount totals written to a database table."""
    summary = ledger.groupBy("channel_code").agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount_sum"))
    write_table(summary, conn, table, mode)
