"""Republishing catalog tables and loading JSON deliveries with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.files import write_dataset
from quayside.sinks.tables import publish_external_table
from quayside.sources.files import read_dataset, read_table
from quayside.workspace import Workspace

# Declared schema of a staff JSON delivery; nothing is inferred.
STAFF_JSON_SCHEMA = (
    "staff_id BIGINT, empno STRING, name STRING, channel_code STRING, email STRING, "
    "hired_on DATE, left_on DATE, updated_at TIMESTAMP_NTZ"
)


def load_staff_json(spark: SparkSession, path: str) -> DataFrame:
    """Staff records delivered as JSON lines, read with the declared schema."""
    return read_dataset(spark, path, "json", schema=STAFF_JSON_SCHEMA)


def republish_table(spark: SparkSession, source_table: str, target_table: str, ws: Workspace) -> DataFrame:
    """Load a catalog table by name, write it as Parquet and publish it as an external table."""
    df = read_table(spark, source_table)
    out = write_dataset(df, ws.path(f"{target_table}_parquet"), "parquet")
    name = publish_external_table(spark, target_table, out, "parquet", df.schema)
    return spark.table(name)
