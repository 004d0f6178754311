"""Loading the stored tables and registering them as session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each stored table as a temp view under its own name."""
    for name in names:
        table(spark, data_dir, name).createOrReplaceTempView(name)


def frames(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Stored tables by name, for ``{name}`` references in :func:`sql_step` SQL."""
    return {name: table(spark, data_dir, name) for name in names}
