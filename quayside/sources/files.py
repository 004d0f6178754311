"""Readers for stored datasets: Parquet, ORC, JSON, text and catalog tables.

A source may be narrowed with SQL as it is loaded.  The SQL runs over the lazy
scan, so Catalyst pushes its filters and column list into the file reader
(``PushedFilters`` and ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators.pipeline import sql_step
from quayside.sinks.tables import qualified
from quayside.sources.delimited import PIPE, Dialect

SOURCE_VIEW = "source"


def read_dataset(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    dialect: Dialect = PIPE,
) -> DataFrame:
    """Read files of one format; text formats need a declared ``schema``."""
    fmt = fmt.lower()
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in ("csv", "text", "delimited"):
        if schema is None:
            raise ValueError("delimited text needs a declared schema")
        reader = reader.options(**dialect.read_options())
        fmt = "csv"
    elif fmt == "json":
        if schema is None:
            raise ValueError("JSON sources need a declared schema; nothing is inferred")
        # Timestamps use Spark's ISO-8601 parser, which keeps up to six
        # fraction digits with either 'T' or a space before the time.
        reader = reader.option("dateFormat", dialect.date_format)
    if options:
        reader = reader.options(**options)
    return reader.format(fmt).load(path)


def narrow(spark: SparkSession, df: DataFrame, sql: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Apply source SQL to ``df``, which the SQL reads as the view ``source``.

    The view is registered under a unique name and the SQL's ``source``
    reference is bound to it, so concurrent loads do not collide.
    """
    name = f"{SOURCE_VIEW}_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(name)
    return sql_step(spark, sql.replace("{source}", name), params)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by qualified name (a temp view cannot hide it)."""
    return spark.table(qualified(name))
