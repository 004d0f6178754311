"""Publishing datasets as external catalog tables.

The table definition is executed, not printed: the old definition of the
target name is dropped and a new table is created over the written folder.
Names are always qualified with the catalog and database, so a temporary view
of the same name cannot hide the table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.sources.delimited import PIPE, Dialect
from quayside.workspace import path_exists

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def qualified(name: str, database: str = "default", catalog: str = "spark_catalog") -> str:
    """``catalog.database.name`` with each part validated and quoted."""
    parts = name.replace("`", "").split(".")
    if len(parts) == 1:
        parts = [catalog, database, parts[0]]
    elif len(parts) == 2:
        parts = [catalog, *parts]
    for p in parts:
        if not _NAME.match(p):
            raise ValueError(f"invalid table name part {p!r}")
    return ".".join(f"`{p}`" for p in parts)


def ddl_columns(schema: StructType, exclude: tuple[str, ...] = ()) -> str:
    cols = []
    for f in schema.fields:
        if f.name in exclude:
            continue
        name = f.name.replace("`", "``")
        cols.append(f"`{name}` {f.dataType.simpleString()}")
    return ", ".join(cols)


def _sql_string(value: str) -> str:
    """A single-quoted SQL string literal with backslashes and quotes escaped."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _options_sql(options: dict[str, str]) -> str:
    if not options:
        return ""
    return " OPTIONS (" + ", ".join(f"{_sql_string(k)} {_sql_string(str(v))}" for k, v in options.items()) + ")"


def publish_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    fmt: str,
    schema: StructType,
    partition_by: list[str] | None = None,
    dialect: Dialect = PIPE,
) -> str:
    """Replace ``table`` with an external table over ``location``.

    For delimited text the dialect's options are stored with the table.  For a
    partitioned folder every existing partition is registered.
    """
    name = qualified(table)
    fmt = fmt.lower()
    source = "csv" if fmt in ("csv", "text", "delimited") else fmt
    options = {}
    if source == "csv":
        options = {k: v for k, v in dialect.read_options().items() if k not in ("inferSchema", "enforceSchema", "mode")}
    parts = partition_by or []
    cols = ddl_columns(schema, exclude=tuple(parts))
    part_cols = ", ".join(f"`{p}` {schema[p].dataType.simpleString()}" for p in parts)
    all_cols = cols + (", " + part_cols if parts else "")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    sql = f"CREATE TABLE {name} ({all_cols}) USING {source}{_options_sql(options)}"
    if parts:
        sql += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in parts) + ")"
    sql += " LOCATION " + _sql_string(location)
    spark.sql(sql)
    if parts and path_exists(spark, location):
        recover_partitions(spark, name)
    return name


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the partitions that have been written to a table's folder, so that readers see them."""
    spark.sql(f"ALTER TABLE {qualified(table)} RECOVER PARTITIONS")


def create_table(spark: SparkSession, table: str, schema: StructType, location: str, fmt: str = "parquet") -> str:
    """Create an empty table with ``schema`` stored at ``location``."""
    name = qualified(table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl_columns(schema)}) USING {fmt} LOCATION {_sql_string(location)}")
    return name


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append to, or replace the content of, an existing catalog table."""
    df.write.insertInto(qualified(table), overwrite=overwrite)
