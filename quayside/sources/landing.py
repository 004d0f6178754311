"""The premium landing zone: pipe-delimited daily extracts from sales channels.

A landing file is headerless text with seven fields per line::

    channel_code|record_no|amount|event_time|empno|product_code|remark

The zone is held as a table of physical lines ``(file_path, line_no, line)``
— the shape ``spark.read.text`` yields with ``_metadata.file_path`` — plus a
listing ``landing_files`` with each file's business date.  Lines are parsed
with Spark's CSV parser (``from_csv``), so parsing scales with the number of
lines and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import ColumnSpec, required_reason
from quayside.sources.delimited import PIPE, field_count, parse_lines

# The declared landing record layout, in file order.
LANDING_FIELDS = ["channel_code", "record_no", "amount", "event_time", "empno", "product_code", "remark"]
LANDING_SCHEMA = ", ".join(f"{name} STRING" for name in LANDING_FIELDS)
# Pattern of event_time in the extract.
EVENT_TIME_PATTERN = "yyyyMMddHHmmss"
# Declared typing of each field; fields that must be present are not nullable.
LANDING_SPECS = [
    ColumnSpec("channel_code", nullable=False),
    ColumnSpec("record_no", nullable=False),
    ColumnSpec("amount", dtype="decimal(18,2)"),
    ColumnSpec("event_time", dtype="timestamp", fmt=EVENT_TIME_PATTERN, nullable=False),
    ColumnSpec("empno"),
    ColumnSpec("product_code"),
    ColumnSpec("remark"),
]


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines table ``(file_path, line_no, line)``."""
    return spark.read.parquet(f"{data_dir}/landing_lines.parquet")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing listing: one row per delivered file with its business date."""
    return spark.read.parquet(f"{data_dir}/landing_files.parquet")


def read_landing_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Physical lines of landed text files, as ``(file_path, line)``."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines that carry a record; blank lines give no row."""
    return lines.filter(F.col("line") != "")


def landing_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse non-blank lines into the seven declared string fields.

    ``keep`` names columns of ``lines`` (such as ``file_path``) carried along.
    Repeated lines stay repeated.
    """
    parsed = non_blank(lines).select(*keep, parse_lines(lines, LANDING_SCHEMA, dialect=PIPE).alias("r"))
    return parsed.select(*keep, *[F.col(f"r.{name}").alias(name) for name in LANDING_FIELDS])


def type_landing(rows: DataFrame) -> DataFrame:
    """Type parsed landing rows by :data:`LANDING_SPECS`.

    amount becomes DECIMAL(18,2) and event_time a TIMESTAMP; a bad value
    becomes NULL and no row is dropped or fails.  Other columns pass through.
    """
    typed = {s.out: s.expr() for s in LANDING_SPECS if s.dtype != "string"}
    return rows.withColumns(typed)


def typed_landing(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return type_landing(landing_rows(lines, keep))


def with_biz_date(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each row's business date from the landing listing.

    Rows of a file missing from the listing are kept with a NULL date.

    The listing is tiny next to the lines, so Spark broadcasts it when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    listing = files.select("file_path", "biz_date")
    return rows.join(listing, "file_path", "left")


def line_checks(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their typed fields, field count and first failing rule.

    A line is valid with exactly seven fields and non-NULL channel_code,
    record_no and event_time after typing; ``reason`` names the first rule a
    line breaks, in that order, or is NULL for a valid line.
    """
    cols = [c for c in lines.columns if c != "line"]
    base = non_blank(lines).select(
        *cols,
        "line",
        field_count(F.col("line")).alias("fields"),
        parse_lines(lines, LANDING_SCHEMA, dialect=PIPE).alias("r"),
    )
    rows = base.select(*cols, "line", "fields", *[F.col(f"r.{n}").alias(n) for n in LANDING_FIELDS])
    typed = type_landing(rows)
    reason = F.when(F.col("fields") != len(LANDING_FIELDS), F.lit("field_count")).otherwise(required_reason(LANDING_SPECS))
    return typed.withColumn("reason", reason)
