"""Column specifications: rename, type, parse dates and enforce required columns.

A specification maps a source column to an output name and type.  Typing is
lenient (a bad value becomes NULL); a column declared ``nullable=False`` is
enforced by splitting rows into valid and rejected sets rather than failing
the job, or by raising when strict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from quayside.functions.typing import canonical_text, lenient_cast


@dataclass(frozen=True)
class ColumnSpec:
    """``name`` in the source, ``alias`` in the output, declared type and format."""

    name: str
    alias: str | None = None
    dtype: str = "string"
    fmt: str | None = None
    nullable: bool = True

    @property
    def out(self) -> str:
        return self.alias or self.name

    @property
    def data_type(self) -> DataType:
        return DataType.fromDDL(self.dtype)

    def expr(self) -> Column:
        src = F.col(f"`{self.name}`")
        dt = self.data_type
        typed = src if isinstance(dt, StringType) else lenient_cast(src, dt, self.fmt)
        return typed.alias(self.out)


def text_schema(specs: list[ColumnSpec]) -> StructType:
    """The all-string schema a delimited reader declares for ``specs``."""
    return StructType([StructField(s.name, StringType(), True) for s in specs])


def apply_columns(df: DataFrame, specs: list[ColumnSpec], keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` to the specified columns, renamed and typed."""
    return df.select(*keep, *[s.expr() for s in specs])


def required_reason(specs: list[ColumnSpec]) -> Column:
    """First required output column that is NULL, or NULL when all are present."""
    reason = F.lit(None).cast("string")
    for s in reversed([s for s in specs if not s.nullable]):
        reason = F.when(F.col(f"`{s.out}`").isNull(), F.lit(s.out)).otherwise(reason)
    return reason


def split_required(df: DataFrame, specs: list[ColumnSpec]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``) for columns declared not nullable."""
    marked = df.withColumn("reason", required_reason(specs))
    return marked.filter(F.col("reason").isNull()).drop("reason"), marked.filter(F.col("reason").isNotNull())


def enforce_required(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """Fail the job at the first row whose required column is NULL."""
    checks = {}
    for s in specs:
        if not s.nullable:
            c = F.col(f"`{s.out}`")
            checks[s.out] = F.when(c.isNull(), F.raise_error(F.lit(f"required column {s.out} is NULL"))).otherwise(c)
    return df.withColumns(checks) if checks else df


def stringify(df: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    """Every column as nullable text in a canonical form; optional renames."""
    rename = rename or {}
    return df.select(
        *[canonical_text(F.col(f"`{f.name}`"), f.dataType).alias(rename.get(f.name, f.name)) for f in df.schema.fields]
    )
