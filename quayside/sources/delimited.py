"""Delimited text: one dialect object for reading files, parsing lines and writing.

The reader never infers a schema; columns are declared.  Lines are split by
Spark's own CSV parser (``spark.read.csv`` for files, ``from_csv`` for a
column of lines), so parsing stays inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Dialect:
    """A text dialect: delimiter, quoting, header and timestamp formats.

    Fields are never trimmed; an empty field is NULL; ``"`` quotes a field and
    ``""`` inside quotes is one quote.  Timestamps keep six fraction digits so
    microseconds survive a round trip.
    """

    sep: str = "|"
    quote: str = '"'
    escape: str = '"'
    header: bool = False
    multiline: bool = False
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    date_format: str = "yyyy-MM-dd"

    def with_(self, **kw) -> "Dialect":
        return replace(self, **kw)

    def read_options(self) -> dict[str, str]:
        return {
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "header": str(self.header).lower(),
            "multiLine": str(self.multiline).lower(),
            "mode": "PERMISSIVE",
            "nullValue": "",
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": self.timestamp_format,
            "timestampNTZFormat": self.timestamp_format,
            "dateFormat": self.date_format,
            "inferSchema": "false",
            "enforceSchema": "true",
        }

    def write_options(self) -> dict[str, str]:
        return {
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "header": str(self.header).lower(),
            "nullValue": "",
            "emptyValue": '""',
            "quoteAll": "false",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": self.timestamp_format,
            "timestampNTZFormat": self.timestamp_format,
            "dateFormat": self.date_format,
        }


# Headerless pipe-delimited text, the landing-zone and export format.
PIPE = Dialect()
# Comma-separated text with a header line; fields may span lines.
CSV_WITH_HEADER = Dialect(sep=",", header=True, multiline=True)


def read_delimited(
    spark: SparkSession, paths: str | list[str], schema: StructType | str, dialect: Dialect = PIPE
) -> DataFrame:
    """Read delimited text files into declared columns; nothing is inferred."""
    return spark.read.schema(schema).options(**dialect.read_options()).csv(paths)


def parse_lines(
    lines: DataFrame, schema: StructType | str, line_col: str = "line", dialect: Dialect = PIPE
) -> Column:
    """A struct column holding ``line_col`` split into the declared fields.

    Missing trailing fields are NULL and fields past the declared ones are
    dropped, exactly as the file reader treats short and long records.
    """
    opts = {k: v for k, v in dialect.read_options().items() if k not in ("header", "multiLine")}
    return F.from_csv(F.col(line_col), schema if isinstance(schema, str) else schema.simpleString(), opts)


def field_count(line: Column, dialect: Dialect = PIPE) -> Column:
    """Number of fields in a line after quote handling.

    Fields that begin with a quote are emptied first (possessive quantifiers
    keep the regex linear on very long ones), then the remaining delimiters are
    counted.  A quote inside a field is a plain character.
    """
    q = dialect.quote
    quoted = f"(^|{re.escape(dialect.sep)}){q}(?:[^{q}]++|{q}{q})*+{q}"
    # Only lines holding a quote character pay for the regular expression.
    stripped = F.when(F.instr(line, q) > 0, F.regexp_replace(line, quoted, "$1")).otherwise(line)
    sep_char = dialect.sep
    return (F.length(stripped) - F.length(F.replace(stripped, F.lit(sep_char), F.lit(""))) + 1).cast("int")
