"""Lenient and strict typing of text columns, and canonical text of typed values.

Every expression here is a built-in Spark function, so typing runs inside
whole-stage codegen with no Python in the row path.  A value that does not
parse becomes NULL; nothing raises and no row is dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# A plain signed decimal: optional sign, digits, optional fraction; no grouping.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def lenient_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal of the text with surrounding spaces ignored; NULL unless plain."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(DecimalType(precision, scale))).otherwise(
        F.lit(None).cast(DecimalType(precision, scale))
    )


def strict_timestamp(c: Column, pattern: str = "yyyyMMddHHmmss", ntz: bool = False) -> Column:
    """Timestamp of text written exactly in ``pattern``, else NULL.

    The text must have a digit for each letter of the pattern and its other
    characters as they are, and the parsed value must be a real calendar time
    (no 31 February, no hour 24).
    """
    exact = "".join("[0-9]" if ch.isalpha() else re.escape(ch) for ch in pattern)
    ok = c.rlike(f"^{exact}$")
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    target = TimestampNTZType() if ntz else TimestampType()
    return F.when(ok, parsed.cast(target)).otherwise(F.lit(None).cast(target))


def is_real_yyyymmdd(c: Column) -> Column:
    """True when the text is eight digits naming a real calendar date."""
    return F.coalesce(c.rlike("^[0-9]{8}$") & F.try_to_date(c, "yyyyMMdd").isNotNull(), F.lit(False))


def lenient_cast(c: Column, dtype: DataType, fmt: str | None = None) -> Column:
    """Cast text to ``dtype``; unparsable values become NULL."""
    if isinstance(dtype, (TimestampType, TimestampNTZType)) and fmt:
        return strict_timestamp(c, fmt, ntz=isinstance(dtype, TimestampNTZType))
    if isinstance(dtype, DateType) and fmt:
        return F.try_to_date(c, fmt)
    if isinstance(dtype, DecimalType):
        return lenient_decimal(c, dtype.precision, dtype.scale)
    return c.try_cast(dtype)


def canonical_text(c: Column, dtype: DataType) -> Column:
    """Text of a typed value for landing as string; NULL stays NULL.

    Integers are plain digits, decimals keep their scale (``-12.30``), and
    timestamps are ``yyyy-MM-dd HH:mm:ss`` followed by the fraction digits
    with trailing zeros removed (no point when the fraction is zero).
    """
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast(StringType())
