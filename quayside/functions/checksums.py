"""Order-independent content fingerprints of DataFrames.

A fingerprint is the row count plus the exact decimal sum of a 64-bit hash of
every row.  Both are ordinary aggregates with map-side partial sums, so they
cost one scan and no shuffle of rows.  NULL flags are hashed with the values,
so a NULL moving between columns changes the fingerprint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame):
    cols = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """(row count, sum of row hashes) of ``df``."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(row_hash(df).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])
