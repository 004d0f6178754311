"""Running totals within keys of any size.

A window over a whole key would leave a key with a third of all rows to one
task.  Here rows are sorted into ranges of keys and order together, so a
large key spans several ranges.  Totals run within each range, and what the
key's earlier ranges add up to is carried over; that is one row per key and range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.workspace import Workspace


def with_running_totals(rows: DataFrame, keys: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with, per name in ``totals``, the sum of that expression over the key's rows up to and including this one.

    ``order`` must tell the rows of a key apart.  NULLs add nothing; a total is
    NULL until there is a value to add.
    """
    ranged = rows.withColumns(totals).repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    # Ranges are drawn by sampling, so they are written down before they are used twice.
    ranged = Workspace(rows.sparkSession, "running-totals").save(ranged, "ranges")
    sums = ranged.groupBy(*keys, "_range").agg(*[F.sum(t).alias(t) for t in totals])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_from"),
        F.count("*").over(earlier).alias("_ranges"), *[F.sum(t).over(earlier).alias(f"_{t}") for t in totals],
    ).where("_ranges > 0")
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_range") == F.col("_from"))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.withColumns({t: F.sum(t).over(within) for t in totals}).join(carried, same, "left")
    added = {t: F.when(F.col(f"_{t}").isNull(), F.col(t)).otherwise(F.col(f"_{t}") + F.coalesce(t, F.lit(0))) for t in totals}
    kinds = {t: sums.schema[t].dataType for t in totals}
    return running.select(*rows.columns, *[c.cast(kinds[t]).alias(t) for t, c in added.items()])
