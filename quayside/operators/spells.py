"""Spells: unbroken series of a key's rows with the same value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.workspace import Workspace


def _joined(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Neighbouring rows with the same ``value`` made one: first ``valid_from`` and all ``n``."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    begins = ~F.col(value).eqNullSafe(F.lag(value).over(order)) | (F.row_number().over(order) == 1)
    number = F.sum(F.col("_begins").cast("long")).over(order)
    spell = rows.withColumn("_begins", begins).withColumn("_spell", number).groupBy(*keys, value, "_spell")
    return spell.agg(F.min("valid_from").alias("valid_from"), F.sum("n").alias("n")).drop("_spell")


def spells(rows: DataFrame, keys: list[str], at: str, value: str, count: str) -> DataFrame:
    """Each key's spells of one ``value``: ``valid_from``, ``valid_to`` and the sum of ``count``.

    ``rows`` has a key's value at moments ``at``, each once.  A spell lasts
    until the next begins; the last has no end.  Rows are first joined within
    ranges of keys and moments together, so that a key with very many rows isn't
    left to one task; only what remains of them is joined across ranges.
    """
    moments = rows.select(*keys, value, F.col(at).alias("valid_from"), F.col(count).alias("n"))
    ranged = moments.repartitionByRange(*keys, "valid_from").withColumn("_range", F.spark_partition_id())
    ranged = Workspace(rows.sparkSession, "spells").save(ranged, "ranges")
    found = _joined(_joined(ranged, [*keys, "_range"], value).drop("_range"), keys, value)
    until = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return found.select(*keys, value, "valid_from", until.alias("valid_to"), F.col("n").alias(count))
