"""Keyed merge of changed rows into a stored dataset that holds each key once.

A version column tells which of two rows with one key is newer.  Merging keeps
the newest, so loading an extract again, or an old one late, changes nothing.
The dataset is partitioned by a column that never changes for a key, such as
the day a record was made, and a merge rewrites only the partitions that the
changed rows belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sinks.files import write_dataset
from quayside.workspace import Workspace, path_exists


def read_store(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    """The stored dataset with the columns of ``like``; no rows before the first merge."""
    if not path_exists(spark, store):
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(store).select(like.columns)


def rewrite(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Replace the dataset at ``path``, or only the partitions that ``rows`` has, with rows derived from it.

    The rows are first written to a work folder, so the dataset is never read
    while it is overwritten, and a rewrite that breaks off can be repeated.
    """
    work = Workspace(rows.sparkSession, "rewrite")
    staged = work.save(rows, "rows")
    parts = [partition] if partition else None
    write_dataset(staged, path, "parquet", mode="overwrite", partition_by=parts, dynamic_partitions=bool(parts), balance=bool(parts))
    work.close()


def merge_versions(versions: DataFrame, store: str, keys: list[str], version: str, partition: str) -> None:
    """Merge ``versions`` into ``store``, where each key is held once, in its newest version.

    Of equally new rows the stored one stays; of equally new incoming ones, the
    one that compares greatest.  ``versions`` may hold several rows per key and
    any number of extracts.
    """
    spark = versions.sparkSession
    changed = [r[0] for r in versions.select(partition).distinct().collect()]
    stored = read_store(spark, store, versions).where(F.col(partition).isin(changed))
    rows = stored.withColumn("_stored", F.lit(1)).unionByName(versions.withColumn("_stored", F.lit(0)))
    order = Window.partitionBy(*keys).orderBy(F.desc(version), F.desc("_stored"), F.desc(F.struct(*versions.columns)))
    newest = rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_stored", "_place")
    rewrite(newest, store, partition)


def applied_changes(stored: DataFrame, versions: DataFrame, keys: list[str], version: str, load: str) -> DataFrame:
    """What merging ``versions`` in the order of ``load`` changes in ``stored``.

    One row per key and load that adds or replaces a row: the new row, and the
    one it replaces as ``before``, NULL if the key is new.  A key that comes
    several times in one load counts once, in its newest version.
    """
    columns = versions.columns
    last = Window.partitionBy(*keys, load).orderBy(F.desc(version), F.desc(F.struct(*columns)))
    loaded = versions.withColumn("_place", F.row_number().over(last)).where("_place = 1").drop("_place")
    rows = loaded.unionByName(stored.withColumn(load, F.lit(None).cast(versions.schema[load].dataType)))
    earlier = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(load)).rowsBetween(Window.unboundedPreceding, -1)
    # The newest of the earlier rows is the one held when a load comes.
    before = F.max(F.struct(version, *[c for c in columns if c != version])).over(earlier)
    changes = rows.withColumn("before", before).where(F.col(load).isNotNull())
    return changes.where(F.col("before").isNull() | (F.col(version) > F.col(f"before.{version}")))
