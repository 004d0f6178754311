"""Ingest landing files as they arrive, with exactly-once progress across restarts.

The landing zone is watched as a file stream: files arrive whole (moved in
by rename) under ``<root>/<yyyyMMdd>/<file>`` and each new file is read
once.  Every file's business date comes from the landing listing through a
stream-static join on its landing path.  Progress (which files were read)
and the Parquet sink's commit log live in the checkpoint folder, so a
stopped job restarted on the same checkpoint resumes where it stopped,
without losing or repeating a file.  Running channel totals keep their
aggregation state in the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.landing import LANDING_FIELDS, typed_landing

# Landing path of the watched root, as the listing names files under it.
LANDING_ROOT = "/landing/premium"
# Arrived bytes that one micro-batch takes.  Every batch starts all state tasks
# and reports them to the driver, so it must carry enough data to be worth that.
BATCH_BYTES = 1 << 30


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def landing_file_stream(
    spark: SparkSession,
    watched_root: str,
    listing: DataFrame,
    landing_root: str = LANDING_ROOT,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed rows of newly arrived landing files, with each file's business date.

    ``watched_root`` is where files physically arrive; a file at
    ``<watched_root>/<rest>`` is the listing's ``<landing_root>/<rest>``.
    Rows of a file missing from the listing are kept with a NULL date.
    A micro-batch takes files of about :data:`BATCH_BYTES` in all, or
    ``max_files_per_trigger`` files if given.
    """
    root = _qualified(spark, watched_root)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    raw = spark.readStream.format("text").option("recursiveFileLookup", "true").option(*limit).load(watched_root)
    physical = F.col("_metadata.file_path")
    logical = F.concat(F.lit(landing_root.rstrip("/") + "/"), F.expr(f"substring(_metadata.file_path, {len(root) + 2})"))
    lines = raw.select(
        F.when(physical.startswith(root + "/"), logical).otherwise(physical).alias("file_path"),
        F.col("value").alias("line"),
    )
    typed = typed_landing(lines, keep=("file_path",))
    dates = listing.select("file_path", "biz_date")
    return typed.join(dates, "file_path", "left").select(*LANDING_FIELDS, "biz_date")


def ingest_available(
    spark: SparkSession,
    watched_root: str,
    listing: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every file not yet ingested to the Parquet dataset at ``out_path``, then stop."""
    q = (
        landing_file_stream(spark, watched_root, listing, max_files_per_trigger=max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_path)
    )
    q.awaitTermination()


def channel_totals_available(
    spark: SparkSession,
    watched_root: str,
    listing: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Update running per-channel line counts and amount totals with every new file.

    The aggregation state is kept in the checkpoint; after each micro-batch
    the complete current totals replace the Parquet snapshot at ``out_path``
    (an idempotent write, so a re-run batch leaves the same snapshot).
    """
    totals = (
        landing_file_stream(spark, watched_root, listing, max_files_per_trigger=max_files_per_trigger)
        .groupBy("channel_code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount_sum"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    q = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
