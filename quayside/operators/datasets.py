"""Dataset copy, move, compaction and single-file export, as Spark jobs.

These preserve rows, not bytes: a dataset is read and written by executors,
in parallel, in any format Spark reads.  Destinations that already exist are
refused.  A source is deleted only after the output has been reconciled, and
only when the source was created by the same run's :class:`Workspace`.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.checksums import fingerprint
from quayside.operators.running import with_running_totals
from quayside.workspace import Workspace, list_data_files, path_exists


class DatasetError(RuntimeError):
    """Existing destination, failed reconciliation or wrong output layout."""


def _read(spark: SparkSession, path: str, fmt: str, schema=None, options=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def copy_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    schema=None,
    read_options: dict | None = None,
    write_options: dict | None = None,
) -> DataFrame:
    """Copy the rows of ``src`` to a new folder ``dst``; return ``dst`` read back."""
    if path_exists(spark, dst):
        raise DatasetError(f"destination already exists: {dst}")
    df = _read(spark, src, fmt, schema, read_options)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if write_options:
        writer = writer.options(**write_options)
    writer.save(dst)
    return _read(spark, dst, fmt, schema, read_options)


def reconcile(a: DataFrame, b: DataFrame) -> tuple[int, int]:
    """Fail unless ``a`` and ``b`` hold the same rows (count and checksum)."""
    if a.columns != b.columns:
        b = b.select(*a.columns)
    fa, fb = fingerprint(a), fingerprint(b)
    if fa != fb:
        raise DatasetError(f"reconciliation failed: source {fa} != destination {fb}")
    return fa


def move_dataset(
    spark: SparkSession, ws: Workspace, src: str, dst: str, fmt: str = "parquet", schema=None
) -> DataFrame:
    """Copy, reconcile count and checksum, then delete the source.

    On any failure the source is left in place and the error propagates.
    DataFrames and views are lazy: any defined over the source stop working
    once it is deleted, so re-point them at the returned destination.
    """
    out = copy_dataset(spark, src, dst, fmt, schema=schema)
    reconcile(_read(spark, src, fmt, schema), out)
    ws.remove(src)
    return out


def merge_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    files: int = 1,
    fmt: str = "parquet",
    ws: Workspace | None = None,
    delete_source: bool = False,
) -> DataFrame:
    """Consolidate many small part files of ``src`` into ``files`` files at ``dst``.

    The source is read by all executors and shuffled to one task per output
    file.  It is deleted only when asked, only after the output is reconciled,
    and only if this run created it.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    if path_exists(spark, dst):
        raise DatasetError(f"destination already exists: {dst}")
    df = _read(spark, src, fmt)
    df.repartition(files).write.format(fmt).mode("errorifexists").save(dst)
    out = _read(spark, dst, fmt)
    written = list_data_files(spark, dst)
    if len(written) > files:
        raise DatasetError(f"expected at most {files} files, found {len(written)}")
    if delete_source:
        if ws is None:
            raise DatasetError("delete_source needs the workspace that created the source")
        reconcile(_read(spark, src, fmt), out)
        ws.remove(src)
    return out


def read_text_folders(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Lines of the text files under each ``<folder>=<value>``: ``value``, the folder's value as text, and ``_file``."""
    reader = spark.read.schema(f"value STRING, {folder} STRING").option("lineSep", "\n")
    return reader.text(path).select("value", folder, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))


def merge_text_to_size(
    spark: SparkSession, src: str, dst: str, folder: str, target_bytes: int = 128 << 20, ws: Workspace | None = None, delete_source: bool = False
) -> DataFrame:
    """Merge the text files under each ``<folder>=<value>`` of ``src`` into few files of at most ``target_bytes`` at ``dst``.

    A folder's lines are laid end to end and cut so that each piece fits one
    file; a line over half the target gets its own.  A folder that fits one
    file becomes one, and any other takes at most twice as many files as its
    bytes need.  Source files may be split, and lines stay whole.

    Line count and checksum of both sides are compared.  The source is deleted
    only when asked, only after they match, and only if this run created it.
    Per folder: ``lines, bytes, files_before, files_after``.
    """
    if path_exists(spark, dst):
        raise DatasetError(f"destination already exists: {dst}")
    if delete_source and ws is None:
        raise DatasetError("delete_source needs the workspace that created the source")
    source = read_text_folders(spark, src, folder)
    lines = source.select("value", folder, (F.octet_length("value") + 1).cast("long").alias("size"), F.monotonically_increasing_id().alias("row"))
    small = F.col("size") * 2 <= target_bytes
    placed = with_running_totals(lines, [folder], ["row"], {"end": F.when(small, F.col("size")), "large": F.when(~small, F.lit(1))})
    sizes = lines.groupBy(F.col(folder).alias("_folder")).agg(
        F.sum("size").alias("total"), F.coalesce(F.max(F.when(small, F.col("size"))), F.lit(0)).alias("longest")
    )
    piece = F.when(F.col("total") <= target_bytes, F.lit(0)).when(~small, -F.col("large")).otherwise(
        F.floor((F.col("end") - F.col("size")) / (F.lit(target_bytes) - F.col("longest")))
    )
    pieces = placed.join(sizes, F.col(folder).eqNullSafe(F.col("_folder"))).select("value", folder, piece.alias("piece"))
    pieces.repartition(folder, "piece").write.partitionBy(folder, "piece").option("lineSep", "\n").text(dst)

    merged = read_text_folders(spark, dst, folder)
    reconcile(source.select("value", folder), merged.select("value", folder))

    def files(rows: DataFrame) -> DataFrame:
        each = rows.groupBy(folder, "_file").agg(F.count("*").alias("lines"), F.first("_size").alias("bytes"))
        return each.groupBy(folder).agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.count("*").alias("files"))

    before = files(source).select(F.col(folder).alias("_folder"), F.col("files").alias("files_before"))
    report = files(merged).join(before, F.col(folder).eqNullSafe(F.col("_folder")))
    report = report.select(folder, "lines", "bytes", "files_before", F.col("files").alias("files_after"))
    if delete_source:
        report = spark.createDataFrame(report.collect(), report.schema)
        ws.remove(src)
    return report


def export_single_file(
    spark: SparkSession,
    src: str,
    dst: str,
    ws: Workspace | None = None,
    delete_source: bool = False,
) -> str:
    """Concatenate a text dataset's part files into one file under ``dst``.

    Lines keep part-name order, then their order within each part.  The one
    task that writes the file reads the parts one after another, so it neither
    sorts nor holds lines.  Returns the path of the single file.
    """
    if path_exists(spark, dst):
        raise DatasetError(f"destination already exists: {dst}")
    names = [re.sub(r"([\\{}\[\]*?])", r"\\\1", f) for f in list_data_files(spark, src)]
    parts = [spark.read.text(name).select("value") for name in names or [src]]
    reduce(DataFrame.union, parts).coalesce(1).write.mode("errorifexists").text(dst)
    files = list_data_files(spark, dst)
    if len(files) != 1:
        raise DatasetError(f"expected exactly one output file, found {len(files)}")
    if delete_source:
        if ws is None:
            raise DatasetError("delete_source needs the workspace that created the source")
        reconcile(spark.read.text(src), spark.read.text(files[0]))
        ws.remove(src)
    return files[0]


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text file(s) with 1-based ``line_no`` in file order.

    Numbering is distributed: each split is counted, a small per-split table
    (one row per split) turns counts into offsets, and every line adds its
    position inside its split.  No task ever holds more than one split.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("fp"),
        F.col("_metadata.file_block_start").alias("bs"),
        F.monotonically_increasing_id().alias("rid"),
    )
    splits = lines.groupBy("fp", "bs").agg(F.count(F.lit(1)).alias("cnt"), F.min("rid").alias("rid0"))
    w = Window.partitionBy("fp").orderBy("bs").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
    return lines.join(offsets.select("fp", "bs", "rid0", "offset"), ["fp", "bs"]).select(
        (F.col("offset") + F.col("rid") - F.col("rid0") + 1).alias("line_no"), "line"
    )
