"""Dated and parameterised loads of the landing zone, and run-parameter resolution.

A daily load reads the landing files of one business date, named by a run
parameter, and replaces only that date's partition of the typed
dataset, so re-running a date never duplicates it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.typing import is_real_yyyymmdd
from quayside.operators.params import check_yyyymmdd, require, resolve_params
from quayside.plans.tables import table
from quayside.sinks.files import write_dataset
from quayside.sources.landing import (
    LANDING_FIELDS,
    LANDING_SCHEMA,
    landing_rows,
    non_blank,
    read_landing_files,
    read_landing_lines,
    typed_landing,
)
from quayside.workspace import Workspace, list_data_files, path_exists, write_small_text

# Partition of the typed dataset that a date's load replaces; ${date} is substituted from the run parameters.
PARTITION_TEMPLATE = "biz_date=${date}"
TYPED_WITH_DATE_SCHEMA = (
    "channel_code STRING, record_no STRING, amount DECIMAL(18,2), event_time TIMESTAMP, "
    "empno STRING, product_code STRING, remark STRING, biz_date STRING"
)


def substitute(template: str, params: Mapping[str, Any]) -> str:
    """Replace ``${key}`` markers; a marker without a value is an error."""
    def sub(m):
        key = m.group(1)
        require(params, key)
        return str(params[key])

    return re.sub(r"\$\{([A-Za-z_][A-Za-z0-9_]*)\}", sub, template)


def _lines_of_dates(spark: SparkSession, data_dir: str, dates: list[str]) -> DataFrame:
    """Lines of the files that the listing dates to ``dates``, wherever the files lie."""
    files = read_landing_files(spark, data_dir).filter(F.col("biz_date").isin(dates)).select("file_path", "biz_date")
    return read_landing_lines(spark, data_dir).join(files, "file_path")


def _partition_files(spark: SparkSession, out: str, dates: list[str]) -> dict[str, set[str]]:
    """Data files in the ``biz_date`` partition of each of the ``dates`` that has one, from one listing of ``out``."""
    if not path_exists(spark, out):
        return {}
    folders = {substitute(PARTITION_TEMPLATE, {"date": d}): d for d in dates}
    found: dict[str, set[str]] = {}
    for file in list_data_files(spark, out):
        date = folders.get(file.rsplit("/", 2)[-2])
        if date is not None:
            found.setdefault(date, set()).add(file)
    return found


def load_landing_dates(spark: SparkSession, data_dir: str, out: str, dates: list[str]) -> None:
    """Load the dates' landing files into their ``biz_date`` partitions of ``out``.

    Each date's partition is replaced as a whole, so loading a date again
    never duplicates it, and a date that has no line any more keeps no row.
    Every date is checked before anything is read or written.
    """
    checked = [check_yyyymmdd(d) for d in dates]
    if not checked:
        return
    before = _partition_files(spark, out, checked)
    rows = typed_landing(_lines_of_dates(spark, data_dir, checked), keep=("biz_date",)).select(*LANDING_FIELDS, "biz_date")
    write_dataset(rows, out, "parquet", mode="overwrite", partition_by=["biz_date"], dynamic_partitions=True, balance=True)
    # Dynamic overwrite leaves the partitions of dates without a line as they were.
    after = _partition_files(spark, out, list(before))
    for date in (d for d, files in before.items() if files & after.get(d, set())):
        none = spark.createDataFrame([], TYPED_WITH_DATE_SCHEMA).drop("biz_date")
        write_dataset(none, f"{out}/{substitute(PARTITION_TEMPLATE, {'date': date})}", "parquet", mode="overwrite")


def load_landing_date(spark: SparkSession, data_dir: str, out: str, params: Mapping[str, Any]) -> DataFrame:
    """Load the date named by the ``date`` parameter into partition ``biz_date=<date>`` of ``out``.

    A missing, empty or impossible date is an error raised before anything
    is read or written.
    """
    require(params, "date")
    date = check_yyyymmdd(params["date"])
    load_landing_dates(spark, data_dir, out, [date])
    partition = substitute(PARTITION_TEMPLATE, {"date": date})
    if not path_exists(spark, f"{out}/{partition}"):
        return spark.createDataFrame([], TYPED_WITH_DATE_SCHEMA)
    return spark.read.schema(TYPED_WITH_DATE_SCHEMA).parquet(out).filter(F.col("biz_date") == F.lit(date))


def dated_landing_load(spark: SparkSession, data_dir: str, params: Mapping[str, Any]) -> DataFrame:
    """The landing files of the business date that ``params`` names, loaded into that date's partition."""
    return load_landing_date(spark, data_dir, Workspace(spark, "dated-load").path("typed_by_date"), params)


def listed_dates(spark: SparkSession, data_dir: str) -> list[str]:
    """Business dates named by the landing listing, ascending.

    Read from the small listing, never from the lines: a listed date whose
    files hold no record simply loads no rows.  The list is bounded by the
    calendar, not by the data volume.
    """
    rows = read_landing_files(spark, data_dir).select("biz_date").distinct().orderBy("biz_date").collect()
    return [r[0] for r in rows if r[0] is not None]


def backfill(
    spark: SparkSession, data_dir: str, out: str, dates: list[str], stop_after: int | None = None, batch: int | None = None
) -> list[str]:
    """Load ``dates`` in ascending order into ``out``, ``batch`` dates per Spark job.

    By default all dates go in one job: every date's partition is replaced
    by dynamic overwrite, so the outcome equals loading them one by one.
    ``stop_after`` stops after that many dates, as an interrupted run would.
    Returns the dates loaded.
    """
    todo = sorted(dates)[: stop_after if stop_after is not None else len(dates)]
    step = batch or max(len(todo), 1)
    for i in range(0, len(todo), step):
        load_landing_dates(spark, data_dir, out, todo[i : i + step])
    return todo


def dated_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """A backfill stopped halfway and restarted from the first date; rows per date after."""
    ws = Workspace(spark, "dated-rerun")
    out = ws.path("typed_by_date")
    dates = listed_dates(spark, data_dir)
    backfill(spark, data_dir, out, dates, stop_after=len(dates) // 2)
    backfill(spark, data_dir, out, dates)
    return spark.read.schema(TYPED_WITH_DATE_SCHEMA).parquet(out).groupBy("biz_date").agg(F.count(F.lit(1)).alias("lines"))


def landing_append_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each business date's text rows in date order; dataset rows after each append.

    The extract is parsed once into a staging folder partitioned by business
    date, so the loop over dates never scans the whole landing zone again; the
    staged copy is removed at the end.  A batch keeps its seven fields as they
    are written.  After every append the dataset is counted, which reads file
    footers only, and the count is written as a one-line text file.
    """
    ws = Workspace(spark, "append")
    out, staged = ws.path("appended"), ws.path("batches")
    files = read_landing_files(spark, data_dir).filter("biz_date IS NOT NULL").select("file_path", "biz_date")
    lines = read_landing_lines(spark, data_dir).join(files, "file_path")
    write_dataset(landing_rows(lines, keep=("biz_date",)), staged, "parquet", partition_by=["biz_date"], balance=True)
    batches = spark.read.schema(f"{LANDING_SCHEMA}, biz_date STRING").parquet(staged)
    report = []
    for (date,) in batches.select("biz_date").distinct().orderBy("biz_date").collect():
        write_dataset(batches.filter(F.col("biz_date") == date).drop("biz_date"), out, "parquet", mode="append")
        report.append((date, spark.read.schema(LANDING_SCHEMA).parquet(out).count()))
        write_small_text(spark, ws.path(f"counts/{len(report)}.txt"), f"{report[-1][1]}\n")
    ws.remove(staged)
    return spark.createDataFrame(report, "biz_date STRING, rows_after BIGINT")


def run_param_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's effective parameters: command line over configuration, latest first."""
    return resolve_params(table(spark, data_dir, "run_params"))


def run_dates(params: DataFrame, job_name: str) -> DataFrame:
    """Every run of a job with the date that it was given, as ``run_id, biz_date``; NULL if none."""
    runs = params.filter(F.col("job_name") == job_name).select("run_id").distinct()
    dates = resolve_params(params.join(runs, "run_id", "left_semi")).filter(F.col("param_key") == "date")
    return runs.join(dates.select("run_id", F.col("param_value").alias("biz_date")), "run_id", "left")


def run_date_loads(spark: SparkSession, data_dir: str, job_name: str = "premium_daily") -> DataFrame:
    """What every daily-load run loads from the folder its effective date names.

    The files of all dates that runs name are read together as one source and
    counted per date, so the work is one pass over those lines however many
    runs there are.
    """
    per_run = run_dates(table(spark, data_dir, "run_params"), job_name)
    files = read_landing_files(spark, data_dir).select("file_path", "biz_date")
    named = files.join(per_run.select("biz_date").distinct(), "biz_date", "left_semi")
    lines_per_date = (
        non_blank(read_landing_lines(spark, data_dir))
        .join(named, "file_path")
        .groupBy("biz_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    valid = is_real_yyyymmdd(F.col("biz_date"))
    joined = per_run.join(lines_per_date, "biz_date", "left")
    return joined.select(
        "run_id",
        "biz_date",
        F.when(valid, F.lit("loaded")).otherwise(F.lit("invalid_date")).alias("status"),
        F.when(valid, F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("lines"),
    )


def due_dates(spark: SparkSession, data_dir: str, job_name: str = "premium_daily") -> DataFrame:
    """Business dates with files that landed after the last run for them, or that no run has loaded.

    A run took place when its last parameter was given.  ``files`` counts the
    date's files that no run can have seen.  Listed dates that are no real
    dates are left out.
    """
    params = table(spark, data_dir, "run_params")
    taken = params.groupBy("run_id").agg(F.max("given_at").alias("taken_at"))
    last = run_dates(params, job_name).join(taken, "run_id").groupBy("biz_date").agg(F.max("taken_at").alias("last_run_at"))
    files = read_landing_files(spark, data_dir).filter(is_real_yyyymmdd(F.col("biz_date"))).join(last, "biz_date", "left")
    unseen = F.col("last_run_at").isNull() | (F.col("landed_at") > F.col("last_run_at"))
    return files.filter(unseen).groupBy("biz_date", "last_run_at").agg(F.count(F.lit(1)).alias("files"))


def landing_catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the business dates that are due, and no other; what made them due and the lines loaded."""
    out = Workspace(spark, "catch-up").path("typed_by_date")
    due = due_dates(spark, data_dir)
    # The calendar bounds the number of dates.
    found = due.collect()
    load_landing_dates(spark, data_dir, out, [r["biz_date"] for r in found])
    due = spark.createDataFrame(found, due.schema)
    if not path_exists(spark, out):
        return due.withColumn("lines", F.lit(0).cast("long"))
    lines = spark.read.schema(TYPED_WITH_DATE_SCHEMA).parquet(out).groupBy("biz_date").agg(F.count(F.lit(1)).alias("n"))
    return due.join(lines, "biz_date", "left").select(*due.columns, F.coalesce("n", F.lit(0)).alias("lines"))
