"""Jobs that land, type, validate and report on the premium text extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sketches import approx_distinct
from quayside.functions.typing import lenient_decimal, strict_timestamp
from quayside.operators.columns import ColumnSpec, apply_columns
from quayside.operators.datasets import copy_dataset, move_dataset
from quayside.operators.fanout import for_each, read_by_key
from quayside.operators.pipeline import Step, run_chain
from quayside.plans.tables import table
from quayside.sinks.files import write_by_key, write_dataset
from quayside.sinks.tables import publish_external_table
from quayside.sources.delimited import CSV_WITH_HEADER, PIPE, read_delimited
from quayside.sources.landing import (
    EVENT_TIME_PATTERN,
    LANDING_FIELDS,
    landing_rows,
    line_checks,
    read_landing_files,
    read_landing_lines,
    type_landing,
    typed_landing,
    with_biz_date,
)
from quayside.workspace import Workspace, path_exists

# Declared types of a typed landing row.
TYPED_LANDING_SCHEMA = (
    "channel_code STRING, record_no STRING, amount DECIMAL(18,2), event_time TIMESTAMP, "
    "empno STRING, product_code STRING, remark STRING"
)

# Landing fields under the names and types that the ledger import takes.
LEDGER_FEED_COLUMNS = [
    ColumnSpec("channel_code"),
    ColumnSpec("record_no", alias="source_record"),
    ColumnSpec("amount", dtype="decimal(18,2)"),
    ColumnSpec("event_time", alias="booked_at", dtype="timestamp", fmt=EVENT_TIME_PATTERN),
    ColumnSpec("empno"),
    ColumnSpec("product_code"),
    ColumnSpec("remark", alias="note"),
]


def typed_rows(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed landing rows of every non-blank landed line, repeats kept."""
    return typed_landing(read_landing_lines(spark, data_dir), keep)


def typed_rows_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing rows with the business date of their file."""
    rows = typed_rows(spark, data_dir, keep=("file_path",))
    return with_biz_date(rows, read_landing_files(spark, data_dir))


def landing_text_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines split into the seven declared string fields, quotes resolved."""
    return landing_rows(read_landing_lines(spark, data_dir))


def landing_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract job: list channel keys, count each key's rows, write a folder per key.

    Steps: parse the text into a named view; post-load SQL lists distinct
    keys; a child count bound to each key runs as one lateral join; each
    count is written as pipe text under ``channel_code=<escaped key>/`` and
    the folders are read back.  A NULL key counts 0 rows under SQL equality
    and lands in the default-partition folder.
    """
    ws = Workspace(spark, "key-fanout")
    landing_view = ws.view("landing")
    keys_view = ws.view("landing_keys")
    # Land the parsed text once; the view, key listing and child counts then
    # read only the key column of the landed Parquet instead of re-parsing text.
    landed = write_dataset(landing_rows(read_landing_lines(spark, data_dir)), ws.path("landed"), "parquet")
    steps = [
        Step(
            "land",
            source=lambda s: s.read.parquet(landed),
            view=landing_view,
            process=f"SELECT DISTINCT channel_code FROM {landing_view}",
            result_view=keys_view,
        )
    ]
    keys = run_chain(spark, steps)["land"]
    child = f"SELECT count(1) AS n FROM {landing_view} WHERE channel_code = {{channel_code}}"
    counts = for_each(spark, keys, child, parent_view=ws.view("parent_keys"))
    out = ws.path("counts")
    write_by_key(counts.select("n", "channel_code"), out, ["channel_code"], fmt="csv", dialect=PIPE, unique_keys=True)
    back = read_by_key(spark, out, "n BIGINT, channel_code STRING", fmt="csv", options=PIPE.read_options())
    return back.select("channel_code", "n")


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the values of each landed field look like, to declare its type, length and whether it is required.

    All seven fields are counted from one scan: rows become one cell per field,
    and equal cells are counted together before they are shuffled and looked at.
    """
    rows = landing_rows(read_landing_lines(spark, data_dir))
    cells = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in LANDING_FIELDS])).alias("cell"))
    values = cells.groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")

    def lines(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    profile = values.groupBy("column_name").agg(
        lines(value.isNull()).alias("nulls"), F.count("value").alias("distinct_values"), F.max(F.char_length("value")).alias("max_chars"),
        lines(lenient_decimal(value).isNotNull()).alias("as_amount"), lines(strict_timestamp(value, EVENT_TIME_PATTERN).isNotNull()).alias("as_time"),
    )
    declared = spark.createDataFrame([(c,) for c in LANDING_FIELDS], "column_name STRING")
    return declared.join(profile, "column_name", "left").fillna(0, ["nulls", "distinct_values", "as_amount", "as_time"])


def landing_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing rows written as Parquet and read back."""
    ws = Workspace(spark, "typed-load")
    out = write_dataset(typed_rows(spark, data_dir), ws.path("typed"), "parquet")
    return spark.read.parquet(out)


def landing_ledger_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows as Parquet under the column names of the ledger import."""
    rows = apply_columns(landing_rows(read_landing_lines(spark, data_dir)), LEDGER_FEED_COLUMNS)
    return spark.read.parquet(write_dataset(rows, Workspace(spark, "ledger-feed").path("feed"), "parquet"))


def split_outcomes(checked: DataFrame) -> DataFrame:
    """Checked lines with an ``outcome``: typed fields if valid, else file, raw line and ``reason`` if rejected."""
    ok = F.col("reason").isNull()
    return checked.select(
        *[F.when(ok, F.col(c)).alias(c) for c in LANDING_FIELDS],
        *[F.when(~ok, F.col(c)).alias(c) for c in ("file_path", "line", "reason")],
        F.when(ok, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def validate_landing(spark: SparkSession, data_dir: str, out: str) -> tuple[str, str]:
    """Check every line once and write valid and rejected lines side by side.

    One scan and one write: rows go to ``out/outcome=valid/`` (typed fields)
    or ``out/outcome=rejected/`` (file, raw line and the first broken rule),
    so the quarantine folder sits beside the typed output.  Bad lines never
    fail the job.  Returns the valid and quarantine folder paths.
    """
    write_dataset(split_outcomes(line_checks(read_landing_lines(spark, data_dir))), out, "parquet", partition_by=["outcome"])
    return f"{out}/outcome=valid", f"{out}/outcome=rejected"


def _read_outcome(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*columns)


def landing_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only valid records, typed, as Parquet; invalid lines go to quarantine."""
    ws = Workspace(spark, "validated-load")
    valid, _ = validate_landing(spark, data_dir, ws.path("checked"))
    return _read_outcome(spark, valid, TYPED_LANDING_SCHEMA, LANDING_FIELDS)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line with its file and the first rule it breaks."""
    ws = Workspace(spark, "validated-load")
    _, rejected = validate_landing(spark, data_dir, ws.path("checked"))
    return _read_outcome(spark, rejected, "file_path STRING, line STRING, reason STRING", ["file_path", "line", "reason"])


def daily_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, amount total and last event per business day and channel."""
    return typed_rows_with_date(spark, data_dir).groupBy("biz_date", "channel_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("amount_sum"),
        F.max("event_time").alias("last_event"),
    )


def landing_dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (biz_date, typed row) once, written partitioned by biz_date."""
    ws = Workspace(spark, "dedup-load")
    rows = typed_rows_with_date(spark, data_dir).select("biz_date", *LANDING_FIELDS).dropDuplicates()
    out = ws.path("dedup")
    write_dataset(rows, out, "parquet", partition_by=["biz_date"], balance=True)
    back = spark.read.schema(f"{TYPED_LANDING_SCHEMA}, biz_date STRING").parquet(out)
    return back.select("biz_date", *LANDING_FIELDS)


def late_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose event date is two or more days before their file's business date."""
    days = F.datediff(F.try_to_date(F.col("biz_date"), "yyyyMMdd"), F.to_date("event_time"))
    rows = typed_rows_with_date(spark, data_dir).withColumn("days_late", days)
    # Late rows are counted rather than filtered, as a filter on a parsed field parses each line again.
    totals = rows.groupBy("biz_date", "channel_code").agg(
        F.count_if(F.col("days_late") >= 2).alias("late_lines"), F.max("days_late").cast("int").alias("max_days_late")
    )
    return totals.filter("late_lines > 0")


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every listed or landed file: ok, empty, redelivered or unlisted."""
    per_file = read_landing_lines(spark, data_dir).groupBy("file_path").agg(
        F.sum((F.col("line") != "").cast("long")).alias("lines")
    )
    listing = read_landing_files(spark, data_dir).select("file_path", "biz_date", "delivery", F.lit(True).alias("listed"))
    joined = listing.join(per_file, "file_path", "full_outer")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("listed").isNull(), F.lit("unlisted"))
        .when(lines == 0, F.lit("empty"))
        .when(F.col("delivery") == 1, F.lit("redelivered"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("file_path", "biz_date", lines.alias("lines"), status.alias("status"))


def duplicate_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose content repeats an earlier file, with the earliest such file.

    Each file is fingerprinted by its line count and two independent sums of
    per-line hashes of (line_no, line); files sharing a fingerprint are
    candidates, and each candidate is then compared line by line with the
    group's earliest file, so a reported duplicate is exact.
    """
    lines = read_landing_lines(spark, data_dir)
    listing = read_landing_files(spark, data_dir).select("file_path", "landed_at")
    prints = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("h2"),
    )
    files = prints.join(listing, "file_path", "left")
    # Earliest file per fingerprint; groups hold a handful of files each.
    first = (
        files.groupBy("n", "h1", "h2")
        .agg(F.min(F.struct(F.col("landed_at").isNull().alias("unlisted"), "landed_at", "file_path")).alias("first"))
        .select("n", "h1", "h2", F.col("first.file_path").alias("duplicate_of"))
    )
    candidates = files.join(first, ["n", "h1", "h2"]).filter(F.col("file_path") != F.col("duplicate_of"))
    pairs = candidates.select("file_path", "duplicate_of", "n")
    a = lines.alias("a").join(pairs.alias("p"), F.col("a.file_path") == F.col("p.file_path"))
    # Only the representatives' lines can match: cut the other side down to
    # them (a semi join with the small set of representative files) before
    # the line-by-line join shuffles it.
    reps = pairs.select(F.col("duplicate_of").alias("file_path")).distinct()
    b = lines.join(reps, "file_path", "left_semi").select(
        F.col("file_path").alias("b_path"), F.col("line_no").alias("b_no"), F.col("line").alias("b_line")
    )
    matched = a.join(
        b,
        (F.col("p.duplicate_of") == F.col("b_path")) & (F.col("a.line_no") == F.col("b_no")) & (F.col("a.line") == F.col("b_line")),
    )
    confirmed = matched.groupBy(F.col("p.file_path").alias("file_path"), F.col("p.duplicate_of").alias("duplicate_of")).agg(
        F.count(F.lit(1)).alias("same"), F.first("p.n").alias("n")
    )
    return confirmed.filter(F.col("same") == F.col("n")).select("file_path", "duplicate_of")


def approx_staff_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct staff numbers per business day, from HLL sketches.

    NULL staff numbers are not counted; a day whose rows all lack one gives 0.
    """
    return typed_rows_with_date(spark, data_dir).groupBy("biz_date").agg(
        approx_distinct("empno").cast("long").alias("staff_approx")
    )


def _landed_codes(spark: SparkSession, data_dir: str, *totals: Column) -> DataFrame:
    """``totals`` per channel code of the extract, without the rows that have none.

    Rows without a code are dropped as a group, after the aggregation: a filter
    on a parsed field would move to the scan and parse each line again.
    """
    codes = typed_rows(spark, data_dir).groupBy("channel_code").agg(*totals, F.count("channel_code").alias("known"))
    return codes.filter("known > 0").drop("known")


def orphan_landing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing channel codes the channel master does not know, with their line counts."""
    codes = _landed_codes(spark, data_dir, F.count(F.lit(1)).alias("lines"))
    return codes.join(table(spark, data_dir, "channels").select("channel_code"), "channel_code", "left_anti")


def channel_codes_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel codes of the extract and the ledger, all rows of both, counted per code."""
    landing = typed_rows(spark, data_dir).select("channel_code")
    ledger = table(spark, data_dir, "premium_entries").select("channel_code")
    # Counting the codes themselves gives rows without one a total of zero.
    return landing.unionAll(ledger).groupBy("channel_code").agg(F.count("channel_code").alias("rows")).filter("rows > 0")


def channel_codes_except_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing codes classified as also in the ledger ('both') or 'landing_only'.

    Both sides are reduced to distinct codes first (map-side partial
    aggregation, so a hot channel never reaches the join as many rows); one
    join then gives the intersection and the difference together.
    """
    ledger = table(spark, data_dir, "premium_entries").select("channel_code").distinct().withColumn("booked", F.lit(True))
    relation = F.when(F.col("booked"), F.lit("both")).otherwise(F.lit("landing_only"))
    return _landed_codes(spark, data_dir).join(ledger, "channel_code", "left").select("channel_code", relation.alias("relation"))


def landing_vs_ledger_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: landing amount total, posted ledger total and their difference.

    Each side is aggregated per channel before the join, so only one row per
    channel and side is shuffled into the join.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    landing = _landed_codes(spark, data_dir, F.coalesce(F.sum("amount"), zero).alias("landing_sum"))
    # Every ledger code is present; only posted rows count towards its total.
    ledger = (
        table(spark, data_dir, "premium_entries")
        .filter(F.col("channel_code").isNotNull())
        .groupBy("channel_code")
        .agg(F.coalesce(F.sum(F.when(F.col("status") == "posted", F.col("amount"))), zero).alias("ledger_sum"))
    )
    j = landing.join(ledger, "channel_code", "full_outer")
    ls = F.coalesce(F.col("landing_sum"), zero).cast("decimal(28,2)")
    gs = F.coalesce(F.col("ledger_sum"), zero).cast("decimal(28,2)")
    return j.select("channel_code", ls.alias("landing_sum"), gs.alias("ledger_sum"), (ls - gs).alias("diff"))


def _typed_dataset(spark: SparkSession, data_dir: str, ws: Workspace, name: str = "typed") -> str:
    return write_dataset(typed_rows(spark, data_dir), ws.path(name), "parquet")


def landing_dataset_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the typed landing Parquet dataset to a new folder as a distributed job."""
    ws = Workspace(spark, "dataset-copy")
    src = _typed_dataset(spark, data_dir, ws)
    return copy_dataset(spark, src, ws.path("copy"), "parquet")


def landing_dataset_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the typed landing dataset: copy, reconcile count and checksum, drop source."""
    ws = Workspace(spark, "dataset-move")
    src = _typed_dataset(spark, data_dir, ws)
    return move_dataset(spark, ws, src, ws.path("moved"), "parquet")


def landing_dialect_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows written as comma text with a header, read back with declared types."""
    ws = Workspace(spark, "dialect-roundtrip")
    out = write_dataset(typed_rows(spark, data_dir), ws.path("csv"), "csv", dialect=CSV_WITH_HEADER)
    return read_delimited(spark, out, TYPED_LANDING_SCHEMA, CSV_WITH_HEADER)


def publish_landing_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows written as pipe text and published as an external text table."""
    ws = Workspace(spark, "landing-text-table")
    rows = typed_rows(spark, data_dir)
    out = write_dataset(rows, ws.path("text"), "csv", dialect=PIPE)
    name = publish_external_table(spark, f"landing_typed_{ws.tag}", out, "csv", rows.schema, dialect=PIPE)
    return spark.table(name)


def premium_daily_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land text, type it, join channel master data, and write daily totals per region.

    Each step's result is a named view the next step's SQL reads; the final
    totals are written as Parquet and read back.  A failing step stops the
    chain with an error naming it.
    """
    ws = Workspace(spark, "daily-chain")
    raw, typed, joined, channels = ws.view("raw"), ws.view("typed"), ws.view("joined"), ws.view("channels")
    out = ws.path("daily_region_totals")
    steps = [
        Step("channels", source=lambda s: table(s, data_dir, "channels"), view=channels),
        Step("raw", source=lambda s: landing_rows(read_landing_lines(s, data_dir), keep=("file_path",)), view=raw),
        Step(
            "typed",
            source=lambda s: with_biz_date(type_landing(s.table(raw)), read_landing_files(s, data_dir)),
            view=typed,
        ),
        Step(
            "joined",
            source=f"SELECT t.*, c.region FROM {typed} t JOIN {channels} c ON t.channel_code = c.channel_code",
            view=joined,
        ),
        Step(
            "daily_totals",
            source=f"SELECT biz_date, region, count(1) AS lines, sum(amount) AS amount_sum FROM {joined} GROUP BY biz_date, region",
            sink=lambda df: write_dataset(df, out, "parquet"),
        ),
    ]
    run_chain(spark, steps)
    return spark.read.parquet(out)
