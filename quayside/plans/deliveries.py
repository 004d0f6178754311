"""Jobs over the current deliveries: a re-delivered landing file replaces its original."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.typing import is_real_yyyymmdd
from quayside.operators.columns import ColumnSpec, apply_columns
from quayside.operators.spells import spells
from quayside.plans.landing_duckdb_sql import TYPED_COLUMNS, TYPED_LANDING_CTE
from quayside.plans.tables import table
from quayside.sinks.files import write_dataset
from quayside.sinks.tables import publish_external_table, recover_partitions
from quayside.sources.landing import LANDING_FIELDS, line_checks, read_landing_files, read_landing_lines, typed_landing
from quayside.workspace import Workspace

# A re-delivery's file name has .r1.txt, .r2.txt, ... where the original has .txt.
REDELIVERY_SUFFIX = r"\.r[0-9]+\.txt\z"


def current_versions(files: DataFrame) -> DataFrame:
    """The listing's rows of current files: of all versions of a file, the last delivery.

    Versions have the same business date and the same path but for the
    re-delivery suffix.  Ties go to the latest arrival, then the greatest path.
    """
    versions = files.groupBy("biz_date", F.regexp_replace("file_path", REDELIVERY_SUFFIX, ".txt").alias("original"))
    return versions.agg(F.max(F.struct("delivery", "landed_at", "file_path")).alias("file")).select("biz_date", "file.*")


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines of the current files with their business date.

    The files are chosen from the listing alone, so lines of replaced and
    unlisted files are dropped at the join, before they are parsed.
    """
    chosen = current_versions(read_landing_files(spark, data_dir)).select("file_path", "biz_date")
    return read_landing_lines(spark, data_dir).join(chosen, "file_path")


def latest_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the current landing files, with business date and file."""
    return typed_landing(current_lines(spark, data_dir), keep=("biz_date", "file_path"))


CURRENT_ROWS_CTE = TYPED_LANDING_CTE + r"""
, current_rows AS (
  SELECT c.biz_date, t.* FROM typed t JOIN (
    SELECT file_path, biz_date, row_number() OVER (
      PARTITION BY biz_date, regexp_replace(file_path, '\.r[0-9]+\.txt$', '.txt') ORDER BY delivery DESC, landed_at DESC, file_path DESC) AS place
    FROM landing_files) c USING (file_path) WHERE c.place = 1
)
"""
LATEST_DELIVERY_LOAD_SQL = CURRENT_ROWS_CTE + f"SELECT biz_date, file_path, {TYPED_COLUMNS} FROM current_rows"


# Columns of the warehouse's premium table, by the landing fields that they come from.
PREMIUM_FACT_COLUMNS = [
    ColumnSpec("channel_code", alias="source_channel"),
    ColumnSpec("record_no", alias="premium_no"),
    ColumnSpec("amount", alias="premium_amount", dtype="decimal(18,2)"),
    ColumnSpec("event_time", alias="occurred_at", dtype="timestamp"),
    ColumnSpec("empno", alias="staff_no"),
    ColumnSpec("product_code"),
    ColumnSpec("remark"),
]


def clean_code(code: str) -> Column:
    """A channel code without the spaces around it and in capitals; letters other than a-z stay as they are."""
    return F.translate(F.trim(code), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def with_channel_id(rows: DataFrame, channels: DataFrame, code: str) -> DataFrame:
    """``rows`` with the ``channel_id`` that ``code`` stands for, or NULL.

    An equal code is preferred to one that is equal only when cleaned, then the
    smallest id.  Both lookups hold each code once, so no row is lost or doubled.
    """
    exact = channels.groupBy(F.col("channel_code").alias("_exact")).agg(F.min("channel_id").alias("_exact_id"))
    cleaned = channels.groupBy(clean_code("channel_code").alias("_clean")).agg(F.min("channel_id").alias("_clean_id"))
    found = rows.join(exact, F.col(code) == F.col("_exact"), "left").join(cleaned, clean_code(code) == F.col("_clean"), "left")
    return found.select(*rows.columns, F.coalesce("_exact_id", "_clean_id").alias("channel_id"))


def premium_fact_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current landing records published as the warehouse's premium table, a folder per business date."""
    ws = Workspace(spark, "premium-fact")
    renamed = apply_columns(latest_delivery_load(spark, data_dir), PREMIUM_FACT_COLUMNS, keep=("biz_date",))
    facts = with_channel_id(renamed, table(spark, data_dir, "channels"), "source_channel")
    facts = facts.select("biz_date", "channel_id", *[c.out for c in PREMIUM_FACT_COLUMNS])
    out = write_dataset(facts, ws.path("premium_fact"), "parquet", partition_by=["biz_date"], balance=True)
    name = publish_external_table(spark, f"premium_fact_{ws.tag}", out, "parquet", facts.schema, partition_by=["biz_date"])
    return spark.table(name).select(facts.columns)


PREMIUM_FACT_PUBLISH_SQL = CURRENT_ROWS_CTE + """
, known AS (SELECT channel_id, channel_code, translate(trim(channel_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS clean FROM channels),
codes AS (SELECT DISTINCT channel_code AS code FROM current_rows WHERE channel_code IS NOT NULL),
resolved AS (
  SELECT code, first(channel_id ORDER BY channel_code <> code, channel_id) AS channel_id
  FROM codes JOIN known ON clean = translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') GROUP BY code
)
SELECT biz_date, r.channel_id, c.channel_code AS source_channel, record_no AS premium_no, amount AS premium_amount,
       event_time AS occurred_at, empno AS staff_no, product_code, remark
FROM current_rows c LEFT JOIN resolved r ON r.code = c.channel_code
"""


def landing_audited_publish(spark: SparkSession, data_dir: str, max_rejected: str = "5") -> DataFrame:
    """Publish the valid rows of every business date whose share of invalid lines is at most ``max_rejected`` percent.

    All current lines are checked and staged apart from the published table.  A
    date that passes is moved in whole: its partition is renamed into place, and
    readers see it once it is registered.  Nothing of a held date gets there.
    Per listed date: its ``lines``, the ``rejected`` ones and the rows ``published``.
    """
    ws = Workspace(spark, "audited-publish")
    checked = line_checks(current_lines(spark, data_dir)).select("biz_date", *LANDING_FIELDS, F.col("reason").isNull().alias("valid"))
    staged_path = write_dataset(checked, ws.path("staged"), "parquet", partition_by=["biz_date"], balance=True)
    staged = spark.read.schema(checked.schema).parquet(staged_path)
    rows = staged.where("valid").select(*LANDING_FIELDS, "biz_date")
    out = ws.path("published")
    name = publish_external_table(spark, f"landing_published_{ws.tag}", out, "parquet", rows.schema, partition_by=["biz_date"])

    audit = staged.groupBy("biz_date").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("rejected"))
    passed = audit.where(F.col("rejected") * 100 <= F.col("lines") * F.lit(Decimal(max_rejected)))
    # The calendar bounds the number of dates.
    dates = [r["biz_date"] for r in passed.select("biz_date").collect()]
    if dates:
        write_dataset(rows.where(F.col("biz_date").isin(dates)), out, "parquet", partition_by=["biz_date"], dynamic_partitions=True, balance=True)
        recover_partitions(spark, name)
    published = spark.table(name).groupBy("biz_date").agg(F.count(F.lit(1)).alias("published"))
    listed = read_landing_files(spark, data_dir).select("biz_date").distinct()
    return listed.join(audit, "biz_date", "left").join(published, "biz_date", "left").fillna(0, ["lines", "rejected", "published"])


# DuckDB statement of an audited publish that allows 4.5 percent of invalid lines.
LANDING_AUDITED_PUBLISH_SQL = CURRENT_ROWS_CTE + """
, audit AS (
  SELECT biz_date, count(*) AS lines,
         count(*) FILTER (n_fields <> 7 OR channel_code IS NULL OR record_no IS NULL OR event_time IS NULL) AS rejected
  FROM current_rows GROUP BY biz_date
)
SELECT biz_date, coalesce(lines, 0) AS lines, coalesce(rejected, 0) AS rejected,
       CASE WHEN 1000 * rejected <= 45 * lines THEN lines - rejected ELSE 0 END AS published
FROM (SELECT DISTINCT biz_date FROM landing_files) LEFT JOIN audit USING (biz_date)
"""


# Records come in at most this many days after their event date, as far as forecasts go.
LONGEST_DELAY = 30


def late_premium_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, the premium ``reported`` so far and ``expected`` once late records have arrived.

    For each number of days after the event, earlier dates show by what factor
    their premium grew until the next day.  A date that is still filling up is
    expected to grow by the factors of the days that it has yet to see.
    """
    rows = latest_delivery_load(spark, data_dir).where(is_real_yyyymmdd(F.col("biz_date")))
    rows = rows.select(F.to_date("event_time").alias("event_date"), F.try_to_date("biz_date", "yyyyMMdd").alias("loaded"), "amount")
    sums = rows.groupBy("event_date", "loaded").agg(F.sum("amount").alias("amount")).withColumn("delay", F.datediff("loaded", "event_date"))
    # From here on there is one row per event date and delay at most.
    sums = Workspace(spark, "forecast").save(sums.where(F.col("delay").between(0, LONGEST_DELAY)), "sums")
    latest = F.lit(sums.agg(F.max("loaded")).first()[0]).cast("date")
    age = F.datediff(latest, "event_date")

    steps = sums.select("delay", "amount", age.alias("age"), F.explode(F.sequence(F.lit(0), F.lit(LONGEST_DELAY - 1))).alias("day"))

    def so_far(day: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("delay") <= day, F.col("amount"))), F.lit(0)).cast("double")

    grown = steps.where("age > day").groupBy("day").agg(so_far(F.col("day")).alias("before"), so_far(F.col("day") + 1).alias("after"))
    days = spark.range(LONGEST_DELAY).select(F.col("id").cast("int").alias("day")).join(grown, "day", "left")
    factor = F.when(F.coalesce("before", F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("after") / F.col("before"))
    to_come = days.select(F.col("day").alias("age"), F.product(factor).over(Window.orderBy(F.desc("day"))).alias("growth"))
    dates = sums.groupBy("event_date").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("reported"))
    found = dates.withColumn("age", age).join(to_come, "age", "left")
    return found.select("event_date", "reported", (F.col("reported").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("expected"))


LATE_PREMIUM_FORECAST_SQL = CURRENT_ROWS_CTE + """
, counted AS (
  SELECT event_time::DATE AS d, try_strptime(biz_date, '%Y%m%d')::DATE AS b, amount FROM current_rows
  WHERE event_time IS NOT NULL AND regexp_full_match(biz_date, '[0-9]{8}') AND try_strptime(biz_date, '%Y%m%d')::DATE - event_time::DATE BETWEEN 0 AND 30
), latest AS (SELECT max(b) AS latest FROM counted),
factors AS (
  SELECT k, coalesce(sum(amount) FILTER (b - d <= k + 1), 0)::DOUBLE AS after, coalesce(sum(amount) FILTER (b - d <= k), 0)::DOUBLE AS before
  FROM range(30) r(k) CROSS JOIN latest LEFT JOIN counted ON latest - d >= k + 1 GROUP BY k
)
SELECT d AS event_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS reported,
       coalesce(sum(amount), 0)::DOUBLE * coalesce((SELECT product(CASE WHEN before = 0 THEN 1 ELSE after / before END) FROM factors WHERE k >= any_value(latest) - d), 1) AS expected
FROM counted CROSS JOIN latest GROUP BY d
"""


def staff_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channels that each staff number sold for, one after the other, from the current landing records.

    Of several channels at one moment the smallest counts.  Late records take
    their place by event time.
    """
    rows = latest_delivery_load(spark, data_dir).select("empno", "event_time", clean_code("channel_code").alias("channel_code"))
    moments = rows.groupBy("empno", "event_time", "channel_code").agg(F.count(F.lit(1)).alias("records"))
    moments = moments.where("empno <> '' AND channel_code <> '' AND event_time IS NOT NULL")
    moments = moments.groupBy("empno", "event_time").agg(F.min(F.struct("channel_code", "records")).alias("sold"))
    found = spells(moments.select("empno", "event_time", "sold.*"), ["empno"], "event_time", "channel_code", "records")
    return found.select("empno", "channel_code", "valid_from", "valid_to", "records")


STAFF_CHANNEL_HISTORY_SQL = CURRENT_ROWS_CTE + """
, sold AS (
  SELECT empno, event_time, translate(trim(channel_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS channel
  FROM current_rows WHERE empno <> '' AND event_time IS NOT NULL
), counted AS (
  SELECT empno, event_time, min(channel) AS channel, count(*) FILTER (channel = least) AS n
  FROM (SELECT *, min(channel) OVER (PARTITION BY empno, event_time) AS least FROM sold WHERE channel <> '') GROUP BY empno, event_time
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY empno ORDER BY event_time) - row_number() OVER (PARTITION BY empno, channel ORDER BY event_time) AS spell
  FROM counted
), found AS (SELECT empno, channel, min(event_time) AS valid_from, sum(n)::BIGINT AS records FROM numbered GROUP BY empno, channel, spell)
SELECT empno, channel AS channel_code, valid_from, lead(valid_from) OVER (PARTITION BY empno ORDER BY valid_from) AS valid_to, records FROM found
"""
