"""Loads by business date replace exactly that date, whatever the listing says about folders."""

import pytest
from pyspark.sql import functions as F

from quayside.operators.params import ParameterError
from quayside.plans.landing_runs import dated_landing_load, landing_append_parquet, load_landing_date
from quayside.plans.ledger_reports import channel_amount_stats, policy_terms_from_json, rider_counts
from quayside.functions.typing import canonical_text
from quayside.sources.delimited import field_count


def _land(spark, folder, lines):
    """Write landed lines and their listing; each entry is (file, business date, line)."""
    made = spark.createDataFrame(lines, "file_path STRING, biz_date STRING, line STRING")
    made.select("file_path", F.lit(1).cast("long").alias("line_no"), "line").write.mode("overwrite").parquet(f"{folder}/landing_lines.parquet")
    made.select("file_path", "biz_date").distinct().write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")


LINE = "A|1|N/A|20240105000000|E1|P1|"


def test_a_file_in_another_folder_belongs_to_its_listed_date(spark, scratch):
    _land(spark, scratch, [("/elsewhere/1.txt", "20240105", LINE), ("/landing/premium/20240105/2.txt", "20240106", LINE)])
    assert dated_landing_load(spark, scratch, {"date": "20240105"}).count() == 1


def test_a_rerun_leaves_no_row_of_a_date_without_lines(spark, scratch):
    out = f"{scratch}/typed"
    _land(spark, scratch, [("1.txt", "20240105", LINE), ("2.txt", "20240106", LINE)])
    for date in ("20240105", "20240106"):
        assert load_landing_date(spark, scratch, out, {"date": date}).count() == 1
    _land(spark, scratch, [("2.txt", "20240106", LINE)])
    assert load_landing_date(spark, scratch, out, {"date": "20240105"}).count() == 0
    assert spark.read.parquet(out).count() == 1


@pytest.mark.parametrize("params", [{}, {"date": None}, {"date": ""}, {"date": "20240230"}])
def test_a_missing_or_impossible_date_is_an_error(spark, scratch, params):
    with pytest.raises(ParameterError):
        load_landing_date(spark, scratch, f"{scratch}/typed", params)


def test_appends_count_every_listed_date(spark, scratch):
    _land(spark, scratch, [("1.txt", "20240230", LINE), ("1.txt", "20240230", LINE), ("2.txt", "late", LINE), ("3.txt", "none", "")])
    assert [tuple(r) for r in landing_append_parquet(spark, scratch).orderBy("biz_date").collect()] == [("20240230", 2), ("late", 3)]


def test_a_quote_inside_a_field_is_a_plain_character(spark):
    lines = spark.createDataFrame([('A|1|1.00|20240105000000|E"1|P"2|r',), ('"a|b"|c"|"',), ('x|"a""|b"|c',)], "line STRING")
    assert [r[0] for r in lines.select(field_count(F.col("line"))).collect()] == [7, 3, 3]


def test_timestamp_text_keeps_the_wall_clock_in_a_zone_with_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.500' AS t")
        assert df.select(canonical_text(df["t"], df.schema["t"].dataType)).first()[0] == "2024-03-10 02:30:00.5"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_means_are_exact_and_text_after_an_object_is_no_json(spark, scratch):
    attrs = '{"term": 12, "pay": "monthly", "riders": ["R1"]}'
    rows = [(1, "A", "0.01", attrs), (2, "A", "0.00", attrs + " x"), (3, "A", "0.00", f"{attrs},{attrs}"), (4, "B", None, None)]
    made = spark.createDataFrame(rows, "entry_id LONG, channel_code STRING, amount STRING, attrs STRING")
    made.withColumn("amount", F.col("amount").cast("decimal(18,2)")).write.parquet(f"{scratch}/premium_entries.parquet")
    assert {r["channel_code"]: r["mean"] for r in channel_amount_stats(spark, scratch).collect()} == {"A": pytest.approx(0.01 / 3), "B": None}
    assert {r["entry_id"]: r["term"] for r in policy_terms_from_json(spark, scratch).collect()} == {1: 12, 2: None, 3: None, 4: None}
    assert [tuple(r) for r in rider_counts(spark, scratch).collect()] == [("R1", 1)]
