"""Lenient typing of landed text and canonical text of typed values."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions.typing import canonical_text, is_real_yyyymmdd, lenient_decimal, strict_timestamp


def test_lenient_decimal(spark):
    cases = [
        ("10.50", Decimal("10.50")), (" 6418.12 ", Decimal("6418.12")), ("-236.93", Decimal("-236.93")),
        ("12", Decimal("12.00")), ("1.5", Decimal("1.50")), ("1,234.50", None), ("N/A", None), ("", None),
        (None, None), ("2024-01-03 10:00:00", None), ("+7.25", Decimal("7.25")),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s STRING")
    got = dict(df.select("s", lenient_decimal(F.col("s")).alias("d")).collect())
    for text, want in cases:
        assert got[text] == want, text


def test_strict_timestamp(spark):
    cases = [
        ("20240105093000", datetime.datetime(2024, 1, 5, 9, 30)),
        ("20240231000000", None),
        ("2024-01-05 09:30:00", None),
        ("20240105", None),
        ("20240105240000", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s STRING")
    got = dict(df.select("s", strict_timestamp(F.col("s")).alias("t")).collect())
    for text, want in cases:
        assert got[text] == want, text


def test_real_dates(spark):
    df = spark.createDataFrame([("20240229",), ("20230229",), ("2024011",), (None,), ("",)], "s STRING")
    got = dict(df.select("s", is_real_yyyymmdd(F.col("s")).alias("ok")).collect())
    assert got == {"20240229": True, "20230229": False, "2024011": False, None: False, "": False}


def test_canonical_text_of_timestamps_and_decimals(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 2, 3, 4, 5, 120000), Decimal("-12.30")), (datetime.datetime(2024, 1, 2, 3, 4, 5), None)],
        "t TIMESTAMP_NTZ, a DECIMAL(18,2)",
    )
    got = df.select(canonical_text(F.col("t"), df.schema["t"].dataType), canonical_text(F.col("a"), df.schema["a"].dataType)).collect()
    assert [tuple(r) for r in got] == [("2024-01-02 03:04:05.12", "-12.30"), ("2024-01-02 03:04:05", None)]
