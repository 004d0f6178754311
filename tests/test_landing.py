"""Landing jobs on small line tables built here, checked against brute force."""

from collections import Counter

from pyspark.sql import functions as F

from quayside.operators.fanout import for_each
from quayside.sources.landing import landing_rows, line_checks, typed_landing

# Landing lines made up for the test: dirty amounts and times, a short line,
# a long line, a blank line, a repeated line, a quoted remark holding '|'.
LINES = [
    ("/landing/premium/20240105/a.txt", 1, "HQ0001|1|10.50|20240105093000|E1|P1|"),
    ("/landing/premium/20240105/a.txt", 2, "HQ0001|1|10.50|20240105093000|E1|P1|"),
    ("/landing/premium/20240105/a.txt", 3, "AG/0031|2|1,234.50|20240231000000|E2|P2|\"x|y\""),
    ("/landing/premium/20240105/a.txt", 4, ""),
    ("/landing/premium/20240105/a.txt", 5, "hq0001 |3| 7.25 |20240104120000|E3|P3|ok"),
    ("/landing/premium/20240105/a.txt", 6, "|4|1.00|20240104120000|E4|P4|"),
    ("/landing/premium/20240105/a.txt", 7, "BJ1|5|2.00"),
    ("/landing/premium/20240105/a.txt", 8, "BJ1|6|2.00|20240104120000|E5|P5|r|EXTRA"),
    ("/landing/premium/20240105/a.txt", 9, "BJ1||2.00|20240104120000|E5|P5|r"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "file_path STRING, line_no BIGINT, line STRING")


def test_rows_and_typing(spark):
    rows = typed_landing(lines_df(spark)).collect()
    assert len(rows) == 8
    codes = Counter(r["channel_code"] for r in rows)
    assert codes["HQ0001"] == 2 and codes["hq0001 "] == 1 and codes[None] == 1
    quoted = [r for r in rows if r["channel_code"] == "AG/0031"][0]
    assert quoted["remark"] == "x|y" and quoted["amount"] is None and quoted["event_time"] is None


def test_line_checks_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in line_checks(lines_df(spark)).collect()}
    assert 4 not in got
    assert got[1] is None and got[5] is None
    assert got[3] == "event_time"
    assert got[6] == "channel_code"
    assert got[7] == "field_count" and got[8] == "field_count"
    assert got[9] == "record_no"


def test_key_fanout_matches_per_key_loop(spark):
    rows = landing_rows(lines_df(spark))
    rows.createOrReplaceTempView("fanout_case_rows")
    keys = rows.select("channel_code").distinct()
    got = {r["channel_code"]: r["n"] for r in for_each(
        spark, keys, "SELECT count(1) AS n FROM fanout_case_rows WHERE channel_code = {channel_code}", "fanout_case_keys"
    ).collect()}
    brute = {}
    for k in [r[0] for r in keys.collect()]:
        brute[k] = 0 if k is None else rows.filter(F.col("channel_code") == k).count()
    assert got == brute
    assert got[None] == 0 and got["HQ0001"] == 2


def test_landed_files_parse_like_the_lines_table(spark, scratch):
    import os

    from quayside.sources.landing import read_landing_text

    by_file = {}
    for path, no, line in LINES:
        by_file.setdefault(path, []).append((no, line))
    for path, lines in by_file.items():
        local = os.path.join(scratch, path.lstrip("/"))
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "w", encoding="utf-8") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    from_files = typed_landing(read_landing_text(spark, f"{scratch}/landing/premium/*/*.txt")).collect()
    from_table = typed_landing(lines_df(spark)).collect()
    assert Counter(map(tuple, from_files)) == Counter(map(tuple, from_table))
