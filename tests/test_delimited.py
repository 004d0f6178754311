"""Delimited text: splitting, quoting, field counts and round trips."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.sources.delimited import CSV_WITH_HEADER, PIPE, field_count, parse_lines, read_delimited
from quayside.sources.landing import LANDING_SCHEMA

F1_SCHEMA = "a STRING, b STRING, c STRING, d STRING"

# Lines made up for the test, covering quoting, short, long and blank lines.
EDGE_LINES = [
    ('x||""|bad', ("x", None, None, "bad"), 4),
    ("y|2", ("y", "2", None, None), 2),
    ("z|3|q|20170411001558|extra", ("z", "3", "q", "20170411001558"), 5),
    ("#c|4|r|", ("#c", "4", "r", None), 4),
    ('"a|b"|5| s |', ("a|b", "5", " s ", None), 4),
    ('w|6|"say ""hi"""|', ("w", "6", 'say "hi"', None), 4),
]


def test_parse_edge_lines(spark):
    df = spark.createDataFrame([(line,) for line, _, _ in EDGE_LINES], "line STRING")
    got = df.select("line", parse_lines(df, F1_SCHEMA).alias("r"), field_count(F.col("line")).alias("n")).collect()
    by_line = {r["line"]: (tuple(r["r"]), r["n"]) for r in got}
    for line, fields, n in EDGE_LINES:
        assert by_line[line] == (fields, n), line


def test_file_reader_matches_line_parser(spark, scratch):
    lines = [line for line, _, _ in EDGE_LINES] + [""]
    path = f"{scratch}/f1.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    from_files = read_delimited(spark, path, F1_SCHEMA, PIPE).collect()
    assert sorted(map(tuple, from_files), key=str) == sorted((f for _, f, _ in EDGE_LINES), key=str)


def test_blank_lines_give_no_row_and_trailing_fields_drop(spark):
    from quayside.sources.landing import landing_rows

    df = spark.createDataFrame([("",), ("a|b|c|d|e|f|g|h|i",), ("only",)], "line STRING")
    rows = landing_rows(df).collect()
    assert len(rows) == 2
    assert tuple(rows[0]) == ("a", "b", "c", "d", "e", "f", "g")
    assert tuple(rows[1]) == ("only", None, None, None, None, None, None)


text = st.text(alphabet=st.sampled_from(list('ab |",\n\t') + ["é", "银", "⚠"]), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(text, st.one_of(st.none(), text)), min_size=1, max_size=8))
def test_pipe_and_comma_round_trip(spark, rows):
    import tempfile

    from quayside.sinks.files import write_dataset

    df = spark.createDataFrame(rows, "k STRING, v STRING")
    for dialect in (CSV_WITH_HEADER, PIPE.with_(multiline=True)):
        out = tempfile.mkdtemp(prefix="rt-") + "/out"
        write_dataset(df, out, "csv", dialect=dialect)
        back = read_delimited(spark, out, "k STRING, v STRING", dialect).collect()
        assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_landing_schema_has_seven_string_fields():
    assert LANDING_SCHEMA.count("STRING") == 7


def test_header_written_once_per_file(spark, scratch):
    import glob

    from quayside.sinks.files import write_dataset

    df = spark.createDataFrame([(str(i), f"v,{i}") for i in range(50)], "k STRING, v STRING").repartition(3)
    out = write_dataset(df, f"{scratch}/hdr", "csv", dialect=CSV_WITH_HEADER)
    parts = glob.glob(f"{out}/part-*")
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "k,v" and lines.count("k,v") == 1
    assert read_delimited(spark, out, "k STRING, v STRING", CSV_WITH_HEADER).count() == 50


plain_field = st.text(alphabet=st.sampled_from(list("ab 1.,-") + ["é", "银"]), max_size=6)
quoted_field = st.text(alphabet=st.sampled_from(list('ab |"') + ["银"]), max_size=6)
field = st.one_of(plain_field.map(lambda t: (t, t)), quoted_field.map(lambda t: ('"' + t.replace('"', '""') + '"', t)))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=9), min_size=1, max_size=10))
def test_line_parser_matches_brute_force(spark, lines):
    from quayside.sources.landing import LANDING_FIELDS, landing_rows

    texts = ["|".join(raw for raw, _ in fields) for fields in lines]
    rows = [(t,) for t in texts if t != ""]
    if not rows:
        return
    df = spark.createDataFrame(rows, "line STRING")
    got = df.select(
        "line", field_count(F.col("line")).alias("n"), parse_lines(df, LANDING_SCHEMA).alias("r")
    ).collect()
    expected = {}
    for fields, text in zip(lines, texts):
        if text == "":
            continue
        values = [v if v != "" else None for _, v in fields]
        expected[text] = (len(fields), tuple((values + [None] * 7)[:7]))
    for r in got:
        assert (r["n"], tuple(r["r"][f] for f in LANDING_FIELDS)) == expected[r["line"]], r["line"]
    assert len(landing_rows(df).collect()) == len(rows)
