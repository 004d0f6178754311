"""Decisions on unclear cases: unknown sinks and parameters, names, SQL files."""

import pytest

from quayside.operators.fanout import view_name_for
from quayside.operators.params import ParameterError
from quayside.operators.pipeline import check_view_name, load_sql, sql_file_step
from quayside.plans.landing_runs import PARTITION_TEMPLATE, substitute
from quayside.sinks.files import SinkError, write_dataset


def test_unknown_sink_format_raises_before_writing(spark, scratch):
    with pytest.raises(SinkError):
        write_dataset(spark.range(3), f"{scratch}/x", "mongodb")


def test_path_template_needs_every_parameter():
    assert substitute(PARTITION_TEMPLATE, {"date": "20240105"}) == "biz_date=20240105"
    with pytest.raises(ParameterError):
        substitute(PARTITION_TEMPLATE, {"name": "x"})


def test_view_names_are_validated_and_derived_safely():
    with pytest.raises(ValueError):
        check_view_name("t; DROP TABLE x")
    a, b = view_name_for("v", "AG/0031"), view_name_for("v", "AG_0031")
    assert a != b and check_view_name(a) == a


def test_sql_file_keeps_newlines_so_comments_end_at_line_end(spark, scratch):
    path = f"{scratch}/q.sql"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT id -- the key\nFROM range(10) -- all rows\nWHERE id >= :lo\n")
    assert "\n" in load_sql(path)
    assert sql_file_step(spark, path, {"lo": 7}).count() == 3
