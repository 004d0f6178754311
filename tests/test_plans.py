"""Plan shapes: filters and columns reach the scan, no Python in row paths, bounded broadcasts."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from quayside.operators.datasets import export_single_file
from quayside.plans import landing_jobs as lj
from quayside.plans import ledger_io as io
from quayside.plans import ledger_reports as lr


def plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_source_sql_pushes_filters_and_prunes_columns(spark, sf_small):
    p = plan(io.source_sql_narrow(spark, sf_small))
    assert "EqualTo(channel_code,HQ0001)" in p and "GreaterThanOrEqual(booked_at," in p and "LessThan(booked_at," in p
    assert "ReadSchema: struct<entry_id:bigint,channel_code:string,policy_no:string,amount:decimal(18,2),booked_at:timestamp_ntz>" in p


def test_landing_parse_stays_in_the_jvm(spark, sf_small):
    for job in (lj.landing_text_read, lj.daily_channel_totals, lj.orphan_landing_codes):
        p = plan(job(spark, sf_small))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_channel_master_is_broadcast(spark, sf_small):
    p = plan(lr.entry_channel_region(spark, sf_small))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_child_query_is_decorrelated_into_a_join(spark, sf_small):
    p = plan(io.channel_child_stats(spark, sf_small))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_top20_is_a_take_ordered(spark, sf_small):
    df = lr.largest_entries_top20(spark, sf_small)
    assert "TakeOrderedAndProject" in plan(df)


@pytest.mark.parametrize("job", [
    lj.orphan_landing_codes, lj.channel_codes_union, lj.channel_codes_except_intersect, lj.landing_vs_ledger_by_channel,
    lj.late_records_report,
])
def test_each_landing_line_is_parsed_once(spark, sf_small, job):
    optimized = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"(?:from_csv|CsvToStructs|csvtostructs)\(", optimized)) == 1


def test_single_file_is_sorted_by_the_task_that_writes_it(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(DataFrameWriter, "text", lambda self, path: written.append(self._df))
    spark.range(5).selectExpr("CAST(id AS STRING)").write.format("text").save(str(tmp_path / "parts"))
    with pytest.raises(Exception):
        export_single_file(spark, str(tmp_path / "parts"), str(tmp_path / "one"))
    p = plan(written[0]).split("\n\n")[0]
    assert p.index("Coalesce") < p.index("Union") < p.index("Scan text")
    assert "Sort" not in p and "Exchange" not in p
