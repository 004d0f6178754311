"""Multi-step jobs: each step loads or derives a table, names it, and may write it.

A step runs in this order: source, view over the source, post-load SQL
(``process``) over earlier views, a view over the result, then the sink.
Views are lazy, so a chain of steps is one Catalyst plan per sink and the
optimizer sees through every step.  A failure is re-raised naming its step and,
if it came up while data was written, the earlier steps that ran along with it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_VIEW = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class StepFailed(RuntimeError):
    """A chain step failed; ``step`` names it and the cause is chained.

    ``ran`` names the earlier steps whose views were computed by this one; the
    cause of an error in the data may lie in any of them.
    """

    def __init__(self, step: str, cause: BaseException, ran: list[str] | None = None):
        self.step, self.ran = step, ran or []
        within = f" while it ran {', '.join(map(repr, self.ran))}" if self.ran else ""
        super().__init__(f"step {step!r} failed{within}: {cause}")


def check_view_name(name: str) -> str:
    if not _VIEW.match(name):
        raise ValueError(f"invalid view name {name!r}")
    return name


def sql_step(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | None = None,
    frames: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run SQL over earlier views with values bound to ``:name`` markers.

    Values are bound as typed literals, never pasted into the text; a marker
    without a value is an error raised by the analyzer.  ``frames`` binds
    ``{name}`` references in the text to DataFrames, each under a view name
    unique to the call, so no session-wide view is created or shadowed.
    """
    kwargs = dict(frames or {})
    if params:
        return spark.sql(sql, args=dict(params), **kwargs)
    return spark.sql(sql, **kwargs)


def load_sql(path: str, spark: SparkSession | None = None) -> str:
    """Text of a stored query, newlines kept so ``--`` comments end at line end."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    if spark is None:
        raise FileNotFoundError(path)
    return spark.read.text(path, wholetext=True).first()[0]


def sql_file_step(spark: SparkSession, path: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    return sql_step(spark, load_sql(path, spark), params)


@dataclass
class Step:
    """One step of a job.

    ``source`` is a callable returning a DataFrame or SQL text over earlier
    views; ``view`` names the source, ``process`` is SQL applied after it,
    ``result_view`` names the processed result and ``sink`` writes it.
    """

    name: str
    source: Callable[[SparkSession], DataFrame] | str
    view: str | None = None
    process: str | None = None
    result_view: str | None = None
    sink: Callable[[DataFrame], Any] | None = None


def _steps_within(df: DataFrame, earlier: list[Step]) -> list[str]:
    """The earlier steps whose views ``df`` reads, directly or through other views."""
    plan = df._jdf.queryExecution().analyzed().toString()
    views = {s.name: [v for v in (s.view, s.result_view) if v] for s in earlier}
    return [name for name, own in views.items() if any(re.search(rf"\b{v}\b", plan, re.IGNORECASE) for v in own)]


def run_chain(
    spark: SparkSession, steps: list[Step], params: Mapping[str, Any] | None = None
) -> dict[str, DataFrame]:
    """Run steps in order in one session; return each step's result by name."""
    results: dict[str, DataFrame] = {}
    for i, step in enumerate(steps):
        written = None
        try:
            df = step.source(spark) if callable(step.source) else sql_step(spark, step.source, params)
            if step.view:
                df.createOrReplaceTempView(check_view_name(step.view))
            if step.process:
                df = sql_step(spark, step.process, params)
            if step.result_view:
                df.createOrReplaceTempView(check_view_name(step.result_view))
            if step.sink is not None:
                written = df
                step.sink(df)
            results[step.name] = df
        except StepFailed:
            raise
        except Exception as exc:
            raise StepFailed(step.name, exc, _steps_within(written, steps[:i]) if written is not None else None) from exc
    return results
