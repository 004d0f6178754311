"""Run parameters: resolve each run's effective values and check them.

Values come from a configuration file and from the command line; the command
line wins, then the latest value, then the greatest.  Resolution is a window
over each (run, key) pair, so it is one shuffle on the pair whatever the
number of runs.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Origins of a parameter value, highest precedence first.
ORIGIN_PRECEDENCE = ["cli", "conf"]


class ParameterError(ValueError):
    """A required parameter is missing or has an invalid value."""


def resolve_params(run_params: DataFrame) -> DataFrame:
    """One row per (run_id, param_key) with the winning value and origin."""
    rank = F.when(F.col("origin") == "cli", F.lit(0)).when(F.col("origin") == "conf", F.lit(1)).otherwise(F.lit(2))
    w = Window.partitionBy("run_id", "param_key").orderBy(
        rank.asc(), F.col("given_at").desc(), F.col("param_value").desc_nulls_last()
    )
    return (
        run_params.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select("run_id", "param_key", "param_value", "origin")
    )


def require(params: Mapping[str, object], *names: str) -> None:
    missing = [n for n in names if params.get(n) in (None, "")]
    if missing:
        raise ParameterError(f"missing parameter(s): {', '.join(missing)}")


def check_yyyymmdd(value: object) -> str:
    """Return ``value`` if it is an eight-digit real calendar date, else raise."""
    if value is None or not isinstance(value, str) or len(value) != 8 or not value.isdigit():
        raise ParameterError(f"date must be yyyyMMdd, got {value!r}")
    try:
        datetime.datetime.strptime(value, "%Y%m%d")
    except ValueError as exc:
        raise ParameterError(f"date {value!r} is not a real date") from exc
    return value
