"""Per-key fan-out: a child query for each parent row, as one distributed join.

A child query is written once with ``{column}`` placeholders for the parent
row's values.  Each placeholder becomes a reference to the parent column in a
``LATERAL`` subquery, so values are bound with their types (never pasted as
text) and Catalyst decorrelates the subquery into an aggregate plus a join.
Parents without matching child rows are kept: a count is 0 and other
aggregates are NULL.  Aggregates over parent and child columns together, which
a lateral subquery can't hold, are for :func:`for_each_aggregate`.
"""

from __future__ import annotations

import hashlib
import re

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.operators.pipeline import check_view_name
from quayside.sinks.files import full_key, key_folder
from quayside.workspace import list_folders

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")
DEFAULT_KEY_CAP = 1000


class FanoutError(ValueError):
    """Unknown placeholder, bad view name or too many keys."""


def bind_child(child_sql: str, parent_alias: str, parent_columns: list[str]) -> str:
    """Replace ``{col}`` with a qualified reference to the parent's column."""
    known = set(parent_columns)

    def sub(m: re.Match) -> str:
        name = m.group(1)
        if name not in known:
            raise FanoutError(f"child query refers to unknown parent column {name!r}")
        return f"{parent_alias}.`{name}`"

    return _PLACEHOLDER.sub(sub, child_sql)


def for_each(
    spark: SparkSession,
    parents: DataFrame,
    child_sql: str,
    parent_view: str,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Evaluate ``child_sql`` once per parent row; return parent and child columns.

    ``parents`` is registered as ``parent_view``; the child SQL may use any
    earlier view plus ``{col}`` placeholders naming parent columns.
    """
    check_view_name(parent_view)
    parents.createOrReplaceTempView(parent_view)
    bound = bind_child(child_sql, "__parent", parents.columns)
    join = "LEFT JOIN LATERAL" if keep_unmatched else "JOIN LATERAL"
    try:
        return spark.sql(f"SELECT __parent.*, __child.* FROM {parent_view} AS __parent {join} ({bound}) AS __child ON true")
    except Exception as exc:
        if "AGGREGATE_FUNCTION_MIXED_OUTER_LOCAL_REFERENCES" not in str(exc):
            raise
        raise FanoutError("an aggregate of the child query mixes parent and child columns; use for_each_aggregate") from exc


def for_each_aggregate(
    spark: SparkSession, parents: DataFrame, child_sql: str, aggregates: dict[str, str], parent_view: str
) -> DataFrame:
    """Aggregates over each parent's child rows that use values of both; every parent row is kept.

    ``child_sql`` gives the child rows of a parent, and ``aggregates`` maps
    output names to expressions over them.  Both may hold ``{col}`` placeholders
    for the parent's values; expressions name child columns ``child.<name>``.
    Parents with the same values share one evaluation.  A parent meets each of
    its child rows, so sum children up beforehand as far as the expressions allow.
    """
    check_view_name(parent_view)
    used = sorted({m for sql in (child_sql, *aggregates.values()) for m in _PLACEHOLDER.findall(sql)} & set(parents.columns))
    parents.select(*used).distinct().createOrReplaceTempView(parent_view)
    child = bind_child(child_sql, "__parent", parents.columns)
    asked = ", ".join(f"{bind_child(sql, '__parent', parents.columns)} AS `{name}`" for name, sql in aggregates.items())
    keys = ", ".join(f"__parent.`{c}`" for c in used)
    found = spark.sql(f"SELECT {keys}, {asked} FROM {parent_view} AS __parent LEFT JOIN LATERAL ({child}) AS child ON true GROUP BY {keys}")
    found = found.withColumnsRenamed({c: f"__{c}" for c in used})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in used], F.lit(True))
    return parents.join(found, same, "left").select(*parents.columns, *aggregates)


def view_name_for(prefix: str, key: object) -> str:
    """A valid, collision-free view name derived from a key value."""
    text = "null" if key is None else str(key)
    safe = re.sub(r"[^A-Za-z0-9]", "_", text)[:40]
    digest = hashlib.sha1(text.encode("utf-8")).hexdigest()[:8]
    return check_view_name(f"{prefix}_{safe}_{digest}")


def views_by_key(
    df: DataFrame, key: str, keys: list[object], prefix: str, cap: int = DEFAULT_KEY_CAP
) -> dict[object, str]:
    """Register one lazy filtered view of ``df`` per key; return key -> view name.

    The key set must be bounded: more keys than ``cap`` is an error.
    """
    if len(keys) > cap:
        raise FanoutError(f"{len(keys)} keys exceed the cap of {cap}")
    names = {}
    for k in keys:
        name = view_name_for(prefix, k)
        cond = F.col(key).isNull() if k is None else F.col(key) == F.lit(k)
        df.filter(cond).createOrReplaceTempView(name)
        names[k] = name
    return names


def _key_folders(spark: SparkSession, root: str, schema: str, fmt: str, options: dict | None) -> tuple[DataFrame, list[str]]:
    """A ``key=value`` folder tree as stored, and those of its keys that are text."""
    keys, folder = [], root
    while names := [n for n in list_folders(spark, folder) if "=" in n]:
        keys.append(names[0].split("=", 1)[0])
        folder = f"{folder}/{names[0]}"
    declared = StructType.fromDDL(schema)
    texts = [k for k in keys if isinstance(declared[k].dataType, StringType)]
    reader = spark.read.schema(", ".join([schema, *[f"{full_key(k)} STRING" for k in texts]])).option("basePath", root)
    return reader.options(**(options or {})).format(fmt).load(root), texts


def _restored(rows: DataFrame, texts: list[str]) -> DataFrame:
    """Keys as they were before long ones were shortened for their folders."""
    return rows.withColumns({k: F.coalesce(full_key(k), k) for k in texts}).drop(*map(full_key, texts))


def read_by_key(spark: SparkSession, root: str, schema: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a ``key=value`` folder tree back with declared types.

    Declaring the key columns keeps values such as ``007`` or ``AG/0031`` as
    the same text instead of inferred numbers.
    """
    return _restored(*_key_folders(spark, root, schema, fmt, options))


def read_for_parents(
    spark: SparkSession,
    root: str,
    schema: str,
    parents: DataFrame,
    key: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read only the ``key=value`` folders that rows of ``parents`` name.

    The parent keys are a semi join on the partition column.  When the
    parents come from a filtered query (as a parent step's result usually
    does), Spark prunes folders at run time (dynamic partition pruning)
    instead of reading every key's data; no key list is collected to the
    driver either way.
    """
    rows, texts = _key_folders(spark, root, schema, fmt, options)
    wanted = parents.select(key_folder(key).alias(key) if key in texts else key).distinct()
    return _restored(rows.join(wanted, key, "left_semi"), texts)
