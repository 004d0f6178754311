"""Dataset writers with checked save modes and a guard against self-overwrite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.sources.delimited import PIPE, Dialect
from quayside.workspace import path_exists

# Accepted save-mode spellings (case-insensitive) and the Spark mode each means.
SAVE_MODES = {
    "overwrite": "overwrite",
    "override": "overwrite",
    "append": "append",
    "ignore": "ignore",
    "error": "errorifexists",
    "errorifexists": "errorifexists",
}


# Text keys of more bytes get a shortened folder name.
LONGEST_KEY_FOLDER = 64


class SinkError(ValueError):
    """Raised for an unknown format or save mode, or an unsafe overwrite."""


def save_mode(mode: str | None, default: str = "overwrite") -> str:
    """Normalise a save mode; an unknown value is an error, not a silent overwrite."""
    if mode is None:
        return SAVE_MODES[default]
    key = mode.strip().lower()
    if key not in SAVE_MODES:
        raise SinkError(f"unknown save mode {mode!r}; use one of {sorted(SAVE_MODES)}")
    return SAVE_MODES[key]


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def _scala_items(seq) -> list:
    it = seq.iterator()
    out = []
    while it.hasNext():
        out.append(it.next())
    return out


def plan_read_roots(df: DataFrame) -> set[str]:
    """Root paths of every file relation the plan reads, subqueries and views included.

    ``DataFrame.inputFiles`` only sees the main plan's scans; a scalar
    subquery or an ``IN`` subquery may read other folders.  This walks the
    analyzed plan and every subquery plan in its expressions.
    """
    roots: set[str] = set()
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "LogicalRelation":
            relation = node.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                roots.update(p.toString() for p in _scala_items(relation.location().rootPaths()))
        stack.extend(_scala_items(node.children()))
        stack.extend(_scala_items(node.subqueries()))
    return roots


def guard_self_overwrite(df: DataFrame, path: str) -> None:
    """Refuse to overwrite a folder the plan itself reads from.

    Overwriting first deletes the target, so a plan reading it would lose its
    input and then fail.  The target is compared with every folder and file
    the plan scans, including scans inside subqueries.
    """
    target = _norm(path)
    for f in set(df.inputFiles()) | plan_read_roots(df):
        src = _norm(f)
        if src == target or src.startswith(target + "/") or target.startswith(src + "/"):
            raise SinkError(f"refusing to overwrite {path}: the data being written is read from it")


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str | None = None,
    partition_by: list[str] | None = None,
    dialect: Dialect = PIPE,
    dynamic_partitions: bool = False,
    balance: bool = False,
) -> str:
    """Write ``df`` to ``path`` as parquet, orc, json or delimited text.

    File sinks default to overwrite.  With ``dynamic_partitions`` an overwrite
    replaces only the partitions present in ``df``.  With ``balance`` rows
    are first rebalanced on the partition columns: without it every task
    writes one file per partition value it holds, which for many values
    (dates, channels) and many tasks is a flood of small files; with it
    adaptive execution packs small values together and splits a hot value
    over several tasks.  Leave it off for few, evenly spread values, where
    the extra shuffle buys nothing.
    """
    fmt = fmt.lower()
    m = save_mode(mode)
    if m == "overwrite":
        guard_self_overwrite(df, path)
    if balance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(m)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions and path_exists(df.sparkSession, path):
        # Only an existing dataset has partitions to keep; for a new folder a
        # plain write avoids staging and renaming every partition at commit.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if fmt in ("csv", "text", "delimited"):
        options = dialect.write_options()
        if len(df.columns) - len(partition_by or []) == 1:
            # A NULL in a one-column file would be an empty line, which readers
            # skip; write it as a quoted empty field, which reads back as NULL.
            options["nullValue"] = dialect.quote * 2
        writer.options(**options).csv(path)
    elif fmt in ("parquet", "orc", "json"):
        if fmt == "json":
            writer = writer.option("timestampNTZFormat", dialect.timestamp_format).option(
                "timestampFormat", dialect.timestamp_format
            )
        writer.format(fmt).save(path)
    else:
        raise SinkError(f"unknown sink format {fmt!r}")
    return path


def full_key(key: str) -> str:
    """Name of the column that keeps a key whose folder has a shortened name."""
    return f"full_{key}"


def key_folder(key: str) -> Column:
    """The value that names a text key's folder: the key, or its beginning and a digest if it is too long.

    File systems allow 255 bytes for a folder's name, and a character may take three bytes there.
    """
    short = F.concat(F.left(key, F.lit(16)), F.lit("-"), F.sha2(key, 256))
    return F.when(F.octet_length(key) > LONGEST_KEY_FOLDER, short).otherwise(F.col(key))


def write_by_key(
    df: DataFrame,
    path: str,
    keys: list[str],
    fmt: str = "parquet",
    mode: str | None = None,
    dialect: Dialect = PIPE,
    unique_keys: bool = False,
) -> str:
    """Write each key's rows under its own ``key=value`` folder.

    Rows are rebalanced on the keys first: adaptive execution packs small
    keys together and splits a hot key over several tasks, so one key holding
    a third of the rows does not become one straggler.  When every key has
    exactly one row (a per-key result), hashing on the keys cannot skew, so
    the keys are instead spread over all cores and many small folders are
    written in parallel rather than by one packed task.  An overwrite
    replaces only the folders of keys present in ``df``.  A text key too long
    for a folder's name is kept whole in the files, where readers find it.
    """
    texts = [k for k in keys if isinstance(df.schema[k].dataType, StringType)]
    long = {full_key(k): F.when(F.octet_length(k) > LONGEST_KEY_FOLDER, F.col(k)) for k in texts}
    df = df.withColumns(long | {k: key_folder(k) for k in texts})
    if unique_keys:
        # An explicit partition count is kept as given (adaptive execution does
        # not coalesce it), and hashing an expression of the keys stops the
        # optimizer from dropping the shuffle when the input is already
        # hash-partitioned on the keys.
        cores = df.sparkSession.sparkContext.defaultParallelism
        spread = df.repartition(cores, F.xxhash64(*[F.col(k) for k in keys]))
        return write_dataset(spread, path, fmt, mode, partition_by=keys, dialect=dialect, dynamic_partitions=True)
    return write_dataset(df, path, fmt, mode, partition_by=keys, dialect=dialect, dynamic_partitions=True, balance=True)
