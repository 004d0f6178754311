"""Relational databases through JDBC: whole tables, in-database queries,
parallel key-range extracts and exports.

A :class:`Connection` keeps its password out of ``repr``, logs and error
messages.  Reads are lazy scans: Catalyst pushes filters and the column list
into the generated SQL.  A partitioned extract splits the key range into
``num_partitions`` concurrent queries; an extra source condition is applied
inside each query, in the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.files import save_mode

DEFAULT_PARTITIONS = 10


@dataclass(frozen=True)
class Connection:
    """A named database connection; the password never appears in ``repr``."""

    name: str
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    options: dict = field(default_factory=dict, repr=False)

    def properties(self) -> dict[str, str]:
        props = {k: str(v) for k, v in self.options.items()}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props

    def redact(self, text: str) -> str:
        """``text`` with the password removed, for error messages."""
        return text.replace(self.password, "***") if self.password else text


class JdbcError(RuntimeError):
    """A database read or write failed; the message carries no credentials."""


def _guard(conn: Connection, fn):
    try:
        return fn()
    except Exception as exc:
        raise JdbcError(conn.redact(f"{conn.name}: {type(exc).__name__}: {exc}")) from None


def read_table(spark: SparkSession, conn: Connection, table: str, fetch_size: int = 10_000) -> DataFrame:
    """The whole table, as a lazy scan."""
    opts = {**conn.properties(), "url": conn.url, "dbtable": table, "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true"}
    return _guard(conn, lambda: spark.read.format("jdbc").options(**opts).load())


def read_query(spark: SparkSession, conn: Connection, query: str, fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` run inside the database."""
    opts = {**conn.properties(), "url": conn.url, "query": query, "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true"}
    return _guard(conn, lambda: spark.read.format("jdbc").options(**opts).load())


def range_options(
    table: str, column: str, lower: int, upper: int, num_partitions: int = DEFAULT_PARTITIONS, condition: str | None = None
) -> dict[str, str]:
    """Reader options for a key-range split extract under an optional condition.

    The condition goes into a derived table, so the database applies it.
    Spark's bounds only shape the ranges: the first and last range are open,
    so no row outside them is lost and none is read twice.
    """
    source = f"(SELECT * FROM {table} WHERE {condition}) src" if condition else table
    return {
        "dbtable": source,
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
    }


def partitioned_options(
    conn: Connection,
    table: str,
    column: str,
    lower: int | None,
    upper: int | None,
    num_partitions: int = DEFAULT_PARTITIONS,
    condition: str | None = None,
) -> dict[str, str]:
    """Full reader options for a split extract; an empty range reads as one range."""
    if lower is None or upper is None:
        lower, upper = 0, 0
    return {
        **conn.properties(),
        "url": conn.url,
        "preferTimestampNTZ": "true",
        **range_options(table, column, int(lower), int(upper), num_partitions, condition),
    }


def read_partitioned(
    spark: SparkSession,
    conn: Connection,
    table: str,
    column: str,
    num_partitions: int = DEFAULT_PARTITIONS,
    condition: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Extract ``table`` in ``num_partitions`` concurrent key ranges of ``column``.

    Missing bounds are found by one ``min``/``max`` query in the database
    under the same condition.
    """
    if lower is None or upper is None:
        where = f" WHERE {condition}" if condition else ""
        row = read_query(spark, conn, f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}{where}").first()
        lower = row["lo"] if lower is None else lower
        upper = row["hi"] if upper is None else upper
    opts = partitioned_options(conn, table, column, lower, upper, num_partitions, condition)
    return _guard(conn, lambda: spark.read.format("jdbc").options(**opts).load())


def write_table(
    df: DataFrame, conn: Connection, table: str, mode: str | None = None, batch_size: int = 10_000, num_partitions: int | None = None
) -> None:
    """Export ``df`` to ``table``; an existing table is an error unless a mode says otherwise."""
    m = save_mode(mode, default="error")
    out = df.coalesce(num_partitions) if num_partitions else df
    opts = {**conn.properties(), "url": conn.url, "dbtable": table, "batchsize": str(batch_size)}
    _guard(conn, lambda: out.write.format("jdbc").mode(m).options(**opts).save())
