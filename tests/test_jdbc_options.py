"""JDBC connection handling that needs no database: credentials and range options."""

import pytest

from quayside.sources.jdbc import Connection, range_options
from quayside.sinks.files import save_mode


def test_password_is_not_in_repr_and_is_redacted():
    # Made-up credentials for the test.
    conn = Connection("ledger", "jdbc:postgresql://db.example/ledger", "etl", "s3cret-pw")
    assert "s3cret-pw" not in repr(conn)
    assert conn.redact("login failed for etl/s3cret-pw") == "login failed for etl/***"
    assert conn.properties()["password"] == "s3cret-pw"


def test_range_options_apply_condition_inside_the_database():
    opts = range_options("premium_entries", "entry_id", 1, 1_000_000_000, 10, "status = 'posted'")
    assert opts["dbtable"] == "(SELECT * FROM premium_entries WHERE status = 'posted') src"
    assert opts["numPartitions"] == "10" and opts["partitionColumn"] == "entry_id"


def test_database_exports_default_to_error_mode():
    assert save_mode(None, default="error") == "errorifexists"
    with pytest.raises(ValueError):
        save_mode("merge", default="error")


def test_partitioned_options_cover_the_whole_key_range():
    from quayside.sources.jdbc import partitioned_options

    # Made-up connection for the test; no database is contacted.
    conn = Connection("ledger", "jdbc:postgresql://db.example/ledger", "etl", "pw")
    opts = partitioned_options(conn, "premium_entries", "entry_id", 50003, 1000063024, condition="status = 'posted'")
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("50003", "1000063024", "10")
    assert opts["url"] == conn.url and opts["user"] == "etl"
    empty = partitioned_options(conn, "premium_entries", "entry_id", None, None)
    assert (empty["lowerBound"], empty["upperBound"]) == ("0", "0")
