"""quayside: batch ETL and analytics jobs on PySpark.

The library lands delimited text extracts, types and validates them, publishes
datasets as Parquet, ORC, text and catalog tables, evaluates per-key child
queries as joins, and copies, moves, compacts and exports datasets, all as
Spark jobs planned by Catalyst.
"""

__version__ = "0.1.0"
