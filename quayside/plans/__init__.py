"""Jobs over the premium landing zone, the ledger and the staff roster.

Each job is a function ``(spark, data_dir)`` that reads the tables stored as
``<data_dir>/<table>.parquet``, does its work as Spark jobs, and returns the
result as a DataFrame (for jobs that write, the written data read back).
"""
