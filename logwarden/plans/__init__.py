"""Jobs over a data folder: each reads its tables and returns one result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per name (``access_log.parquet``, ``detection_rules.parquet`` ...).
Where a job has an equivalent in plain SQL, the SQL text sits beside it as a
constant; the tests run that SQL in DuckDB over the same tables and compare.
"""
