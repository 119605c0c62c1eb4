"""Built-in queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` holds the input tables and is never modified. Queries that persist tables write to an
optional `warehouse_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
