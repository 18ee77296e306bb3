"""Predefined queries: each takes `(spark, data_dir)` and runs one job over the tables in that directory.

Queries that write output use a new directory under `spark.checkpoint.dir`. Each module has a companion `_sql`
module with equivalent DuckDB SQL wherever SQL can express the result; the tests compare the two.
"""
