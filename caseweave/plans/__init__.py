"""Jobs that run on a directory of tables. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

Jobs that write tables or exports also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A module's companion `<module>_sql.py` holds the DuckDB reference queries used by the tests.
"""
