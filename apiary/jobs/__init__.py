"""Named jobs over a folder of Parquet tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the tables it
needs from ``tables_dir`` and returns its result lazily where it can.  Jobs that persist
models, state or stream progress write under the session's ``spark.checkpoint.dir``.
Where a job's result can be stated in plain SQL, the SQL sits beside it as a module
constant (named ``<JOB>_SQL``) and the tests compare the two.
"""
