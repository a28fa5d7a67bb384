"""Complete jobs: each reads a data folder and returns one report.

Every job takes ``(spark, data_dir, ...)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame. Jobs whose report is also kept as
files have a ``write_*`` companion. Where plain SQL states what a job
returns, the module keeps that SQL next to the job as a constant named
``<JOB>_SQL``, written for DuckDB over views named after the tables, so the
result can be checked independently of Spark.
"""
