"""Jobs: each reads the stored tables under a data folder and runs one query.

A job is ``job(spark, data_dir) -> DataFrame``.  The DuckDB check SQL for a
job, where its result can be stated in SQL, sits beside it as a ``.sql``
file named after the job.
"""
