"""Predefined jobs over a folder of exam tables, each a function of ``(spark, data_dir)``.

Jobs that write reports take an optional ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder holds DuckDB reference SQL for jobs with exact results.
"""
