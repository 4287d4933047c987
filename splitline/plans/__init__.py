"""Jobs that read tables from a data directory, apply operators, and return their main result.

Every job is called as ``job(spark, data_dir)``. Jobs that write output also accept ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB
reference queries for its sibling module, and the tests compare their results with the job output.
"""
