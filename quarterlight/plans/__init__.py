"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the
corresponding job module. The tests compare their results with the job output.
"""
