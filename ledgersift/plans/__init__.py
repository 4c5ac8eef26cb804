"""Ready-to-run jobs over a directory of tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write files
also accept an ``output_dir``, which defaults to a temporary directory that exists for the lifetime
of the Spark application.

Where a job can be expressed in plain SQL, a ``*_SQL`` constant next to it holds the equivalent
DuckDB query. The tests run both and compare the results.
"""
