"""Batch jobs and reports, composed from the operators and models.

Jobs take their inputs and output locations as arguments. Queries take `(spark, data_dir)`, read
the tables in that directory and write any output to a new directory under
`spark.checkpoint.dir`. Each package's `sql` module provides DuckDB SQL reference implementations
of the exact (non-approximate) queries, which the tests compare against.
"""
