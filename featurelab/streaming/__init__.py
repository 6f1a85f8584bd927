"""Structured Streaming jobs.

No job sets a watermark: late data is never dropped, and results are independent of arrival order
and batch size. Every job can be restarted without data loss or double counting.

Jobs take a stream and a `StreamRun`. The accompanying queries take `(spark, data_dir)`, stream all
available data from a table in that directory, and return the job's output. If a job stores partial
aggregates, its `read_` function returns the final values from the output directory, even while the
job is running.
"""
