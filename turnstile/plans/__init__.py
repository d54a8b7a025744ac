"""Ready-to-run jobs.

Each job takes a SparkSession and the folder holding the feed tables (one
Parquet table per feed, named after it) and returns a DataFrame.  Jobs that
load or rewrite tables write under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.

Where a job's result can be stated as plain SQL over the feed tables, the
module holding the job also holds that SQL as a constant ending in
``_SQL``; the test suite runs it on DuckDB and compares.
"""
