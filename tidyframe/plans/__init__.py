"""Named jobs over the retailer's tables.

Every job takes ``(spark, data_dir)`` plus optional keyword parameters and
returns a DataFrame.  Jobs that produce tables also write them, to a folder the
caller names or, by default, to a new run folder under the session's shared
checkpoint folder.  Where a job's result can be stated in plain SQL, that SQL
sits beside it as a module constant ending in ``_SQL``; the test suite runs it
in DuckDB over the same files and compares.
"""
