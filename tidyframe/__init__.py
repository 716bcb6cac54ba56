"""tidyframe: cleaning and workforce analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``functions``  column expressions (text, dates, ids, amounts, tenure)
* ``operators``  DataFrame-to-DataFrame building blocks (ranking, statistics,
  constraints, cleaning, imputation, matching, change feeds)
* ``sources``    table schemas, readers and writers
* ``plans``      named jobs over the retailer's tables, each taking
  ``(spark, data_dir)`` and returning a DataFrame
* ``streaming``  Structured Streaming jobs over the order change feed
"""

__version__ = "0.1.0"
