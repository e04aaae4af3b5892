"""Weighted survey analytics on Spark.

Household survey microdata (person extracts delivered in batches) and published
area-level estimates are read as Spark DataFrames and turned into living
arrangement shares, weighted totals and rates, vintage-to-vintage income
comparisons with margin-of-error significance, inflation adjustment, and
tables ready for charts and maps.

Subpackages:

* ``sources``   -- declared-schema readers, ingest jobs and table writers
* ``functions`` -- column expressions (classification rules, bins, labels, parsing, colours)
* ``operators`` -- DataFrame building blocks (households, weighted shares, vintages, scales)
* ``plans``     -- end-to-end analyses taking ``(spark, root)``
* ``streaming`` -- Structured Streaming versions of the ingest and flagship jobs
"""

__version__ = "0.1.0"
