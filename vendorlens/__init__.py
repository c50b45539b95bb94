"""Procurement and sales analytics on Spark.

The package rolls purchase lines, a price list, store sales and vendor
invoices up into a vendor-by-brand summary with profit, margin and stock
turnover, then profiles that summary and answers business questions about
vendors and brands.  Every operator is a function from DataFrames to a
DataFrame, so the whole chain stays one lazy Spark plan until a caller
writes or collects it.

Subpackages:

* ``sources``   -- reading the raw tables, CSV ingest and table storage
* ``functions`` -- column expressions (guarded division, labels, Student's t)
* ``operators`` -- summary build, quantiles, profiling, ranking, inference
* ``plans``     -- the business analyses and the end-to-end jobs
* ``streaming`` -- Structured Streaming versions of the summary jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
