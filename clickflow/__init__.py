"""Clickstream analytics for an online shop, written as Spark DataFrame jobs.

The package turns a raw action log (one row per search, click, order or
payment) and its user and product dimensions into the shop's reports:
session statistics for a user cohort, hour-stratified session samples, the
most popular categories and products with their most active sessions, and
page-to-page conversion along a page flow.  Every operator is a function
from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans
partial aggregation; I/O lives only in :mod:`clickflow.sources`.

Layout:

* :mod:`clickflow.functions` - column expressions (time parsing, id lists,
  buckets, rounding, keyword normalisation, packed records).
* :mod:`clickflow.sources` - typed readers, partition-aware sinks, JDBC.
* :mod:`clickflow.operators` - the table-level jobs.
* :mod:`clickflow.plans` - task parameters and the stored-run jobs that
  chain operators with their sinks.
* :mod:`clickflow.streaming` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
