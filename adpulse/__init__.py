"""adpulse: batch and streaming analytics over advertising logs, on Spark.

The library reads daily advertising logs (raw TAB-separated lines or an
already parsed table), cleans and classifies the events, and builds the
reports an ad team asks for: impressions, clicks and click rate per day,
terminal type, advertiser and area; area reports joined with user counts and
area names; rankings; word counts; and continuously maintained versions of
the same reports.

Every operator is a ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so Catalyst can prune columns, push filters into the scan
and plan partial aggregation, and no row crosses into Python.

Layout:

* ``adpulse.functions`` - column expressions (line splitting, strict integer
  parsing, click rate, terminal types, text rendering).
* ``adpulse.sources`` - readers for tables, raw log text and report files.
* ``adpulse.sinks`` - text and table writers with overwrite guards.
* ``adpulse.operators`` - filters, aggregations, joins, orderings, checks.
* ``adpulse.plans`` - complete jobs that read a data folder and return a report.
* ``adpulse.streaming`` - Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
