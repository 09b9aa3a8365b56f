"""orderlens: order-status reporting for freight operators, built on Spark.

The library answers one business question at any scale: which orders of a
set of client companies reached their current status in the last two weeks,
labelled by client and sorted by client and recency.  Around that report it
offers the jobs a data team needs to run it daily: company lookup, table
layout for partition pruning, typing and quarantine of text exports, merges
of new status rows, data-quality checks and streaming upkeep.

Every job is a plain DataFrame plan; Catalyst and the Parquet reader do the
pruning and pushdown.  Sub-packages:

* ``sources``   explicit schemas and readers for the order and company tables
* ``functions`` column expressions: labels, windows, collation, time text
* ``operators`` reusable plan pieces: filters, joins, latest row, numbering
* ``plans``     the batch jobs
* ``streaming`` Structured Streaming forms of the report and the lookup
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
