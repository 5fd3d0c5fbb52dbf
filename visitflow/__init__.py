"""visitflow: web-analytics visit logs as Spark jobs.

The library reads broker dumps (Kafka-shaped records), XML visit exports and
JSON log envelopes, turns them into typed visit tables, loads them into an
index target, and builds the audits and reports that analytics teams run on
top of them. Everything is expressed with DataFrames, Spark SQL functions and
Structured Streaming so that Catalyst plans the work and it scales out with
the cluster.

Layout:

- ``schemas``     record layouts (broker record, raw visit XML, visit record)
- ``functions``   column expressions (XML fields, integer rule, URLs, time)
- ``sources``     readers: broker tables and streams, export files, text
- ``operators``   DataFrame -> DataFrame building blocks (parse, dedupe, audit)
- ``sinks``       writers: keyed publish, per-batch documents, index loads
- ``plans``       whole jobs over a folder of tables, one function per report
- ``streaming``   Structured Streaming jobs with checkpoints and state
"""

__version__ = "0.1.0"
