"""ridgeline: batch and streaming data jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``sources`` and ``sinks`` read and write files, tables, JDBC databases and
  message streams;
* ``functions`` holds column-level parsers (access logs, web log messages,
  survey XML, flight records, edit events);
* ``operators`` holds DataFrame-to-DataFrame building blocks (cleaning, joins,
  aggregations, windows, dense indexing and clustering);
* ``streaming`` holds Structured Streaming jobs;
* ``plans`` assembles the end-to-end flows (orders, edits, access logs,
  web logs, demographics and cards, flights, tracks) as named queries.
"""

__version__ = "0.1.0"
