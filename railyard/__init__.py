"""railyard: railway-timetable analytics on Spark.

Turns captured timetable pages (search forms, search results, train detail
pages) and crawl bookkeeping (journals, shard CSV rows) into clean tables of
stations, routes, fares and stops.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can push filters, prune columns and plan shuffles.

Sub-packages:

* ``sources``   - table readers with declared schemas, CSV publishing and appends
* ``functions`` - column expressions (text normalisation, HTML reduction, charsets)
* ``operators`` - the individual jobs (extraction, planning, dedup, journal, stops,
  graph and timetable analytics)
* ``plans``     - end-to-end jobs composed from operators, with their sinks
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
