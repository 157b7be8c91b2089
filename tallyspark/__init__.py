"""tallyspark: batch and streaming reports over retail orders, store lists,
product catalogues, site-visit exports, web access logs, feature vectors and
staff rosters, written as plain Spark DataFrame jobs.

Layout:

* ``functions``  column expressions (tokenising, strict number and date parsing,
  rounding, vector distance) that stay inside Spark's generated code;
* ``sources``    readers that turn raw tables or text files into typed rows, each
  with a matching quarantine of the rows they reject;
* ``operators``  reusable relational building blocks (size-checked lookup joins,
  top-k, trailing means, heavy-hitter summaries, nearest-centroid assignment);
* ``plans``      the reports themselves, as ``DataFrame -> DataFrame`` functions
  plus ``(spark, data_dir)`` jobs that read the named tables;
* ``sinks``      keyed-JSON and fixed-width text report writers and table writers;
* ``streaming``  Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
