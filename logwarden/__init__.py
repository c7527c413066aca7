"""Security and conversion analytics over web access logs, written as Spark jobs.

The library flags abusive clients with threshold rules (password guessing,
vulnerability scanning, scraping), removes them from business traffic, and
computes shop KPIs, funnels and conversion rates. Operators are functions from
DataFrame to DataFrame built from Spark's own expressions, so the same code runs
on a laptop or a cluster, in batch or inside Structured Streaming.

Layout:

* ``schema`` / ``rules`` - the access-log schema and the detection-rule model.
* ``sources`` - table readers, the broker topic, the CSV or Parquet log lake.
* ``functions`` - column expressions (time buckets, percentages, JSON codecs,
  map coordinates).
* ``operators`` - DataFrame transformations (detection, security view,
  business view, windows, evaluation, ingest checks, sketches, learning).
* ``plans`` - whole jobs that read the tables of a data folder and return the
  result of one query.
* ``streaming`` - Structured Streaming jobs (ingest, live metrics, alerts).
"""

__version__ = "0.1.0"
