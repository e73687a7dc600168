"""logweave: Spark-native analytics for advertising, click, web, CDN, shop and top-up logs.

The library is a set of plain functions from DataFrames (and Columns) to DataFrames:

* ``logweave.sources``   -- reading raw text logs and tables, writing results (files, JDBC, catalog).
* ``logweave.functions`` -- Column expressions: lenient number parsing, blank tests, geohash,
  IPv4 numbers, JSON fields, tokenisers.
* ``logweave.operators`` -- the jobs themselves: funnel reports, audience tags, identity graph,
  rankings, CDN/web/shop/top-up reports, document tables and search.
* ``logweave.streaming`` -- Structured Streaming versions of the running, per-batch and windowed counts.
* ``logweave.plans``     -- ready-made queries over a folder of input tables, one function per report.

Everything runs as DataFrame plans so Catalyst can prune columns, push filters into the
Parquet scan and choose join strategies; no operator collects fact data to the driver.
"""

__version__ = "0.1.0"
