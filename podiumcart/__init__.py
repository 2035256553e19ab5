"""podiumcart: Spark-native analytics for multi-sport games results and food-ordering purchases.

The library is a set of pure functions from DataFrames to lazy DataFrames, grouped as

* ``sources``   -- declared schemas, table readers, ingest and catalog-table loads,
* ``functions`` -- column expressions shared by the analyses (case-insensitive matching,
  medal labels, decimal ratios, loyalty-point rules, calendar offsets),
* ``operators`` -- reusable relational building blocks (top-k with ties, leaders per group,
  tallies, relational division, as-of and interval joins, skew-safe row numbering, sketches),
* ``plans``     -- the games and commerce analyses, data-quality jobs, reports and incremental merges,
* ``streaming`` -- Structured Streaming versions of the analyses that keep a keyed result
  table current with exactly-once upserts.

Nothing collects rows to the driver; every analysis stays inside built-in Spark expressions.
"""

__version__ = "0.1.0"
