"""editscape: wiki edit-history and geography analytics on Spark.

The package turns per-edition history dumps, geotag SQL dumps, an IP-block
country table and polygon layers into revision, placement, controversy and
growth tables.  Every function takes and returns Spark DataFrames, so the work
is planned by Catalyst and runs on executors; nothing passes whole through the
Spark driver.

Subpackages:

* ``sources``   - readers and writers of the raw inputs and exports
* ``functions`` - column expressions (names, times, IPs, text, sizes)
* ``operators`` - relational building blocks (revisions, geoip, geotags,
  spatial joins, controversy, rollups, data quality)
* ``plans``     - edition loading, the versioned store and query jobs
* ``streaming`` - Structured Streaming forms of the revision jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
