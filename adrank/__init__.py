"""adrank: daily product rankings for advertisers, built on Spark DataFrames.

The package turns two raw event logs (product views and ad impressions/clicks)
plus an allow-list of active advertisers into per-advertiser product rankings
under two models (most viewed, best click-through rate), keeps those rankings
as date-partitioned history, and reports on that history.

Layout:

* ``functions`` -- column expressions (day parsing, cutoffs, CTR formulas).
* ``sources``   -- readers and writers: Parquet/CSV tables, JDBC, history store.
* ``operators`` -- reusable DataFrame steps (cleaning, counting, top-k, ranks).
* ``plans``     -- the public jobs composed from those steps.
* ``streaming`` -- Structured Streaming versions of the daily counts.
* ``jobs``      -- ready-to-run entry points taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
