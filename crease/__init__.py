"""crease: batch analytics for a T20 cricket league, and data-quality profiling of any table,
built on Spark DataFrames.

* ``crease.sources`` reads the raw files against fixed schemas and stores season-partitioned
  tables;
* ``crease.functions`` holds the column expressions (dates, text fixes, rounding);
* ``crease.operators`` holds the cleaning, the season reports, match statistics, data-quality
  checks, profiles and estimates;
* ``crease.plans`` holds the storing jobs: load a season, publish its reports, refresh, backfill;
* ``crease.streaming`` keeps tables current while deliveries arrive as a stream;
* ``crease.queries`` runs each of them over a folder of raw tables.
"""

__version__ = "0.1.0"
