"""Swipe-log analytics for city-pass gates, built on Spark DataFrames.

The package turns the yearly swipe files of a city pass into a clean, keyed
swipes table, remodels it into per-pass and per-attraction records, and
answers the visit questions (daily counts, least-visited attractions, passes
seen at two attractions) as distributed Spark jobs.

Layout:

* ``functions``  - column expressions (date and product parsing, record keys,
  CSV line splitting).
* ``sources``    - readers of the raw inputs and the stored-table layout.
* ``operators``  - reusable DataFrame transformations (validation,
  deduplication, nesting, ties, calendar grids, co-visits).
* ``plans``      - the jobs: load, remodel, questions, re-delivery, export.
* ``streaming``  - continuous ingest with Structured Streaming.
* ``jobs``       - one function per job taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
