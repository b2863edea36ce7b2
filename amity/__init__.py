"""amity: friendship-graph analytics on Spark.

The package turns raw friend-list and profile text into typed DataFrames and
answers questions about the graph: which friends two users have in common,
which friend pairs share the most friends, how old a user's friends are on
average, how the graph changes under a feed of friendship events, and more.

Layout:

* ``amity.functions``  - column expressions (id parsing, dates, labels).
* ``amity.sources``    - readers and writers for the line tables and the
  tab-separated report layouts.
* ``amity.operators``  - DataFrame -> DataFrame building blocks (edges,
  common friends, ages, ranking, iterative graph algorithms).
* ``amity.plans``      - end-to-end jobs that take ``(spark, tables_dir)``.
* ``amity.streaming``  - Structured Streaming jobs over the change feed.
"""

__version__ = "0.1.0"
