"""End-to-end jobs.  Each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write folders put them under a fresh run folder inside the cluster's
shared ``spark.checkpoint.dir`` unless an output folder is given.
"""
