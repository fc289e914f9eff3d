"""Crash-records analytics on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (rankings,
pair counting, string aggregation), ``sources`` (loading and writing
tables), ``plans`` (the analyses and reports), ``streaming`` (Structured
Streaming jobs).  ``runners`` and ``steps`` hold one ``(spark, root)``
function per query.
"""
