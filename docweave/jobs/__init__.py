"""Named jobs over a folder of input tables.

Each job is a function ``(spark, root) -> DataFrame``: it reads the tables
it needs from ``root`` with their declared schemas and returns the result
of one pipeline step or report.  Jobs that must write (the ingestion run,
image files, indexes) write under a fresh folder in the session's shared
folder (``spark.checkpoint.dir``).
"""
