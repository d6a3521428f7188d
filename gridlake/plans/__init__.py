"""Jobs: each reads tables from a folder, runs the operators and returns its result.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``. Jobs that publish tables write them under a fresh
folder of the shared work root (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""
