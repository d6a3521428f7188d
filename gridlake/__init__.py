"""gridlake: smart-building meter telemetry on Spark.

Lands raw JSON-lines meter readings, stages them (deduplicated, cleaned and
upserted inside a two-day lookback), rolls them up into hourly device metrics,
daily building KPIs and z-score anomalies, keeps a type-2 history of device
status and runs the data checks of a daily run. Every operator is a function
from DataFrames to a DataFrame built on Spark's own operators; the jobs in
``gridlake.plans`` and ``gridlake.streaming`` tie them to tables on storage.
"""

__version__ = "0.1.0"
