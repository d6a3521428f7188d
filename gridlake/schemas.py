"""Schemas of the raw feed and of every model, with columns in output order."""

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("ingestion_batch_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("energy_consumption", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

STAGING_SCHEMA = T.StructType([
    T.StructField("event_sk", T.StringType()),
    T.StructField("ingestion_batch_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("energy_consumption_kwh", T.DoubleType()),
    T.StructField("temperature_celsius", T.DoubleType()),
    T.StructField("status_normalized", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("had_negative_energy", T.BooleanType()),
    T.StructField("had_null_metric", T.BooleanType()),
])
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()
STAGING_CLUSTER = ["building_id", "device_id", "status_normalized"]

HOURLY_SCHEMA = T.StructType([
    T.StructField("building_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_hour", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("avg_energy_kwh", T.DoubleType()),
    T.StructField("peak_energy_kwh", T.DoubleType()),
    T.StructField("avg_temperature_celsius", T.DoubleType()),
    T.StructField("events_in_hour", T.LongType()),
])

DAILY_QUALITY_SCHEMA = T.StructType([
    T.StructField("building_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("events_received", T.LongType()),
    T.StructField("invalid_negative_energy_events", T.LongType()),
    T.StructField("null_metric_events", T.LongType()),
    T.StructField("offline_events", T.LongType()),
    T.StructField("null_ratio", T.DoubleType()),
])

KPI_SCHEMA = T.StructType([
    T.StructField("building_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("building_avg_energy_kwh", T.DoubleType()),
    T.StructField("building_peak_energy_kwh", T.DoubleType()),
    T.StructField("building_avg_temperature_celsius", T.DoubleType()),
    T.StructField("total_events", T.LongType()),
    T.StructField("invalid_negative_energy_events", T.LongType()),
    T.StructField("null_metric_events", T.LongType()),
    T.StructField("avg_null_ratio", T.DoubleType()),
    T.StructField("offline_events", T.LongType()),
])

ANOMALY_SCHEMA = T.StructType([
    T.StructField("building_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_hour", T.TimestampType()),
    T.StructField("avg_energy_kwh", T.DoubleType()),
    T.StructField("mean_energy_kwh", T.DoubleType()),
    T.StructField("stddev_energy_kwh", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("building_id", T.StringType()),
    T.StructField("status_normalized", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()

LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
