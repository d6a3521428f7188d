"""Defaults of the daily pipeline, in one place.

These are the thresholds the models and checks bind to; every operator also
takes them as keyword arguments.
"""

# Staging re-reads raw rows whose event time is at or after the staging
# table's newest event time minus this many hours.
LOOKBACK_HOURS = 48

# A device-hour is anomalous when |z| reaches this many standard deviations.
ANOMALY_Z_THRESHOLD = 2.0

# A device-day fails the null-ratio check when its rounded ratio is above this.
MAX_NULL_RATIO = 0.15

# The newest staged event may be at most this many hours older than the run.
RECENCY_HOURS = 6

# Age of the newest raw arrival: pass up to WARN, warn up to ERROR, else error.
FRESHNESS_WARN_HOURS = 6
FRESHNESS_ERROR_HOURS = 12

# Raw status spellings (compared after ASCII lower-casing, without trimming)
# and the normalized value each maps to; anything else is "unknown".
ONLINE_SPELLINGS = ("online", "1", "true")
OFFLINE_SPELLINGS = ("offline", "0", "false")
ACCEPTED_STATUSES = ("online", "offline", "unknown")

# Defect-injection ratios and the late shift, per injected defect.
DUPLICATE_RATIO = 0.03
NULL_METRIC_RATIO = 0.02
NEGATIVE_ENERGY_RATIO = 0.02
LATE_SHIFT_RATIO = 0.05
LATE_SHIFT_HOURS = 6
DEFAULT_SEED = 42

# Batch files are named iot_energy_<yyyyMMddHHmmss>[...].jsonl.
BATCH_FILE_PREFIX = "iot_energy_"
