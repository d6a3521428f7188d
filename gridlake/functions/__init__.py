"""Column-level building blocks: each returns a Spark ``Column`` built from built-in functions."""

from gridlake.functions.keys import surrogate_key
from gridlake.functions.metrics import (
    flag_anomaly,
    flag_any_null,
    flag_negative,
    freshness_grade,
    null_if_negative,
    ratio_half_up,
    z_score,
)
from gridlake.functions.status import normalize_status
from gridlake.functions.time import (
    batch_id_from_file,
    batch_id_to_timestamp,
    hours_between,
    utc_date,
    utc_hour,
)

__all__ = [
    "batch_id_from_file", "batch_id_to_timestamp", "flag_anomaly", "flag_any_null",
    "flag_negative", "freshness_grade", "hours_between", "normalize_status",
    "null_if_negative", "ratio_half_up", "surrogate_key", "utc_date", "utc_hour", "z_score",
]
