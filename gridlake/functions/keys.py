"""Deterministic surrogate keys."""

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

NULL_TOKEN = "<null>"
SEPARATOR = "|"


def _key_part(col: Column, data_type: T.DataType | None) -> Column:
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.unix_micros(col.cast("timestamp")).cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def surrogate_key(*cols: Column | str, types: list[T.DataType | None] | None = None) -> Column:
    """Lower-case MD5 hex of the parts joined by '|', each NULL written '<null>'.

    Timestamps enter as whole epoch microseconds, so the key does not depend
    on the session time zone. Pass ``types`` for Column arguments that are
    timestamps; string column names are looked up by the caller.
    """
    parts = []
    for i, c in enumerate(cols):
        column = F.col(c) if isinstance(c, str) else c
        data_type = types[i] if types else None
        parts.append(_key_part(column, data_type))
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def event_key(event_id: str = "event_id", device_id: str = "device_id",
              ts: str = "timestamp") -> Column:
    """The staging key of a reading: event id, device id and event time."""
    return surrogate_key(event_id, device_id, F.col(ts),
                         types=[None, None, T.TimestampType()])
