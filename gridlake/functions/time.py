"""Time helpers that work on epoch microseconds, so they hold in any session time zone."""

from pyspark.sql import Column, functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in fractional hours; NULL when either side is NULL."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_HOUR))


def minus_hours(ts: Column | str, hours: float) -> Column:
    """Timestamp moved back by a number of hours."""
    return F.timestamp_micros(F.unix_micros(_c(ts)) - F.lit(int(hours * MICROS_PER_HOUR)))


def batch_id_to_timestamp(batch_id: Column | str) -> Column:
    """A 'yyyyMMddHHmmss' batch id read as a UTC timestamp (NULL when malformed)."""
    b = _c(batch_id)
    text = F.concat(F.substring(b, 1, 4), F.lit("-"), F.substring(b, 5, 2), F.lit("-"),
                    F.substring(b, 7, 2), F.lit(" "), F.substring(b, 9, 2), F.lit(":"),
                    F.substring(b, 11, 2), F.lit(":"), F.substring(b, 13, 2), F.lit("Z"))
    return F.when(b.rlike("^[0-9]{14}$"), F.try_to_timestamp(text))


def batch_id_from_file(source_file: Column | str, prefix: str = "iot_energy_") -> Column:
    """The 14 digits that follow the batch-file prefix in a file name ('' when absent)."""
    return F.regexp_extract(_c(source_file), "^" + prefix + "([0-9]{14})", 1)
