"""Cleaning flags, ratios, z-scores and grades."""

from pyspark.sql import Column, functions as F

from gridlake.config import ANOMALY_Z_THRESHOLD, FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_if_negative(col: Column | str) -> Column:
    """Keep a reading when it is zero or more; a negative reading becomes NULL."""
    c = _c(col)
    return F.when(c >= 0, c)


def flag_negative(col: Column | str) -> Column:
    """True when the raw value is below zero; false for NULL."""
    return F.coalesce(_c(col) < 0, F.lit(False))


def flag_any_null(*cols: Column | str) -> Column:
    """True when any of the raw values is NULL."""
    out = None
    for c in cols:
        term = _c(c).isNull()
        out = term if out is None else (out | term)
    return out


def ratio_half_up(numerator: Column | str, denominator: Column | str, scale: int = 4) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Works on the integer counts, so the rounding is exact for any count (a
    double division first would round 57/800 down). NULL when the denominator
    is zero. Both counts must be non-negative.
    """
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    factor = 10 ** scale
    # round_half_up(f * n / d) == floor((2 * f * n + d) / (2 * d)) in whole numbers
    top = n * F.lit(2 * factor) + d
    bottom = d * F.lit(2)
    whole = (top - F.pmod(top, bottom)) / bottom
    return F.when(d > 0, whole / F.lit(float(factor)))


def z_score(x: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """(x - mean) / stddev, NULL when the deviation is zero or NULL."""
    return F.try_divide(_c(x) - _c(mean), _c(stddev))


def flag_anomaly(z: Column | str, threshold: float = ANOMALY_Z_THRESHOLD) -> Column:
    """abs(z) >= threshold, two-sided and inclusive; false when z is NULL."""
    return F.coalesce(F.abs(_c(z)) >= F.lit(threshold), F.lit(False))


def freshness_grade(age_hours: Column | str, warn_hours: float = FRESHNESS_WARN_HOURS,
                    error_hours: float = FRESHNESS_ERROR_HOURS) -> Column:
    """'pass' up to ``warn_hours``, 'warn' up to ``error_hours``, else 'error' (also when NULL)."""
    a = _c(age_hours)
    return (F.when(a <= warn_hours, F.lit("pass"))
            .when(a <= error_hours, F.lit("warn"))
            .otherwise(F.lit("error")))
