"""Status normalization."""

from pyspark.sql import Column, functions as F

from gridlake.config import OFFLINE_SPELLINGS, ONLINE_SPELLINGS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(col, _UPPER, _LOWER)


def normalize_status(col: Column | str) -> Column:
    """Map a raw status spelling to 'online', 'offline' or 'unknown'.

    Case of ASCII letters does not matter; nothing is trimmed, so padded
    values, look-alike letters and NULL all become 'unknown'.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = ascii_lower(c)
    return (F.when(folded.isin(*ONLINE_SPELLINGS), F.lit("online"))
            .when(folded.isin(*OFFLINE_SPELLINGS), F.lit("offline"))
            .otherwise(F.lit("unknown")))
