"""Incremental staging: the high-water mark, the lookback window and the key upsert.

Staging rows never change date (the key holds the event time), so an
upsert touches only the event dates its source rows fall on. The writer
replaces exactly those date partitions, all in one step, and leaves every other file alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from gridlake.config import LOOKBACK_HOURS
from gridlake.operators.staging import stage_events
from gridlake.schemas import STAGING_CLUSTER, STAGING_COLUMNS, STAGING_SCHEMA
from gridlake.session import materialize
from gridlake.sources.tables import read_table, write_table
from gridlake.sources.versions import publish_version, read_current, write_version

FEW = 100_000  # keys that may be sent to every task
FEW_HASHES = 1_000_000  # hashed keys that may be
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def high_water_mark(df: DataFrame, ts_col: str = "event_timestamp") -> DataFrame:
    """One row: the newest non-NULL time of ``ts_col``, or 1970-01-01 UTC when there is none."""
    epoch = F.timestamp_micros(F.lit(0))
    return df.agg(F.coalesce(F.max(ts_col), epoch).alias("high_water_mark"))


def lookback_cutoff(mark: dt.datetime, hours: float = LOOKBACK_HOURS) -> dt.datetime:
    """The inclusive lower bound of the reprocessing window."""
    return mark - dt.timedelta(hours=hours)


def read_mark(df: DataFrame, ts_col: str = "event_timestamp") -> dt.datetime:
    """Collect the high-water mark as an aware UTC datetime (one value to the driver).

    The value becomes a literal in the next plan, so Parquet row-group and
    partition pruning can use it.
    """
    micros = df.agg(F.max(F.unix_micros(F.col(ts_col))).alias("m")).first()["m"]
    if micros is None:
        return EPOCH
    return EPOCH + dt.timedelta(microseconds=int(micros))


def ts_literal(value: dt.datetime | None):
    """A timestamp literal that is exact in any session time zone; None is the time of the query."""
    if value is None:
        return F.current_timestamp()
    micros = (value - EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(int(micros)))


def reprocess_window(raw: DataFrame, cutoff: dt.datetime, ts_col: str = "timestamp",
                     date_col: str = "event_date") -> DataFrame:
    """Raw rows with event time at or after ``cutoff``; NULL times are excluded.

    A raw table stored by event date brings that date as ``date_col``; filtering
    on it too lets Spark skip whole partitions, which a timestamp filter alone does not.
    """
    out = raw.where(F.col(ts_col) >= ts_literal(cutoff))
    if date_col in raw.columns:
        out = out.where(F.col(date_col) >= F.lit(cutoff.astimezone(dt.timezone.utc).date()))
    return out


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "event_sk") -> DataFrame:
    """Replace target rows that share a key with a source row, insert the rest, delete nothing."""
    return without_keys(target, source, key).unionByName(source)


def without_keys(rows: DataFrame, others: DataFrame, key: str | list[str] = "event_sk", join: str = "merge") -> DataFrame:
    """The rows whose key ``others`` lacks.

    Both sides are shuffled: compressed readings look far smaller to Spark than their keys are in
    memory, so it would broadcast millions of them. If ``others`` is known to be small, ``join`` can be "broadcast".
    """
    keys = [key] if isinstance(key, str) else key
    return rows.join(others.select(*keys).hint(join), keys, "left_anti")


def incremental_source(raw: DataFrame, target: DataFrame,
                       lookback_hours: float = LOOKBACK_HOURS) -> tuple[DataFrame, dt.datetime]:
    """Deduplicated, cleaned raw rows inside the lookback window of ``target``, with the cutoff."""
    cutoff = lookback_cutoff(read_mark(target), lookback_hours)
    return stage_events(reprocess_window(raw, cutoff)), cutoff


def stage_incremental(raw: DataFrame, target: DataFrame,
                      lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """The whole new staging table after one incremental run (no write)."""
    source, _ = incremental_source(raw, target, lookback_hours)
    return merge_upsert(target.select(*STAGING_COLUMNS), source)


def hashed_key(key: str) -> list:
    """96 bits that stand for a key where shuffling the key itself would take several times the room."""
    return [F.xxhash64(key).alias("_hash"), F.hash(key).alias("_hash2")]


def shared_keys(rows: DataFrame, others: DataFrame, key: str = "event_sk") -> DataFrame:
    """Hashes of the keys that both tables have, stored; NULL keys match nothing."""
    hashed = lambda df: df.where(F.col(key).isNotNull()).select(*hashed_key(key))
    return materialize(hashed(rows).join(hashed(others).hint("merge"), ["_hash", "_hash2"], "left_semi"))


def touched_dates(source: DataFrame, date_col: str = "event_date") -> list:
    """Distinct event dates of the upsert source: at most a few days of lookback."""
    return source_summary(source, date_col)["dates"]


def source_summary(source: DataFrame, date_col: str = "event_date",
                   ts_col: str = "event_timestamp") -> dict:
    """The source's distinct dates and newest event time, in one small aggregation."""
    row = source.agg(F.collect_set(F.coalesce(F.col(date_col).cast("string"),
                                              F.lit(""))).alias("dates"),
                     F.max(F.unix_micros(F.col(ts_col))).alias("newest")).first()
    dates = [dt.date.fromisoformat(d) if d else None for d in row["dates"]]
    newest = None if row["newest"] is None else EPOCH + dt.timedelta(microseconds=row["newest"])
    return {"dates": dates, "newest": newest}


def date_filter(dates: list, date_col: str = "event_date"):
    """A predicate selecting the given dates, NULL included when listed."""
    known = [d for d in dates if d is not None]
    cond = F.col(date_col).isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(date_col).isNull()
    return cond


def on_dates(raw: DataFrame, dates: list, ts_col: str = "timestamp") -> DataFrame:
    """Rows whose UTC date is among ``dates`` (None: rows without a time).

    Written as one time range for each run of days, which reaches the scan.
    """
    wanted = F.col(ts_col).isNull() if None in dates else F.lit(False)
    known, day = sorted(d for d in dates if d is not None), dt.timedelta(days=1)
    midnight = lambda date: ts_literal(dt.datetime.combine(date, dt.time(), dt.timezone.utc))
    starts = [d for d in known if d - day not in known]
    ends = [d for d in known if d + day not in known]
    for first, last in zip(starts, ends):
        wanted |= (F.col(ts_col) >= midnight(first)) & (F.col(ts_col) < midnight(last + day))
    return raw.where(wanted)


def upsert_partitions(spark: SparkSession, source: DataFrame, target_path: str,
                      key: str = "event_sk", date_col: str = "event_date", whole_since: dt.datetime | None = None) -> dict:
    """Merge ``source`` into the staging table at ``target_path``, rewriting touched dates only.

    ``source`` comes from ``stage_events`` and is stored once, as part of the new partitions; the
    target's rows of those dates that it does not replace are added, and all of them become
    current together: readers never see some new and some old dates. Returns the touched dates,
    the source's newest event time and, as ``source``, its stored rows. ``whole_since`` is as in ``add_kept_rows``.
    """
    version = write_version(source.select(*STAGING_COLUMNS), target_path, date_col, STAGING_CLUSTER, dealt=True)
    source = read_table(spark, f"{target_path}/{version}", STAGING_SCHEMA)
    summary = source_summary(source, date_col) | {"source": source}
    if not summary["dates"]:
        return summary
    current = read_current(spark, target_path, STAGING_SCHEMA)
    dates = add_kept_rows(current, source, summary["dates"], f"{target_path}/{version}", key, date_col, whole_since)
    publish_version(spark, target_path, version, date_col, dates)
    return summary


def add_kept_rows(current: DataFrame, source: DataFrame, dates: list, path: str, key: str = "event_sk",
                  date_col: str = "event_date", whole_since: dt.datetime | None = None) -> list:
    """Add the rows of ``current`` on the source's ``dates`` that it does not replace to the table at ``path``.

    ``source`` is stored at ``path`` and keeps reading only the files that were there before. Returns the dates
    now complete: with None if rows stored without a date share a key with the source.

    ``whole_since`` says that ``source`` has every key of ``current`` from that event time on, and none before
    it. Then the time alone tells which rows stay, and nothing is shuffled.
    """
    if None not in dates and undated_conflicts(current, source, key, date_col):
        dates = [*dates, None]
    touched = current.where(date_filter(dates, date_col))
    if whole_since is not None and None not in dates:
        kept = touched.where(F.coalesce(F.col("event_timestamp") < ts_literal(whole_since), F.lit(True)))
        write_table(kept.select(*STAGING_COLUMNS), path, [date_col], STAGING_CLUSTER, "append", dealt=True)
        return dates
    if None not in dates:  # then keys can only meet on dates that both sides have
        source = source.where(date_filter(touched_dates(touched, date_col), date_col))
    shared = shared_keys(touched, source, key)
    few = shared.count() <= FEW_HASHES  # then the rows that stay are not shuffled
    if few:
        kept = without_keys(touched.select("*", *hashed_key(key)), shared, shared.columns, "broadcast")
    else:
        kept = without_keys(touched, source, key)
    write_table(kept.select(*STAGING_COLUMNS), path, [date_col], STAGING_CLUSTER, "append", dealt=few)
    return dates


def undated_conflicts(current: DataFrame, source: DataFrame, key: str = "event_sk",
                      date_col: str = "event_date") -> bool:
    """Whether rows of ``current`` stored without an event date share a key with ``source``.

    A key's date follows from its event time, so dated rows can only match
    source rows of their own date; rows stored with a NULL date are the one
    place a key may sit elsewhere. They are few as a rule, and then the source is not shuffled.
    """
    undated = current.where(F.col(date_col).isNull()).select(key)
    few = undated.limit(FEW + 1).count() <= FEW
    return not source.select(key).join(undated.hint("broadcast" if few else "merge"), [key], "left_semi").isEmpty()


def sync_schema(target: DataFrame, model_schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Make ``target`` follow the model's columns: add missing ones as typed NULLs,
    drop extra ones and cast changed types, in model order."""
    present = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for field in model_schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return target.select(*cols)


def schema_changes(stored: T.StructType, model: T.StructType) -> dict[str, list[str]]:
    """Columns added, dropped and retyped between a stored schema and the model's."""
    s = {f.name: f.dataType for f in stored.fields}
    m = {f.name: f.dataType for f in model.fields}
    return {
        "added": [n for n in m if n not in s],
        "dropped": [n for n in s if n not in m],
        "retyped": [n for n in m if n in s and s[n] != m[n]],
    }
