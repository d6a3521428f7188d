"""Large tables are shuffled and stored no more often than the work needs, judged by Spark's plans."""

import os
import re

from pyspark.sql import functions as F

from gridlake.functions.time import utc_hour
from gridlake.operators import profiling
from gridlake.operators.checks import count_repeated
from gridlake.operators.staging import stage_events
from gridlake.plans.staging import incremental_full_diff
from gridlake.plans.usage import monthly_energy_use
from gridlake.schemas import STAGING_CLUSTER
from gridlake.session import Workspace
from gridlake.sources.jsonl import read_jsonl, write_jsonl
from gridlake.sources.tables import TableFolder, lay_out


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_is_sorted_once_and_stored_without_a_second_shuffle(spark, sf001):
    staged = stage_events(TableFolder(spark, sf001).meter_readings())
    plan = plan_of(lay_out(staged, ["event_date"], STAGING_CLUSTER, dealt=True))
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_readings_of_a_device_hour_are_staged_in_one_task(spark, sf001):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        staged = stage_events(TableFolder(spark, sf001).meter_readings()).withColumn("task", F.spark_partition_id())
        hours = staged.groupBy("device_id", utc_hour("event_timestamp")).agg(F.count_distinct("task").alias("tasks"))
        assert hours.agg(F.max("tasks")).first()[0] == 1
        assert staged.select("task").distinct().count() > 1
    finally:
        spark.conf.set(coalesce, before)


def test_repeated_keys_are_counted_without_shuffling_them(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("c",), ("c",), (None,), (None,)], "key string")
    found = count_repeated(rows, "key")
    assert found.first()["failures"] == 2
    assert "hashpartitioning(key" not in plan_of(found)


def test_comparison_of_staging_tables_shuffles_no_file_names(spark, sf001):
    plan = incremental_full_diff(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join FullOuter" in plan
    assert not re.search(r"source_file#\d+ AS", plan)  # under a name of its own it would be part of the join


def test_monthly_report_deduplicates_readings_once(spark, sf001):
    assert "row_number" not in plan_of(monthly_energy_use(spark, sf001))


def test_ids_are_dealt_before_they_are_grouped(spark, sf001):
    plan = plan_of(profiling.shifted_event_ids(TableFolder(spark, sf001).meter_readings()))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_exported_lines_are_compressed_and_read_back(spark, sf001):
    raw, path = TableFolder(spark, sf001).meter_readings(), Workspace(spark, "test_export").path("lines")
    write_jsonl(raw, path)
    local = path.removeprefix("file:")
    assert {name.rsplit(".", 1)[1] for name in os.listdir(local) if name.startswith("part-")} == {"gz"}
    assert read_jsonl(spark, path).exceptAll(raw).isEmpty()
