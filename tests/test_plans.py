"""Plan properties: keyed work stays keyed, Python runs only Arrow-batched, results ignore partitioning."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import arima, series
from hourcast.plans import jobs, pipelines
from tests.helpers import by_key, hourly


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["hourly_series", "lag_features", "chronological_split", "time_sort", "dedupe_observations", "grid_search", "fit_arima", "jsonl_scan"],
)
def test_keyed_jobs_have_no_single_partition_exchange(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_parquet_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical_plan(jobs.series_end(spark, f"{data_dir}/sf0.001"))
    read_schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read_schemas and all("ID" not in line.split("ReadSchema")[1] for line in read_schemas)


def _walk(seed, n):
    return list(100 + np.cumsum(np.random.default_rng(seed).normal(size=n)))


def test_adding_a_series_changes_no_other_fit(spark):
    one = hourly(spark, {1: _walk(1, 300)})
    two = hourly(spark, {1: _walk(1, 300), 2: _walk(2, 250)})
    a = by_key(arima.holdout_scores(one, arima.GRID), "p", "d", "q")
    b = by_key(arima.holdout_scores(two, arima.GRID).filter(F.col("Junction") == 1), "p", "d", "q")
    assert [r["mae"] for r in a] == pytest.approx([r["mae"] for r in b], abs=1e-9)


def test_repartitioning_input_changes_no_result(spark):
    df = hourly(spark, {1: _walk(3, 200), 2: _walk(4, 220), 3: _walk(5, 90)})
    base = by_key(arima.best_order(arima.holdout_scores(df, arima.GRID)), "Junction")
    shuffled = by_key(arima.best_order(arima.holdout_scores(df.repartition(5).orderBy(F.rand(1)), arima.GRID)), "Junction")
    assert [(r["p"], r["d"], r["q"]) for r in base] == [(r["p"], r["d"], r["q"]) for r in shuffled]
    assert [r["mae"] for r in base] == pytest.approx([r["mae"] for r in shuffled], abs=1e-9)


def test_lags_cross_the_split_but_not_the_warmup(spark):
    df = hourly(spark, {1: list(range(40))})
    frame = arima.model_frame(df, 3)
    rows = {r["pos"]: r for r in frame.collect()}
    assert rows[1]["ys"][1] is None
    assert rows[4]["ys"][3] == rows[1]["ys"][0]
    split = series.chronological_split(df)
    assert split.filter("is_train").count() == 24


@pytest.mark.parametrize("name, merged", [("hourly_series", 0), ("ar_terms", 0), ("regular_series", 0), ("export_quality", 1)])
def test_readings_are_grouped_in_a_set_number_of_parts(spark, data_dir, name, merged):
    # Spark may merge the parts of other exchanges until each core has one, which then grows with the table.
    plan = physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "REPARTITION_BY_NUM" in plan and plan.count("ENSURE_REQUIREMENTS") == merged
    assert "Aggregate" not in plan[plan.rindex("REPARTITION_BY_NUM") :]


@pytest.mark.parametrize(
    "name",
    [
        "seasonal_forecast",
        "regular_series",
        "row_count",
        "ar_residuals",
        "ar_terms",
        "arima_features",
        "attach_forecast",
        "calendar_features",
        "chronological_split",
        "city_hourly_totals",
        "difference",
        "fit_arima",
        "fit_regression",
        "forecast",
        "forecast_intervals",
        "request_coverage",
    ],
)
def test_jobs_on_hourly_series_keep_the_parts_of_a_set_number(spark, data_dir, name, monkeypatch):
    # The memory of a task then depends on spark.sql.shuffle.partitions, not on the number of cores.
    monkeypatch.setattr(arima, "cut_lineage", lambda df: df)  # a plan doesn't show what was written before it
    assert "REPARTITION_BY_NUM" in physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("name, keys, exchanges", [("seasonal_forecast", "Junction, ts", 4), ("city_hourly_totals", "city, ts", 1)])
def test_steps_that_regroup_all_hours_keep_a_set_number_of_parts(spark, data_dir, name, keys, exchanges):
    plan = re.sub(r"#\d+L?", "", physical_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")))
    assert len(re.findall(rf"hashpartitioning\({keys}, \d+\), REPARTITION_BY_NUM", plan)) == exchanges


def test_many_batch_folders_are_listed_in_few_tasks(spark, scratch_dir):
    # The lines are made up for the test.
    line = F.format_string('{"ID": "%d", "DateTime": "2024-01-01 00:00:00", "Junction": 1, "Vehicles": 3}', "id")
    spark.range(60).select(F.col("id").alias("batch"), line.alias("value")).write.partitionBy("batch").text(f"{scratch_dir}/batches")
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        pipelines.ingest_text_and_forecast(spark, f"{scratch_dir}/batches", f"{scratch_dir}/out")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert 1 < max(stage.numTasks for stage in stages if stage) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(name) == before
    assert spark.read.parquet(f"{scratch_dir}/out/accepted").count() == 60
