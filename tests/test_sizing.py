"""Tests that jobs scale their partition count with input size, even when the session has few shuffle partitions."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextshelf import cli
from nextshelf.operators import windows
from nextshelf.operators.partitions import partition_count
from nextshelf.plans.refresh.prepare import require_current_areas, staging_table
from nextshelf.sources import sizing
from nextshelf.sources.scratch import materialize
from tests.messy import make_messy_tables
from tests.support import stopping_before_commit

JOBS = {job.__name__: job for job in cli.JOBS}
PARTITIONS = 8
SHUFFLED_BYTES, SCANNED_BYTES = sizing.MAX_TASK_BYTES

STAGING_JOBS = [
    "suggest_checks",
    "suggest_prepare",
    "suggest_refresh_from_feeds",
    "suggest_refresh",
    "suggest_release_gate",
    "suggest_logic_rollout",
    "suggest_publish_rollback",
    "suggest_refresh_warehouse",
    "suggest_change_rollout",
    "prepare_with_successors",
]
WHOLE_JOBS = [
    "top_ten_sold_products",
    "suggest_process",
    "suggest_eligible",
    "top_ten_demand_forecast",
    "approx_product_spend_quantiles",
    "area_revenue_bridge",
    "next_order_products",
]


@pytest.fixture
def most_tasks(spark, monkeypatch, request):
    """Yield a function that returns the highest task count of any stage in the test.

    Uses one shuffle partition and lowers the sizing thresholds so that the messy tables count as large.
    """
    tables = make_messy_tables(seed=1)
    line_count = min(len(tables["order_lines"]), len(tables["lineitem"]))
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", line_count // PARTITIONS)
    monkeypatch.setattr(sizing, "MIN_COUNTED_BYTES", 0)
    monkeypatch.setitem(sizing.MAX_TASK_BYTES, SHUFFLED_BYTES, 1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    tracker = spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", request.node.name)

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def nothing_merged(spark):
    """Disable AQE coalescing of shuffle partitions for the test."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_task_count_scales_linearly_with_row_count(spark, most_tasks):
    for task_count in (4, 12):
        df = materialize(spark.range(0, task_count * sizing.ROWS_PER_PARTITION, 1, 1))
        assert materialize(df.distinct()).count() == df.count()
        assert most_tasks() == task_count


def test_sizing_counts_parquet_rows_regardless_of_file_name(
    spark, most_tasks, tmp_path
):
    row_count = PARTITIONS * sizing.ROWS_PER_PARTITION
    pq.write_table(pa.table({"id": range(row_count)}), tmp_path / "000000_0")
    (tmp_path / "more.csv").write_text("-1\n")
    df = spark.read.parquet(f"{tmp_path}/000000_0").union(
        spark.read.csv(f"{tmp_path}/more.csv", "id long")
    )
    assert materialize(df.distinct()).count() == row_count + 1
    assert most_tasks() == PARTITIONS


def test_sizing_keeps_finer_grained_settings_and_restores_config(spark):
    spark.conf.set(SHUFFLED_BYTES, "1k")
    spark.conf.set(SCANNED_BYTES, "1g")
    original_conf = spark.conf.getAll
    original_partitions = partition_count(spark)
    with sizing.small_tasks(spark, original_partitions - 1):
        assert partition_count(spark) == original_partitions
    with sizing.small_tasks(spark, original_partitions + 1):
        assert partition_count(spark) == original_partitions + 1
        assert int(spark.conf.get(SHUFFLED_BYTES)) == 1024
        assert (
            int(spark.conf.get(SCANNED_BYTES)) == sizing.MAX_TASK_BYTES[SCANNED_BYTES]
        )
    assert spark.conf.getAll == original_conf
    spark.conf.unset(SHUFFLED_BYTES)
    spark.conf.unset(SCANNED_BYTES)


def test_skew_threshold_is_at_most_twice_target_partition_size(spark):
    with sizing.small_tasks(spark):
        skew_threshold = spark.conf.get(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
        )
        assert int(skew_threshold) <= 2 * int(spark.conf.get(SHUFFLED_BYTES))


@pytest.mark.parametrize("job", WHOLE_JOBS)
def test_job_partitions_scale_with_sales_size(spark, messy_source, most_tasks, job):
    JOBS[job](spark, messy_source)
    assert most_tasks() >= PARTITIONS


@pytest.mark.parametrize("job", STAGING_JOBS)
def test_staging_partitions_scale_with_sales_size(
    spark, messy_source, folder, most_tasks, job
):
    with stopping_before_commit("staging"):
        JOBS[job](spark, messy_source, folder.path)
    assert most_tasks() >= PARTITIONS
    assert len(list(Path(folder.path).glob("**/staging/*/*.parquet"))) >= PARTITIONS - 1


@pytest.mark.parametrize("job", STAGING_JOBS)
def test_staging_partitions_scale_without_aqe_coalescing(
    spark, messy_source, folder, most_tasks, nothing_merged, job
):
    original_conf = spark.conf.getAll
    with stopping_before_commit("staging"):
        JOBS[job](spark, messy_source, folder.path)
    assert most_tasks() >= PARTITIONS
    assert len(list(Path(folder.path).glob("**/staging/*/*.parquet"))) >= PARTITIONS - 1
    assert spark.conf.getAll == original_conf


def test_stale_area_check_partitions_scale_with_staging_size(
    spark, folder, most_tasks, nothing_broadcast
):
    accounts = spark.range(0, PARTITIONS * sizing.ROWS_PER_PARTITION, 1, 1)
    accounts = accounts.selectExpr("id AS customer_id", "id % 5 AS area_id")
    staging_table(folder).replace(accounts.selectExpr("*", "1L AS product_id"))
    require_current_areas(folder, accounts)
    assert most_tasks() == PARTITIONS


def test_resumed_run_scales_staging_partitions(spark, messy_source, folder, most_tasks):
    for resume in (False, True):
        with stopping_before_commit("staging"):
            JOBS["suggest_refresh"](
                spark, messy_source, folder.path, run_id="stopped", resume=resume
            )
    assert (
        len(list(Path(folder.path).glob("**/staging/version=2/*.parquet")))
        >= PARTITIONS - 1
    )


def test_rollout_scales_staging_partitions_for_adjusted_run(
    spark, messy_source, folder, most_tasks
):
    with stopping_before_commit("staging", skip=1):
        JOBS["suggest_change_rollout"](
            spark, messy_source, folder.path, "sized_rollout"
        )
    file_counts = [
        len(list(run_dir.glob("staging/*/*.parquet")))
        for run_dir in Path(folder.path).glob("runs/*")
    ]
    assert len(file_counts) == 2
    assert min(file_counts) >= PARTITIONS - 1


def test_number_rows_splits_large_group_into_bounded_partitions(
    spark, most_tasks, monkeypatch
):
    monkeypatch.setattr(windows, "MAX_GROUP_ROWS", sizing.ROWS_PER_PARTITION)
    row_count = PARTITIONS * sizing.ROWS_PER_PARTITION
    numbered = windows.number_rows(
        spark.range(0, row_count, 1, 1), [], ["id"], "position"
    ).rows
    assert sorted(map(tuple, numbered.collect())) == [
        (index, index + 1) for index in range(row_count)
    ]
    rows_per_file = numbered.groupBy("_metadata.file_name").count().collect()
    assert max(count for _, count in rows_per_file) <= 2 * sizing.ROWS_PER_PARTITION
