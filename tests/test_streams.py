"""Tests that streaming jobs match the batch result despite restarts and out-of-order input."""

from random import Random

import pytest

from nextshelf.errors import FeedChangedError
from nextshelf.plans.refresh.prepare import staging_table
from nextshelf.plans.upkeep import incremental
from nextshelf.sources.scratch import materialize
from nextshelf.streaming import suggestions
from nextshelf.streaming.feeds import open_feed
from nextshelf.streaming.lapse_alerts import stream_lapse_alerts
from nextshelf.streaming.offer_acceptance import stream_offer_acceptance
from nextshelf.streaming.offer_orders import stream_offer_orders
from nextshelf.streaming.suggestions import stream_suggestions
from nextshelf.streaming.weekly_top_ten import (
    late_purchases_table,
    stream_weekly_top_ten,
)
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_definition,
    query_reference_rows,
    get_file_mtimes,
    collect_sorted_rows,
    stopping_before_commit,
    write_table,
)
from tests.test_refresh import TABLES

FEEDS = {
    stream_suggestions: ["order_lines"],
    stream_weekly_top_ten: ["order_lines"],
    stream_offer_acceptance: ["offers"],
    stream_offer_orders: ["offers", "order_headers"],
    stream_lapse_alerts: ["order_headers"],
}


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


@pytest.fixture
def interrupted(spark, source, folder):
    """Return a function that runs a streaming job through a failure and restart.

    The job starts with two files of randomly ordered rows per feed, is interrupted in its second
    micro-batch, and resumes after a third file is added.
    """

    def run_with_restart(job, last_table):
        tables = make_messy_tables(seed=2)
        for name, rows in tables.items():
            Random(0).shuffle(rows)
            if name not in FEEDS[job]:
                write_table(f"{source}/{name}.parquet", name, rows)

        def write_feed_files(part):
            for name in FEEDS[job]:
                write_table(
                    f"{source}/{name}.parquet/{part}.parquet",
                    name,
                    tables[name][part::3],
                )

        write_feed_files(0)
        write_feed_files(1)
        with stopping_before_commit(last_table, skip=1):
            job(spark, source, folder.path)
        write_feed_files(2)
        return job(spark, source, folder.path)

    return run_with_restart


def test_suggestions_match_batch_result_after_restart(interrupted, source, folder):
    assert_matches_definition(
        interrupted(stream_suggestions, "suggestions"), source, "streamed_suggestions"
    )
    assert_matches_definition(
        staging_table(folder).read().drop("first_batch", "last_batch"),
        source,
        "staging",
    )


def test_suggestions_do_not_materialize_staging_rows_for_large_batches(
    interrupted, source, folder, monkeypatch
):
    materialized_columns = set()
    monkeypatch.setattr(incremental, "LARGE_BATCH_ROWS", 0)
    monkeypatch.setattr(
        suggestions,
        "materialize",
        lambda df: materialized_columns.update(df.columns) or materialize(df),
    )
    assert_matches_definition(
        interrupted(stream_suggestions, "suggestions"), source, "streamed_suggestions"
    )
    assert_matches_definition(
        staging_table(folder).read().drop("first_batch", "last_batch"),
        source,
        "staging",
    )
    assert materialized_columns == {"area_id"}


def test_weekly_top_ten_matches_batch_result_after_restart(interrupted, source, folder):
    assert_matches_definition(
        interrupted(stream_weekly_top_ten, "weekly_top_ten"), source, "weekly_top_ten"
    )
    late_filter = "WHERE order_ts IS NULL OR loaded_ts > order_ts + INTERVAL 336 HOURS"
    expected = query_reference_rows(
        source, "purchases", "order_id, product_id", late_filter
    )
    assert collect_sorted_rows(
        late_purchases_table(folder).read(), "order_id", "product_id"
    ) == sorted(expected)


def test_offer_acceptance_matches_batch_result_after_restart(interrupted, source):
    windows = interrupted(stream_offer_acceptance, "acceptance_windows")
    assert_matches_definition(windows, source, "acceptance_windows")


def test_offer_orders_match_batch_result_after_restart(interrupted, source):
    assert_matches_definition(
        interrupted(stream_offer_orders, "offer_matches"), source, "offer_matches"
    )


def test_lapse_alerts_match_batch_result_after_restart(interrupted, source):
    assert_matches_definition(
        interrupted(stream_lapse_alerts, "lapse_alerts"), source, "lapse_alerts"
    )


def test_lapse_alert_is_triggered_by_other_customers_orders_and_retracted_by_late_order(
    spark, source, folder
):
    def ingest_order(order_id, customer_id, order_ts):
        header = {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_ts": order_ts,
        }
        write_table(
            f"{source}/order_headers.parquet/{order_id}.parquet",
            "order_headers",
            [header],
        )
        return collect_sorted_rows(
            stream_lapse_alerts(spark, source, folder.path),
            "customer_id",
            "returned_ts",
        )

    assert ingest_order(1, 1, "2024-01-01") == []
    assert ingest_order(2, 2, "2024-03-31") == []
    assert ingest_order(3, 2, "2024-03-31T00:00:01") == [(1, None)]
    assert ingest_order(4, 1, "2024-02-01") == []


def test_open_feed_rejects_modified_single_file_feed(source, folder):
    write_table(f"{source}/offers.parquet", "offers", [{"offer_id": 1}])
    open_feed(source, "offers", folder)
    open_feed(source, "offers", folder)
    write_table(
        f"{source}/offers.parquet", "offers", [{"offer_id": 1}, {"offer_id": 2}]
    )
    with pytest.raises(FeedChangedError):
        open_feed(source, "offers", folder)


def test_new_order_line_writes_only_affected_area_partition(spark, source, folder):
    for name, rows in TABLES.items():
        write_table(f"{source}/{name}.parquet/0.parquet", name, rows)
    stream_suggestions(spark, source, folder.path)
    mtimes = get_file_mtimes(folder.path)
    write_table(
        f"{source}/order_lines.parquet/1.parquet",
        "order_lines",
        [{"order_id": 104, "product_id": 30}],
    )
    assert_matches_definition(
        stream_suggestions(spark, source, folder.path), source, "streamed_suggestions"
    )
    new_files = [
        file
        for file in get_file_mtimes(folder.path).keys() - mtimes
        if file.suffix == ".parquet"
    ]
    written_partitions = {
        (file.parts[-4], file.parts[-2])
        for file in new_files
        if "counted_orders" not in file.parts
    }
    assert written_partitions == {
        ("staging", "area_id=2"),
        ("suggestions", "area_id=2"),
    }
