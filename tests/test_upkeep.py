"""Tests that jobs with persisted results are resumable and idempotent."""

import json
from datetime import date, datetime

import pytest

from nextshelf.errors import FeedChangedError
from nextshelf.plans.audit.quality import source_quality_report
from nextshelf.plans.audit.reconciliation import prepare_reconciliation
from nextshelf.plans.refresh.prepare import staging_table
from nextshelf.plans.upkeep import incremental
from nextshelf.plans.upkeep.accounts import accounts_upsert
from nextshelf.plans.upkeep.backfill import snapshot_table, top_ten_backfill
from nextshelf.plans.upkeep.corrections import (
    apply_corrections,
    merged_lines_table,
    order_lines_merge,
)
from nextshelf.plans.upkeep.incremental import suggest_prepare_incremental
from nextshelf.plans.upkeep.nightly import suggest_refresh_from_feeds
from nextshelf.plans.upkeep.sync import suggest_sync_account_moves
from nextshelf.sources.reader import read_table
from nextshelf.sources.tables import Table
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_definition,
    query_reference_rows,
    get_file_mtimes,
    collect_sorted_rows,
    stopping_before_commit,
    write_source,
)


def test_merge_resumes_after_failures_and_ignores_stale_corrections(
    spark, messy_source, folder
):
    with stopping_before_commit("order_lines", skip=1):
        order_lines_merge(spark, messy_source, folder.path)
    assert (
        merged_lines_table(folder).read().count()
        == read_table(spark, messy_source, "order_lines").count()
    )
    with stopping_before_commit("applied_corrections"):
        order_lines_merge(spark, messy_source, folder.path)
    order_lines_merge(spark, messy_source, folder.path)
    mtimes = get_file_mtimes(folder.path)
    apply_corrections(
        read_table(spark, messy_source, "line_corrections").filter(
            "correction_id < 50"
        ),
        folder,
    )
    assert_matches_definition(
        merged_lines_table(folder).read(), messy_source, "corrected_lines"
    )
    assert get_file_mtimes(folder.path) == mtimes


def test_accounts_upsert_can_be_replayed_with_different_batch_cutoffs(
    spark, messy_source, folder
):
    accounts_upsert(spark, messy_source, folder.path)
    replayed = accounts_upsert(spark, messy_source, folder.path, cuts=("2024-01-01",))
    assert_matches_definition(replayed, messy_source, "current_accounts")


def test_incremental_prepare_resumes_after_failed_commit_of_any_table(
    spark, messy_source, folder
):
    for table, skip in (("counted_orders", 1), ("staging", 0), ("waiting_lines", 0)):
        with stopping_before_commit(table, skip):
            suggest_prepare_incremental(spark, messy_source, folder.path)
    resumed = suggest_prepare_incremental(spark, messy_source, folder.path)
    assert_matches_definition(resumed, messy_source, "batched_staging")
    mtimes = get_file_mtimes(folder.path)
    suggest_prepare_incremental(spark, messy_source, folder.path)
    assert get_file_mtimes(folder.path) == mtimes


def test_large_batches_merge_into_single_version_despite_failures(
    spark, messy_source, folder, monkeypatch
):
    monkeypatch.setattr(incremental, "LARGE_BATCH_ROWS", 0)
    for table, skip in (("staging", 1), ("waiting_lines", 0)):
        with stopping_before_commit(table, skip):
            suggest_prepare_incremental(spark, messy_source, folder.path)
    assert_matches_definition(
        suggest_prepare_incremental(spark, messy_source, folder.path),
        messy_source,
        "batched_staging",
    )
    assert len(staging_table(folder).live_folders()) == 1


def test_incremental_prepare_ingests_rows_added_since_last_run(
    spark, messy_source, tmp_path, folder
):
    tables = make_messy_tables(seed=1)
    first_run_ts = datetime(2024, 8, 1)
    for name, arrival_column in (
        ("order_lines", "loaded_ts"),
        ("order_headers", "received_ts"),
    ):
        tables[name] = [
            row for row in tables[name] if row[arrival_column] < first_run_ts
        ]
    suggest_prepare_incremental(
        spark, write_source(tmp_path / "earlier", **tables), folder.path, cuts=()
    )
    staging = suggest_prepare_incremental(spark, messy_source, folder.path, cuts=())
    assert set(collect_sorted_rows(staging, "first_batch", "last_batch")) == {
        (1, 1),
        (1, 2),
        (2, 2),
    }
    assert_matches_definition(
        staging.drop("first_batch", "last_batch"), messy_source, "staging"
    )


def test_incremental_prepare_handles_lagging_feeds_and_partial_loads(
    spark, tmp_path, folder
):
    tables = {
        "accounts": [{"customer_id": 1, "area_id": 1}],
        "products": [{"product_id": 1}],
    }
    lines = tables.setdefault("order_lines", [])
    headers = tables.setdefault("order_headers", [])

    def add_line(order_id, price, time):
        loaded_ts = f"2024-05-01T{time}"
        lines.append(
            {
                "order_id": order_id,
                "product_id": 1,
                "price": price,
                "discount": 0,
                "loaded_ts": loaded_ts,
            }
        )

    def add_header(order_id, time):
        headers.append(
            {
                "order_id": order_id,
                "customer_id": 1,
                "received_ts": f"2024-05-01T{time}",
            }
        )

    def run_prepare():
        source = write_source(tmp_path / f"with_{len(lines)}_lines", **tables)
        return collect_sorted_rows(
            suggest_prepare_incremental(spark, source, folder.path),
            "order_count",
            "revenue",
        )

    add_header(1, "11:30")
    add_line(1, 10, "10:00")
    assert run_prepare() == [(1, 10)]

    # The lines lag behind the headers, and a duplicate line is added to an already ingested load.
    add_line(1, 10, "10:00")
    add_line(1, 100, "11:00")
    add_line(2, 1000, "15:00")
    assert run_prepare() == [(1, 120)]

    # Now the headers lag, and another line is added to the latest load.
    add_header(2, "12:00")
    add_line(2, 1000, "15:00")
    assert run_prepare() == [(2, 2120)]

    add_line(1, 5, "09:00")
    with pytest.raises(FeedChangedError):
        run_prepare()


def test_refresh_from_feeds_matches_refresh_from_updated_tables(
    spark, tmp_path, folder
):
    def make_message(order, customer, product):
        lines = [{"product_id": product, "price": 50}]
        header = {
            "order_id": order,
            "customer_id": customer,
            "order_ts": "2025-01-02T09:00:00",
        }
        return {"message_id": order, "payload": json.dumps(header | {"lines": lines})}

    def query_reference_dicts(definition, *columns):
        return [
            dict(zip(columns, row))
            for row in query_reference_rows(source, definition, ", ".join(columns))
        ]

    # Synthetic messages: order 1 is already booked, order 40 has lines but no header, and order 900 is new.
    tables = make_messy_tables(seed=1)
    unbooked_orders = {40: (81, 3), 900: (80, 4)}
    inbox = [
        make_message(1, 80, 5),
        *(
            make_message(order, *purchase)
            for order, purchase in unbooked_orders.items()
        ),
    ]
    source = write_source(tmp_path / "with_feeds", **tables, order_inbox=inbox)

    tables["accounts"] = query_reference_dicts(
        "current_accounts", "customer_id", "area_id"
    )
    corrected_lines = query_reference_dicts(
        "corrected_lines", "order_id", "product_id", "price", "discount"
    )
    tables["order_lines"] = [
        line for line in corrected_lines if line["order_id"] not in unbooked_orders
    ]
    for order, (customer, product) in unbooked_orders.items():
        tables["order_headers"].append({"order_id": order, "customer_id": customer})
        tables["order_lines"].append(
            {"order_id": order, "product_id": product, "price": 50, "discount": 0}
        )
    updated_source = write_source(tmp_path / "changed", **tables)
    published = suggest_refresh_from_feeds(spark, source, folder.path, "from_feeds")
    assert_matches_definition(published, updated_source, "published_map")


def test_account_move_sync_is_idempotent(spark, messy_source, folder):
    changes = suggest_sync_account_moves(spark, messy_source, folder.path)
    assert set(collect_sorted_rows(changes, "change_type")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert suggest_sync_account_moves(spark, messy_source, folder.path).isEmpty()


def test_backfill_fills_only_missing_dates_and_recomputes_only_requested_dates(
    spark, messy_source, folder
):
    first_path, last_path = (
        snapshot_table(folder, day).folder.path
        for day in (date(2023, 4, 1), date(2025, 1, 1))
    )
    with stopping_before_commit("as_of=2024-01-01"):
        top_ten_backfill(spark, messy_source, folder.path)
    first_mtimes = get_file_mtimes(first_path)
    top_ten_backfill(spark, messy_source, folder.path)
    last_mtimes = get_file_mtimes(last_path)
    top_ten_backfill(spark, messy_source, folder.path, dates=("2025-01-01",), redo=True)
    assert get_file_mtimes(first_path) == first_mtimes
    assert get_file_mtimes(last_path) != last_mtimes
    assert_matches_definition(
        top_ten_backfill(spark, messy_source, folder.path),
        messy_source,
        "top_ten_history",
    )


@pytest.mark.parametrize(
    "job, side_table, key, stored_total, reported_total",
    [
        (
            source_quality_report,
            "offending_rows",
            "rule_name",
            "violations",
            "violations",
        ),
        (
            prepare_reconciliation,
            "dropped_lines",
            "outcome",
            "1",
            "if(outcome = 'kept', 0, line_count)",
        ),
    ],
)
def test_side_table_totals_match_report(
    spark, messy_source, folder, job, side_table, key, stored_total, reported_total
):
    def sum_by_key(df, amount_expr):
        return collect_sorted_rows(
            df.selectExpr(key, f"{amount_expr} AS amount")
            .filter("amount > 0")
            .groupBy(key)
            .sum()
        )

    reported = sum_by_key(job(spark, messy_source, folder.path), reported_total)
    assert len(reported) >= 4
    assert sum_by_key(Table(folder / side_table).read(), stored_total) == reported
