"""Tests for the refresh and its failure paths, using a six-customer dataset that can be verified by hand."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextshelf.errors import (
    ChecksFailedError,
    MissingTableError,
    RunNotPublishedError,
    RunIdConflictError,
    SourceSchemaError,
    StaleStagingError,
    ViewsInUseError,
)
from nextshelf.operators.diff import diff_runs
from nextshelf.plans.audit.comparison import compare_suggestions
from nextshelf.plans.refresh.checks import check_suggestions, get_failed_checks
from nextshelf.plans.refresh.gate import COMPARISON, decision_journal, release_candidate
from nextshelf.plans.refresh.jobs import (
    suggest_attach,
    suggest_checks,
    suggest_refresh,
    suggest_refresh_warehouse,
    suggest_rollback,
)
from nextshelf.plans.refresh.prepare import (
    PAIR_KEYS,
    stage_revenue,
    staging_table,
    suggest_prepare,
)
from nextshelf.plans.refresh.process import suggest, suggest_process
from nextshelf.plans.refresh.publish import Reporting
from nextshelf.plans.refresh.rollout import suggest_change_rollout
from nextshelf.plans.refresh.runs import CHECKS, STAGING, SUGGESTIONS, RunSettings
from nextshelf.plans.refresh.views import MAP_VIEW, TOP_TEN_VIEW
from nextshelf.plans.upkeep.incremental import suggest_prepare_incremental
from nextshelf.sources.reader import read_sales, read_table
from nextshelf.sources.scratch import materialize
from nextshelf.streaming.suggestions import stream_suggestions
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    query_reference_rows,
    get_file_mtimes,
    collect_sorted_rows,
    stopping_before_commit,
    write_source,
    write_table,
)

ORDERS = [
    (100, 1, "2024-01-10", [(10, 100, 0.1), (10, 50, 0)]),
    (101, 1, "2025-02-10", [(10, 10, 0)]),
    (102, 2, "2024-03-01", [(10, 20, 0), (20, 30, 0)]),
    (103, 3, "2025-01-01", [(30, 30, 0), (40, 500, 0)]),
    (104, 5, "2024-05-01", [(20, 70, 0)]),
    (105, 6, "2024-06-01", [(10, 999, 0)]),
]
TABLES = {
    "order_headers": [
        {"order_id": order, "customer_id": customer, "order_ts": order_ts}
        for order, customer, order_ts, _ in ORDERS
    ],
    "order_lines": [
        {"order_id": order, "product_id": product, "price": price, "discount": discount}
        for order, _, _, lines in ORDERS
        for product, price, discount in lines
    ],
    "accounts": [
        {"customer_id": customer, "area_id": area}
        for customer, area in enumerate([1, 1, 1, 1, 2, None], 1)
    ],
    "products": [
        {"product_id": product, "product_name": f"Item {product}"}
        for product in (10, 20, 30, 40)
    ],
    "areas": [{"area_id": 1, "area_name": "Centre"}],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("source"), **TABLES)


@pytest.fixture(scope="module")
def sales(spark, source):
    return read_sales(spark, source)


@pytest.fixture(scope="module")
def staging(sales):
    return stage_revenue(sales)


def test_process_builds_suggestions_from_prepared_staging(spark, source, folder):
    with pytest.raises(MissingTableError):
        suggest_process(spark, source, folder.path)
    assert collect_sorted_rows(suggest_prepare(spark, source, folder.path)) == [
        (1, 1, 10, 2, 150),
        (2, 1, 10, 1, 20),
        (2, 1, 20, 1, 30),
        (3, 1, 30, 1, 30),
        (3, 1, 40, 1, 500),
        (5, 2, 20, 1, 70),
    ]
    expected_suggestions = {1: [40, 20], 2: [40, 30], 3: [10, 20], 4: [10, 40]}
    buyer_counts = {10: 2, 20: 1, 30: 1, 40: 1}
    assert_rows_equal(
        suggest_process(spark, source, folder.path, list_length=2),
        [
            (
                customer,
                1,
                product,
                buyer_counts[product],
                buyer_counts[product] / 3,
                rank,
            )
            for customer, products in expected_suggestions.items()
            for rank, product in enumerate(products, 1)
        ],
    )


def test_jobs_reject_stale_staging_after_account_area_changes(
    spark, source, tmp_path, folder
):
    suggest_prepare(spark, source, folder.path)
    accounts = [{"customer_id": 1, "area_id": 2}, *TABLES["accounts"][2:]]
    updated_source = write_source(tmp_path / "moved", **TABLES | {"accounts": accounts})
    for job in (suggest_process, suggest_prepare_incremental, stream_suggestions):
        with pytest.raises(StaleStagingError, match="2 accounts"):
            job(spark, updated_source, folder.path)


def test_prepare_start_is_inclusive_and_end_is_exclusive(spark, source):
    staged = suggest_prepare(spark, source, start="2024-03-01", end="2025-01-01")
    assert collect_sorted_rows(staged, *PAIR_KEYS) == [(2, 10), (2, 20), (5, 20)]


def test_failed_prepare_preserves_existing_table(spark, source, folder):
    original_rows = collect_sorted_rows(
        suggest_prepare(spark, source, folder.path, end="2024-02-01")
    )
    with stopping_before_commit("staging"):
        suggest_prepare(spark, source, folder.path)
    assert collect_sorted_rows(staging_table(folder).read()) == original_rows


def test_shorter_list_is_prefix_of_longer_list_regardless_of_partitioning(
    spark, small_source
):
    sales = read_sales(spark, small_source)
    staging = stage_revenue(sales)
    top_four = suggest(
        materialize(staging.repartition(5)), sales.accounts.repartition(3), 4
    )
    assert collect_sorted_rows(
        suggest(staging, sales.accounts, 3)
    ) == collect_sorted_rows(top_four.filter("suggest_rank <= 3"))


def test_compare_suggestions_classifies_changes(sales, staging):
    old = suggest(stage_revenue(sales, end="2025-01-01"), sales.accounts, 2)
    new = suggest(staging, sales.accounts, 2)
    change_counts = compare_suggestions(old, new).groupBy("change_type").count()
    assert collect_sorted_rows(change_counts) == [
        ("added", 4),
        ("changed", 4),
        ("removed", 1),
    ]
    assert set(collect_sorted_rows(compare_suggestions(new, new), "change_type")) == {
        ("same",)
    }


def test_diff_runs_uses_null_safe_equality(spark):
    old = spark.createDataFrame([(1, None), (2, None), (3, None)], "key int, value int")
    new = spark.createDataFrame([(1, None), (2, 0)], "key int, value int")
    changes = collect_sorted_rows(diff_runs(old, new, ["key"]), "key", "change_type")
    assert changes == [(1, "same"), (2, "changed"), (3, "removed")]


@pytest.mark.parametrize(
    "rows, failed",
    [
        ([(1, 20, 1.0, 1), (1, 30, 0.5, 2)], {}),
        ([], {"non_empty": 1}),
        ([(1, 20, 0.5, 1), (1, 20, 0.5, 2)], {"unique_pair": 1}),
        ([(1, 10, 0.5, 1)], {"not_already_bought": 1}),
        ([(9, 20, 0.5, 1), (None, 20, 0.5, 1)], {"known_customer": 2}),
        ([(1, 99, 0.5, 1), (1, None, 0.5, 2)], {"known_product": 2}),
        (
            [(1, 20, 0.0, 1), (2, 30, None, 1), (3, 10, float("nan"), 1)],
            {"score_in_range": 3},
        ),
        (
            [(1, 20, 0.5, 2), (2, 30, 0.5, None), (4, 10, 0.5, 0), (4, 20, 0.5, 2)],
            {"ranks_contiguous": 3},
        ),
        ([(4, 10, 0.5, 1), (4, 20, 0.5, 2), (4, 30, 0.5, 3)], {"ranks_contiguous": 1}),
    ],
)
def test_each_check_detects_its_violations(spark, sales, staging, rows, failed):
    suggestions = spark.createDataFrame(
        rows, "customer_id long, product_id long, score double, suggest_rank int"
    )
    assert (
        get_failed_checks(
            check_suggestions(suggestions, staging, sales.accounts, sales.products, 2)
        )
        == failed
    )


def test_publish_replaces_views_rejects_invalid_runs_and_supports_rollback(
    spark, source, folder
):
    def refresh(run_id, **options):
        return suggest_refresh(
            spark, source, folder.path, "lifecycle", run_id, **options
        )

    def collect_views():
        return [
            collect_sorted_rows(spark.table(f"lifecycle.{view}"))
            for view in (MAP_VIEW, TOP_TEN_VIEW)
        ]

    refresh("first", end="2025-01-01")
    first_views = collect_views()
    assert_matches_definition(refresh("second"), source, "published_map")
    assert_matches_definition(
        spark.table(f"lifecycle.{MAP_VIEW}"), source, "suggestion_map"
    )
    second_views = collect_views()
    assert second_views != first_views

    assert refresh("empty", end="2000-01-01").isEmpty()
    assert get_failed_checks(Reporting(folder).run("empty").read(CHECKS)) == {
        "non_empty": 1
    }
    mtimes = get_file_mtimes(f"{folder.path}/runs")
    with pytest.raises(ChecksFailedError):
        refresh("empty", end="2000-01-01", resume=True, strict=True)
    with pytest.raises(RunIdConflictError):
        refresh("second")
    with pytest.raises(RunIdConflictError):
        refresh("first", resume=True)
    with pytest.raises(RunNotPublishedError):
        suggest_rollback(spark, folder.path, "empty", "lifecycle")
    refresh("first", end="2025-01-01", resume=True)
    assert collect_views() == second_views

    suggest_rollback(spark, folder.path, "first", "lifecycle")
    assert collect_views() == first_views
    assert get_file_mtimes(f"{folder.path}/runs") == mtimes

    other_reporting = Reporting(folder, "another_catalog")
    other_reporting.attach()
    assert collect_sorted_rows(other_reporting.view(TOP_TEN_VIEW)) == first_views[1]


def test_trial_run_does_not_overwrite_views_of_persisted_run(spark, source, folder):
    suggest_refresh(spark, source, folder.path, "in_use")
    with pytest.raises(ViewsInUseError):
        suggest_refresh(spark, source, namespace="in_use", end="2025-01-01")
    assert_matches_definition(
        spark.table(f"in_use.{MAP_VIEW}"), source, "suggestion_map"
    )


def test_interrupted_refresh_resumes_without_recomputation_or_duplicates(
    spark, source, folder
):
    def refresh():
        return suggest_refresh(
            spark, source, folder.path, "restarted", "nightly", resume=True
        )

    run = Reporting(folder).run("nightly")
    with stopping_before_commit(SUGGESTIONS):
        refresh()
    staging_mtimes = get_file_mtimes(run.table(STAGING).folder.path)
    with stopping_before_commit(TOP_TEN_VIEW):
        refresh()
    assert not spark.catalog.databaseExists("restarted")

    assert_matches_definition(refresh(), source, "published_map")
    assert get_file_mtimes(run.table(STAGING).folder.path) == staging_mtimes
    assert collect_sorted_rows(run.contents()) == [
        (1, 5, 730, 11, 4, 4),
        (2, 1, 70, 0, 0, 0),
    ]
    final_mtimes = get_file_mtimes(folder.path)
    refresh()
    suggest_refresh(spark, source, folder.path, "elsewhere", "nightly", resume=True)
    assert_matches_definition(
        spark.table(f"elsewhere.{MAP_VIEW}"), source, "suggestion_map"
    )
    assert_matches_definition(
        suggest_attach(spark.newSession(), folder.path, "attached"),
        source,
        "top_ten_suggested",
    )
    with pytest.raises(RunIdConflictError):
        suggest_refresh(
            spark,
            source,
            folder.path,
            "restarted",
            "nightly",
            resume=True,
            logic="successors",
        )
    assert get_file_mtimes(folder.path) == final_mtimes


@pytest.mark.parametrize(
    "logic, lists",
    [("located_areas", "located_lists"), ("net_of_returns", "kept_lists")],
)
def test_refresh_with_adjusted_logic_is_validated_and_published(
    spark, messy_source, folder, logic, lists
):
    suggest_refresh(spark, messy_source, folder.path, logic, logic=logic, strict=True)
    published = spark.table(f"{logic}.{MAP_VIEW}").select(
        "area_id", "product_id", "suggested_customers"
    )
    assert_rows_equal(
        published,
        query_reference_rows(
            messy_source, lists, "area_id, product_id, count(*)", "GROUP BY ALL"
        ),
    )


def test_release_gate_rejects_run_exceeding_max_dropped_and_logs_decision(
    spark, source, sales, folder
):
    reporting = Reporting(folder, "gated")
    areas = read_table(spark, source, "areas")
    assert release_candidate(
        reporting, reporting.run("all").build(sales, areas), max_dropped=0
    )
    candidate = reporting.run("earlier").build(
        sales, areas, RunSettings(end="2025-01-01")
    )

    assert not release_candidate(reporting, candidate, max_dropped=0.54)
    assert collect_sorted_rows(candidate.read(COMPARISON)) == [(1, 5, 6, 0)]
    assert_matches_definition(reporting.view(MAP_VIEW), source, "suggestion_map")
    assert release_candidate(reporting, candidate, max_dropped=0.55)
    assert reporting.current_run() == candidate
    assert [record["switched"] for record in decision_journal(candidate).records()] == [
        False,
        True,
    ]


def test_failed_rep_pick_checks_are_reported_without_areas_table(spark, tmp_path):
    for name in ("order_lines", "order_headers", "accounts", "products", "rep_picks"):
        write_table(tmp_path / f"{name}.parquet", name, TABLES.get(name, []))
    assert get_failed_checks(suggest_checks(spark, str(tmp_path))) == {"non_empty": 1}


def test_rollout_keeps_original_run_when_adjusted_run_fails(spark, source, folder):
    changes = suggest_change_rollout(
        spark, source, folder.path, "rollout", start="2030-01-01", end=None
    )
    assert changes.count() == 4
    assert collect_sorted_rows(
        changes, "product_id", "old_rank"
    ) == collect_sorted_rows(changes, "product_id", "new_rank")
    assert_matches_definition(
        spark.table(f"rollout.{TOP_TEN_VIEW}"), source, "top_ten_suggested"
    )


def test_rep_picks_are_published_only_if_checks_pass(spark, tmp_path, folder):
    def run_checks(name, product):
        picks = [
            {"customer_id": 1, "product_id": product, "priority": 1, "confidence": 0.5}
        ]
        source = write_source(tmp_path / name, **TABLES, rep_picks=picks)
        return get_failed_checks(suggest_checks(spark, source, folder.path, "picks"))

    assert run_checks("good", 30) == {}
    assert run_checks("bad", 10) == {"not_already_bought": 1}
    assert collect_sorted_rows(spark.table(f"picks.{TOP_TEN_VIEW}"), "product_id") == [
        (30,)
    ]


@pytest.mark.parametrize(
    "job, table, alter",
    [
        (
            suggest_refresh,
            "order_lines",
            lambda arrow_table: arrow_table.drop_columns("discount"),
        ),
        (
            suggest_refresh,
            "areas",
            lambda arrow_table: arrow_table.set_column(0, "area_id", pa.array(["1"])),
        ),
        (
            suggest_refresh_warehouse,
            "part",
            lambda arrow_table: arrow_table.drop_columns("p_name"),
        ),
    ],
)
def test_refresh_fails_before_writing_on_source_schema_mismatch(
    spark, tmp_path, folder, job, table, alter
):
    source = write_source(tmp_path / "source", **TABLES)
    path = f"{source}/{table}.parquet"
    pq.write_table(alter(pq.read_table(path)), path)
    with pytest.raises(SourceSchemaError, match=table):
        job(spark, source, folder.path)
    assert not folder.exists()


def test_refresh_rejects_missing_source_and_unsafe_run_id(spark, source, tmp_path):
    with pytest.raises(SourceSchemaError):
        suggest_refresh(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError):
        suggest_refresh(spark, source, run_id="../elsewhere")
