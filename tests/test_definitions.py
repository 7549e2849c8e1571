"""Check that every job expressible in SQL returns the same result as its reference query."""

import pytest

from nextshelf.cli import JOBS
from nextshelf.operators import windows
from tests.support import assert_matches_definition

DEFINITIONS = {
    "suggest_refresh": "published_map",
    "suggest_change_rollout": "rollout_changes",
    "suggest_prepare": "staging",
    "suggest_process": "suggestions",
    "suggest_map": "suggestion_map",
    "top_ten_suggested_products": "top_ten_suggested",
    "suggest_publish_rollback": "rollback_steps",
    "suggest_refresh_warehouse": "warehouse_top_ten",
    "suggest_checks": "rep_pick_checks",
    "suggest_diff": "suggestion_changes",
    "suggest_trial_sample": "sampled_lists",
    "source_quality_report": "rule_violations",
    "prepare_reconciliation": "line_outcomes",
    "suggest_backtest": "backtest_scores",
    "suggest_coverage": "area_coverage",
    "offer_conversion": "offer_conversions",
    "offer_version_comparison": "version_comparison",
    "order_lines_merge": "corrected_lines",
    "accounts_upsert": "current_accounts",
    "account_area_history": "area_stretches",
    "suggest_prepare_incremental": "batched_staging",
    "suggest_sync_account_moves": "list_changes",
    "top_ten_backfill": "top_ten_history",
    "suggest_export_files": "exported_lists",
    "suggest_by_segment": "segment_lists",
    "suggest_recent": "recent_lists",
    "suggest_nearby": "nearby_lists",
    "suggest_eligible": "eligible_lists",
    "suggest_with_rep_picks": "merged_lists",
    "suggest_reorder": "due_products",
    "suggest_category_gaps": "missing_categories",
    "suggest_from_similar_products": "similar_product_lists",
    "bought_together_rules": "add_on_rules",
    "next_order_products": "follow_on_products",
    "product_prospects": "best_prospects",
    "top_ten_sold_products": "best_sellers",
    "top_ten_sold_as_of_area": "best_sellers_as_of_area",
    "top_ten_monthly_movers": "monthly_movers",
    "map_customer_pins": "customer_pins",
    "map_cells_top_ten": "cell_top_ten",
    "map_area_lookup": "area_verdicts",
    "map_drilldown_totals": "drilldown_totals",
    "map_product_penetration": "area_penetration",
    "stream_suggestions": "streamed_suggestions",
    "stream_weekly_top_ten": "weekly_top_ten",
    "stream_offer_acceptance": "acceptance_windows",
    "stream_offer_orders": "offer_matches",
    "stream_lapse_alerts": "lapse_alerts",
    "account_duplicate_groups": "duplicate_groups",
    "suggest_within_chain": "chain_lists",
    "prepare_with_successors": "successor_staging",
    "map_trade_clusters": "trade_clusters",
    "frequent_bundles": "bundles",
    "suggest_list_churn": "list_churn",
    "suggest_net_of_returns": "kept_lists",
    "suggest_for_merged_shops": "shop_lists",
    "suggest_by_located_area": "located_lists",
    "map_suggestion_value": "suggestion_value",
    "offer_repeat_response": "repeat_response",
    "area_revenue_bridge": "revenue_causes",
    "offer_lasting_adoption": "reorder_rates",
    "suggest_logic_rollout": "successor_map",
    "suggest_release_gate": "gate_decisions",
}
JOB_BY_NAME = {job.__name__: job for job in JOBS}

# These jobs are always tested on empty tables; the rest only when the thorough tests run.
ALWAYS_ON_EMPTY_TABLES = {
    "suggest_refresh",
    "suggest_checks",
    "suggest_diff",
    "suggest_export_files",
    "suggest_prepare_incremental",
    "order_lines_merge",
    "prepare_reconciliation",
    "area_revenue_bridge",
    "offer_lasting_adoption",
    *(job for job in DEFINITIONS if job.startswith("stream_")),
}


def generate_cases():
    for job in DEFINITIONS:
        yield "messy_source", job
        yield pytest.param("small_source", job, marks=pytest.mark.thorough)
        yield pytest.param(
            "empty_source",
            job,
            marks=() if job in ALWAYS_ON_EMPTY_TABLES else pytest.mark.thorough,
        )


@pytest.mark.parametrize("tables, job", list(generate_cases()))
def test_job_matches_sql_definition(spark, request, tables, job):
    source = request.getfixturevalue(tables)
    assert_matches_definition(JOB_BY_NAME[job](spark, source), source, DEFINITIONS[job])


@pytest.mark.parametrize(
    "job",
    [
        "product_prospects",
        "account_area_history",
        "suggest_process",
        "map_customer_pins",
        "offer_conversion",
        *(
            pytest.param(job, marks=pytest.mark.thorough)
            for job in (
                "suggest_eligible",
                "offer_repeat_response",
                "top_ten_sold_as_of_area",
                "top_ten_monthly_movers",
                "next_order_products",
            )
        ),
    ],
)
def test_large_group_plan_matches_sql_definition(
    spark, messy_source, nothing_broadcast, monkeypatch, job
):
    monkeypatch.setattr(windows, "MAX_GROUP_ROWS", 4)
    assert_matches_definition(
        JOB_BY_NAME[job](spark, messy_source), messy_source, DEFINITIONS[job]
    )
