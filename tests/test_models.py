"""Check that the models outperform their baselines on held-out data and handle dirty or missing rows."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from nextshelf.models import tastes
from nextshelf.models.acceptance import offer_acceptance_model
from nextshelf.models.demand import (
    forecast_orders,
    top_ten_demand_forecast,
    volume_forecast,
)
from nextshelf.models.logistic import fit_logistic, with_probability
from nextshelf.models.peer_groups import customer_peer_groups
from nextshelf.models.uplift import offer_uplift_model
from nextshelf.operators import scoring
from nextshelf.sources.tables import Table
from tests.messy import make_messy_tables
from tests.support import (
    assert_rows_equal,
    query_reference_rows,
    run_duckdb_query,
    collect_sorted_rows,
    write_source,
)

MODELS = [
    tastes.suggest_learned,
    offer_acceptance_model,
    top_ten_demand_forecast,
    offer_uplift_model,
]


def get_purchased_pairs(source, condition):
    return set(
        query_reference_rows(
            source,
            "purchases",
            "customer_id, product_id",
            f"WHERE order_ts {condition}",
        )
    )


@pytest.mark.parametrize("buyers_per_shard", [tastes.BUYERS_PER_SHARD, 300])
def test_learned_suggestions_outperform_popularity_baseline(
    spark, medium_source, buyers_per_shard
):
    train_pairs = get_purchased_pairs(medium_source, "< '2024-10-01'")
    holdout_pairs = get_purchased_pairs(medium_source, ">= '2024-10-01'")
    buyer_counts = Counter(product for _, product in train_pairs)
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    customers = {customer for customer, _ in train_pairs}
    baseline_pairs = {
        (customer, product)
        for customer in customers
        for product in [
            product
            for product in ranked_products
            if (customer, product) not in train_pairs
        ][:10]
    }
    suggestions_df = tastes.suggest_learned(
        spark, medium_source, buyers_per_shard=buyers_per_shard
    )
    predicted_pairs = set(
        collect_sorted_rows(suggestions_df, "customer_id", "product_id")
    )
    assert len(predicted_pairs) == 10 * len(customers)
    assert not predicted_pairs & train_pairs
    assert len(predicted_pairs & holdout_pairs) >= 1.4 * len(
        baseline_pairs & holdout_pairs
    )


def test_saved_model_returns_top_unpurchased_products_regardless_of_block_size(
    spark, messy_source, folder, monkeypatch
):
    suggestions_df = tastes.suggest_learned(spark, messy_source, folder.path)
    model = tastes.TasteModel.load(folder / "taste_model")
    train_pairs = get_purchased_pairs(messy_source, "< '2024-10-01'")
    item_factors = dict(collect_sorted_rows(model.products, "product_id", "factors"))
    expected = []
    for customer, user_factors in collect_sorted_rows(
        model.customers, "customer_id", "factors"
    ):
        unpurchased = [
            product
            for product in item_factors
            if (customer, product) not in train_pairs
        ]
        scores = sorted(
            (
                float(np.dot(user_factors, item_factors[product]))
                for product in unpurchased
            ),
            reverse=True,
        )
        expected += [
            (customer, rank, score) for rank, score in enumerate(scores[:10], 1)
        ]
    assert_rows_equal(suggestions_df.drop("product_id"), expected)
    monkeypatch.setattr(scoring, "OWNERS_PER_BLOCK", 16)
    monkeypatch.setattr(scoring, "ITEMS_PER_BLOCK", 20)
    rescored_df = tastes.suggest_learned(spark, "unused", folder.path, train=False)
    assert_rows_equal(rescored_df.drop("product_id"), expected)


@pytest.fixture
def offer_source(tmp_path):
    """Write offers with higher acceptance for visits and top slots, plus duplicates, nulls and an unseen channel."""
    rng, offers = np.random.default_rng(1), []
    for offer_id in range(3000):
        is_visit, slot = offer_id % 2, offer_id % 9 + 1
        offers.append(
            {
                "offer_id": offer_id,
                "customer_id": offer_id % 50,
                "product_id": offer_id % 7,
                "offered_ts": (
                    "2024-09-30T23:59:59" if offer_id < 2000 else "2024-10-01"
                ),
                "channel": "visit" if is_visit else "app",
                "slot": slot if offer_id % 23 else None,
                "accepted": (
                    rng.random() < 0.4 + 0.5 * is_visit - 0.04 * slot
                    if offer_id % 13
                    else None
                ),
            }
        )
    outlier = {
        "offer_id": -1,
        "customer_id": -1,
        "product_id": -1,
        "offered_ts": "2030-01-01",
        "channel": "fax",
    }
    products = [{"product_id": 1, "list_price": 0}, {"product_id": 2, "list_price": -5}]
    return write_source(
        tmp_path, offers=[*offers, *offers[::10], outlier], products=products
    )


@pytest.mark.parametrize("tables", ["offer_source", "medium_source"])
def test_acceptance_model_auc_and_calibration(spark, request, tables):
    source = request.getfixturevalue(tables)
    scored = offer_acceptance_model(spark, source).toPandas()
    _, holdout_offers = run_duckdb_query(
        source, "SELECT DISTINCT offer_id FROM offers WHERE offered_ts >= '2024-10-01'"
    )
    assert sorted(scored.offer_id) == sorted(offer_id for (offer_id,) in holdout_offers)
    assert scored.probability.between(0, 1).all()
    labelled = scored.dropna(subset="accepted").astype({"accepted": bool})
    pos_scores, neg_scores = (
        labelled.probability[labelled.accepted == label].to_numpy()
        for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.75
    assert labelled.probability.mean() == pytest.approx(
        labelled.accepted.mean(), abs=0.05
    )


@pytest.mark.parametrize("answer, chance", [(True, 1.0), (False, 0.0), (None, 0.5)])
def test_logistic_regression_with_single_class_or_null_labels(spark, answer, chance):
    df = spark.createDataFrame(
        [("a", answer), (None, answer)], "kind string, answer boolean"
    )
    scored_df = with_probability(fit_logistic(df, ["kind"], "answer"), df, "chance")
    assert collect_sorted_rows(scored_df, "chance") == [(chance,), (chance,)]


def test_uplift_model_recovers_segment_treatment_effects(spark, tmp_path, folder):
    rng = np.random.default_rng(0)
    effects = {"cafe": 0.3, "hotel": 0.0, "grocery": -0.2}
    accounts = [{"customer_id": i, "segment": list(effects)[i % 3]} for i in range(600)]
    offers = []
    for offer_id in range(18_000):
        customer, channel = offer_id % 600, rng.choice(["app", "visit"])
        acceptance_prob = (
            0.3
            + 0.2 * (channel == "visit")
            + customer % 2 * effects[accounts[customer]["segment"]]
        )
        offers.append(
            {
                "offer_id": offer_id,
                "customer_id": customer,
                "offered_ts": "2024-05-01" if offer_id < 12_000 else "2024-11-01",
                "logic_version": "new" if customer % 2 else "old",
                "channel": channel,
                "accepted": rng.random() < acceptance_prob,
            }
        )
    ranked = offer_uplift_model(
        spark, write_source(tmp_path, accounts=accounts, offers=offers), folder.path
    )
    ranked = collect_sorted_rows(ranked, "switch_rank", "customer_id", "uplift")
    assert [rank for rank, _, _ in ranked] == list(range(1, 601))
    assert {accounts[customer]["segment"] for _, customer, _ in ranked[:200]} == {
        "cafe"
    }
    for _, customer, uplift in ranked:
        assert uplift == pytest.approx(effects[accounts[customer]["segment"]], abs=0.06)
    holdout_lift = dict(
        collect_sorted_rows(
            Table(folder / "uplift_by_wave").read(), "switch_wave", "lift"
        )
    )
    assert holdout_lift[1] > 1.4 and holdout_lift[5] < 0.7


@pytest.mark.parametrize("tables", ["messy_source", "medium_source"])
def test_peer_groups_have_low_inertia_and_correct_centroid_distances(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    category_counts = defaultdict(Counter)
    columns = "DISTINCT customer_id, category, product_id"
    for customer, category, _ in query_reference_rows(
        source, "purchases", columns, "WHERE category IS NOT NULL"
    ):
        category_counts[customer][category] += 1
    customers, product_counts, groups, distances = map(
        np.array, zip(*collect_sorted_rows(customer_peer_groups(spark, source)))
    )
    assert dict(zip(customers, product_counts)) == {
        customer: counts.total() for customer, counts in category_counts.items()
    }
    assert set(groups) <= set(range(8))
    categories = set().union(*category_counts.values())
    profiles = np.array(
        [
            [category_counts[customer][name] for name in categories]
            for customer in customers
        ]
    )
    profiles = profiles / product_counts[:, None]
    centroids = np.array([profiles[groups == group].mean(0) for group in groups])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-9
    )
    assert (distances**2).sum() <= 0.7 * ((profiles - profiles.mean(0)) ** 2).sum()


def test_demand_forecast_outperforms_naive_baseline(spark, medium_source):
    columns = "area_id, product_id, date_trunc('week', order_ts)::DATE, count(DISTINCT order_id)"
    weekly_orders = query_reference_rows(
        medium_source, "purchases", columns, "WHERE order_ts IS NOT NULL GROUP BY ALL"
    )
    actual = Counter({row[:3]: row[3] for row in weekly_orders})
    train_orders = defaultdict(Counter)
    for area, product, week, orders in sorted(weekly_orders):
        if week < date(2024, 9, 30):
            train_orders[area][product] += orders
    forecast = collect_sorted_rows(top_ten_demand_forecast(spark, medium_source))
    series_lengths = Counter(
        (area, product, orders) for area, product, _, orders, _ in forecast
    )
    assert series_lengths == {
        (area, *top): 13
        for area, orders in train_orders.items()
        for top in orders.most_common(10)
    }
    model_sse = sum((actual[row[:3]] - row[4]) ** 2 for row in forecast)
    naive_sse = sum(
        (actual[row[:3]] - actual[*row[:2], date(2024, 9, 23)]) ** 2 for row in forecast
    )
    assert model_sse < 0.8 * naive_sse


def test_constant_demand_forecast_is_exact_despite_duplicates_and_null_timestamps(
    spark, tmp_path
):
    first_week = datetime(2024, 9, 30)
    weekly_orders = {1: 3, 2: 1}
    orders = [
        (product, first_week - timedelta(weeks=lag))
        for lag in range(1, 71)
        for product, count in weekly_orders.items()
        for _ in range(count)
    ]
    orders += [
        (1, None),
        (2, first_week),
        (None, datetime(2024, 9, 29)),
        (99, datetime(2024, 9, 29)),
    ]
    source = write_source(
        tmp_path,
        order_headers=[
            {"order_id": n, "customer_id": 1, "order_ts": ts}
            for n, (_, ts) in enumerate(orders)
        ],
        order_lines=2
        * [
            {"order_id": n, "product_id": product}
            for n, (product, _) in enumerate(orders)
        ],
        accounts=[{"customer_id": 1, "area_id": 7}],
        products=[{"product_id": product} for product in weekly_orders],
    )
    week_starts = [first_week.date() + timedelta(weeks=week) for week in range(13)]
    expected = [
        (7, product, week_start, 70 * count, float(count))
        for product, count in weekly_orders.items()
        for week_start in week_starts
    ]
    assert_rows_equal(top_ten_demand_forecast(spark, source), expected)


def test_volume_forecast_scales_prior_year_seasonality_to_current_level():
    history = [10.0] * 13 + [30.0] * 20 + [20.0] * 32
    assert volume_forecast(np.array(history[::-1]), 13)[3:] == pytest.approx([60] * 10)
    assert volume_forecast(np.array([4.0, 2.0]), 2) == [3, 3]


def test_zero_or_missing_week_does_not_disable_seasonality():
    history = np.array([20.0] * 32 + [30.0] * 20 + [10.0] * 13)
    for incomplete_history in (history[:-1], np.where(np.arange(65) == 55, 0, history)):
        assert volume_forecast(incomplete_history, 13)[3:] == pytest.approx(
            [60] * 10, rel=0.06
        )


def test_oldest_of_three_years_affects_forecast(spark):
    def run_forecast(weeks):
        rows = [
            (1, 1 + (lag > 104), lag, datetime(2024, 9, 30) - timedelta(weeks=lag))
            for lag in range(1, weeks + 1)
        ]
        purchases_df = spark.createDataFrame(
            rows, "area_id long, product_id long, order_id long, order_ts timestamp_ntz"
        )
        return dict(
            collect_sorted_rows(
                forecast_orders(purchases_df, date(2024, 9, 30), 1),
                "product_id",
                "forecast_orders",
            )
        )

    three_year_forecast = run_forecast(156)
    assert (
        three_year_forecast[2] > 0.01 and three_year_forecast[1] < run_forecast(104)[1]
    )
    assert volume_forecast(np.array([1.0] * 104 + [2.0] * 52), 13) != volume_forecast(
        np.ones(156), 13
    )


@pytest.mark.parametrize("model", MODELS)
def test_no_leakage_from_post_cutoff_data(spark, messy_source, tmp_path, model):
    tables = make_messy_tables(seed=1)
    cutoff = datetime(2024, 10, 1)
    for header in tables["order_headers"]:
        if header["order_ts"] is None or header["order_ts"] >= cutoff:
            header["customer_id"] = 1
    for offer in tables["offers"]:
        if offer["offered_ts"] >= cutoff:
            offer["accepted"] = True
    result_df = model(spark, write_source(tmp_path, **tables)).drop("accepted")
    assert_rows_equal(
        result_df, collect_sorted_rows(model(spark, messy_source).drop("accepted"))
    )


@pytest.mark.parametrize("model", [*MODELS, customer_peer_groups])
def test_empty_input_returns_empty_output(spark, empty_source, model):
    assert model(spark, empty_source).isEmpty()
