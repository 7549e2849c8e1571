"""Estimate each customer's uplift in offer acceptance from the new recommendation logic over the old.

Customers were assigned to one logic version, so the difference between similar customers is the treatment
effect. A single logistic regression predicts acceptance from account features, their interactions with the
treatment, and offer features. The offer features serve only to reduce variance; each account is scored for
a typical offer under both logic versions.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when

from nextshelf.functions.dates import DateLike, days_until, in_time_range
from nextshelf.functions.text import normalize_text
from nextshelf.models.logistic import fit_logistic, with_probability
from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import PAIR_KEYS, get_order_lines_between
from nextshelf.plans.reports.offers import (
    compare_versions,
    get_experiment_responses,
    compute_customer_acceptance,
)
from nextshelf.sources.reader import Sales, read_sales, read_table
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import Table, VersionedArtifact

# Account features are fixed before treatment assignment. Purchases are not, so they are excluded.
ACCOUNT_FEATURES = ("segment", "account_age", "is_branch")
OFFER_FEATURES = (
    "channel",
    "category",
    "bought_before",
    "offer_slot",
    "offer_discount",
)
FEATURES = (
    *OFFER_FEATURES,
    *ACCOUNT_FEATURES,
    "is_new",
    *(f"new_{feature}" for feature in ACCOUNT_FEATURES),
)

# Number of equal-sized rollout waves. Accounts with the highest uplift are switched first.
ROLLOUT_WAVES = 5


def build_account_features(accounts: DataFrame, as_of: DateLike) -> DataFrame:
    """Build the features that the treatment effect may depend on. Account age is roughly standardised."""
    return accounts.select(
        "customer_id",
        normalize_text("segment").alias("segment"),
        ((days_until("opened_on", as_of) - 1800) / 1200).alias("account_age"),
        expr("double(parent_id IS NOT NULL) AS is_branch"),
    )


def build_experiment_offers(responses: DataFrame, sales: Sales) -> DataFrame:
    """Build offer features for the `responses` of customers exposed to only one logic version."""
    order_lines = get_order_lines_between(sales.lines, sales.headers)
    first_orders = order_lines.groupBy(*PAIR_KEYS).agg(
        F.min("order_ts").alias("first_order_ts")
    )
    return (
        responses.join(
            materialize(compute_customer_acceptance(responses)), "customer_id", "semi"
        )
        .join(materialize(first_orders), PAIR_KEYS, "left")
        .join(sales.products.select("product_id", "category"), "product_id", "left")
        .selectExpr(
            "customer_id",
            "accepted",
            "logic_version",
            "channel",
            "category",
            "coalesce(first_order_ts < offered_ts, false) AS bought_before",
            "(double(slot) - 5) / 3 AS offer_slot",
            "(double(discount) - 0.05) / 0.05 AS offer_discount",
        )
    )


def train_uplift(offers: DataFrame, account_features: DataFrame) -> PipelineModel:
    """Fit an acceptance model for both logic versions on the output of `build_experiment_offers`."""
    train_df = _with_treatment(
        offers.join(account_features, "customer_id"), col("logic_version") == "new"
    )
    return fit_logistic(train_df, FEATURES, "accepted")


def score_uplift(model: PipelineModel, account_features: DataFrame) -> DataFrame:
    """Predict each account's probability of accepting a typical offer under each logic, and the `uplift`."""
    df = account_features.withColumns(
        {name: lit(None).cast("double") for name in OFFER_FEATURES}
    )
    for name, is_treated in (("old_probability", False), ("new_probability", True)):
        df = with_probability(model, _with_treatment(df, lit(is_treated)), name)
    return df.selectExpr(
        "customer_id",
        "old_probability",
        "new_probability",
        "new_probability - old_probability AS uplift",
    )


def assign_rollout_waves(scored: DataFrame) -> DataFrame:
    """Add each account's `switch_rank` by descending uplift and the corresponding `switch_wave`."""
    ranked = number_rows(scored, [], [desc("uplift"), "customer_id"], "switch_rank")
    wave = expr(
        f"int(({ROLLOUT_WAVES} * (switch_rank - 1)) div {max(ranked.total, 1)} + 1)"
    )
    return ranked.rows.withColumn("switch_wave", wave)


def offer_uplift_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: DateLike = "2024-10-01",
    train: bool = True,
) -> DataFrame:
    """Train an uplift model on offers before `cutoff` to prioritise accounts for the rollout of the new logic.

    Later offers are the holdout set: the saved table `uplift_by_wave` reports each wave's observed acceptance
    under both logic versions. If `train` is false, the model that a previous run saved is used.

    Returns one row per account: its acceptance probability under each logic, its uplift, rank and wave.
    """
    sales = read_sales(spark, source)
    folder = output_folder(spark, output)
    responses = materialize(
        get_experiment_responses(
            read_table(spark, source, "offers").drop("received_ts")
        )
    )
    account_features = build_account_features(sales.accounts, cutoff)
    artifact = VersionedArtifact(folder / "uplift_model")
    if train:
        train_df = build_experiment_offers(
            responses.filter(in_time_range("offered_ts", end=cutoff)), sales
        )
        artifact.add(
            lambda target: train_uplift(train_df, account_features).save(target.path)
        )
    ranked = assign_rollout_waves(
        score_uplift(PipelineModel.load(artifact.current().path), account_features)
    )
    holdout_df = compute_customer_acceptance(
        responses.filter(in_time_range("offered_ts", start=cutoff))
    ).join(ranked, "customer_id")
    Table(folder / "uplift_by_wave").replace(
        compare_versions(holdout_df, "switch_wave")
    )
    return ranked


def _with_treatment(df: DataFrame, is_treated: Column) -> DataFrame:
    interaction_terms = {
        f"new_{feature}": when(is_treated, col(feature)) for feature in ACCOUNT_FEATURES
    }
    return df.withColumns({"is_new": is_treated.cast("double"), **interaction_terms})
