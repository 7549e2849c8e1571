"""Predict the probability that a customer accepts an offer."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from nextshelf.functions.dates import DateLike, in_time_range
from nextshelf.functions.text import normalize_text
from nextshelf.models.logistic import fit_logistic, with_probability
from nextshelf.sources.reader import read_tables
from nextshelf.sources.scratch import output_folder
from nextshelf.sources.tables import VersionedArtifact

# Numeric features are centred on a typical value and scaled to roughly unit variance, so nulls count as typical.
FEATURES = {
    "offer_channel": "channel",
    "offer_logic": "logic_version",
    "offer_slot": "(double(slot) - 5) / 3",
    "offer_discount": "(double(discount) - 0.05) / 0.05",
    "account_segment": "segment",
    "segment_and_logic": "concat(segment, '/', logic_version)",
    "account_age": "(datediff(date(offered_ts), opened_on) - 1800) / 1200",
    "product_category": "category",
    "segment_and_category": "concat(segment, '/', category)",
    "product_price": "log(list_price) - 4",
}


def with_features(
    offers: DataFrame, accounts: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate offers and compute `FEATURES`, using only information available at offer time."""
    accounts = accounts.select(
        "customer_id", normalize_text("segment").alias("segment"), "opened_on"
    )
    return (
        offers.drop("received_ts")
        .distinct()
        .join(accounts, "customer_id", "left")
        .join(
            products.select("product_id", "category", "list_price"),
            "product_id",
            "left",
        )
        .selectExpr(
            "offer_id",
            "customer_id",
            "product_id",
            "accepted",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def offer_acceptance_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: DateLike = "2024-10-01",
    train: bool = True,
) -> DataFrame:
    """Train on offers before `cutoff`, save the model, and score later offers with the saved model.

    If `train` is false, offers are scored with the model that a previous run saved in `output`.

    Returns one row per offer from `cutoff` on, including offers with missing values, with its label and predicted
    acceptance probability. The label is passed through for evaluation only and is not used in scoring.
    """
    offers, accounts, products = read_tables(
        spark, source, "offers", "accounts", "products"
    )
    artifact = VersionedArtifact(output_folder(spark, output) / "acceptance_model")
    if train:
        train_df = with_features(
            offers.filter(in_time_range("offered_ts", end=cutoff)), accounts, products
        )
        artifact.add(
            lambda target: fit_logistic(train_df, FEATURES, "accepted").save(
                target.path
            )
        )
    holdout_df = with_features(
        offers.filter(in_time_range("offered_ts", start=cutoff)), accounts, products
    )
    model = PipelineModel.load(artifact.current().path)
    return with_probability(model, holdout_df, "probability").drop(*FEATURES)
