"""Logistic regression over nullable categorical and numeric feature columns."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nextshelf.sources.scratch import materialize

# Feature hashing needs no vocabulary, so it handles categories not seen in training.
NUM_HASHED_FEATURES = 2**15

# L2 penalty relative to the weight of one row: it regularises rare categories and matters less as data grows.
PENALTY = 10.0


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a binary logistic regression on the rows where `label_col` is not null.

    Numeric features should be centred and scaled, as nulls are treated as 0 and all features share one penalty.
    """
    train_df = df.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).dropna(subset="label")
    train_df = materialize(train_df)
    row_count = train_df.count()
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    if not row_count:
        return PipelineModel([hasher])
    regression = LogisticRegression(
        regParam=PENALTY / row_count,
        standardization=False,
        maxIter=30,
        tol=1e-4,
        probabilityCol="chances",
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(train_df))])


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability as `output_col`, or 0.5 if the model had no labelled training rows."""
    scored = model.transform(df)
    probability = (
        1 - vector_to_array("chances")[0] if "chances" in scored.columns else lit(0.5)
    )
    return scored.select(*df.columns, probability.alias(output_col))
