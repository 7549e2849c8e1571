"""Personalised recommendations from ALS matrix factorisation of customer-product purchases."""

from dataclasses import dataclass, fields
from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, xxhash64

from nextshelf.functions.dates import DateLike
from nextshelf.operators.scoring import recommend_top_items
from nextshelf.operators.windows import number_rows
from nextshelf.plans.refresh.prepare import stage_pairs
from nextshelf.plans.refresh.process import LIST_LENGTH
from nextshelf.sources.folders import Folder
from nextshelf.sources.reader import read_sales
from nextshelf.sources.scratch import materialize, output_folder
from nextshelf.sources.tables import VersionedArtifact

# Tuned on a held-out quarter. A higher rank, or more confidence per purchase (alpha), overfits.
ALS_SETTINGS = {
    "implicitPrefs": True,
    "rank": 12,
    "alpha": 2.0,
    "regParam": 0.02,
    "maxIter": 6,
    "seed": 1,
}
MIN_BLOCKS = 4
PURCHASES_PER_BLOCK = 5_000_000
BUYERS_PER_SHARD = 1_000_000


@dataclass(frozen=True)
class TasteModel:
    """The latent `factors` of every customer and product, and the `purchases` they were trained on.

    ALS requires 32-bit ids, so customers are indexed as `owner` and products as `item`.
    """

    customers: DataFrame
    products: DataFrame
    purchases: DataFrame

    @classmethod
    def train(
        cls, interactions: DataFrame, buyers_per_shard: int = BUYERS_PER_SHARD
    ) -> "TasteModel":
        """Train on all distinct customer-product pairs. `interactions` is scanned several times.

        ALS holds all of an item's buyers in one task, so a product with more than `buyers_per_shard` buyers is
        sharded into several items, each with a random subset of them. Buying any shard means buying the
        product, so the product's score and factors are the sums of its shards' scores and factors.
        """
        customers = number_rows(
            interactions.select("customer_id").distinct(), [], ["customer_id"], "owner"
        ).rows
        products = number_rows(
            interactions.select("product_id").distinct(), [], ["product_id"], "item"
        ).rows
        purchases = interactions.join(products, "product_id").join(
            customers, "customer_id"
        )
        purchases = materialize(purchases.select("owner", "item"))
        if row_count := interactions.count():
            num_blocks = max(MIN_BLOCKS, ceil(row_count / PURCHASES_PER_BLOCK))
            als = ALS(
                userCol="owner",
                numUserBlocks=num_blocks,
                numItemBlocks=num_blocks,
                **ALS_SETTINGS,
            )
            stride = products.count() + 1
            model = als.fit(
                _shard_items(purchases, buyers_per_shard, stride).withColumn(
                    "rating", lit(1.0)
                )
            )
            user_factors = model.userFactors
            item_factors = _sum_shard_factors(model.itemFactors, stride)
        else:
            user_factors = item_factors = interactions.sparkSession.createDataFrame(
                [], "id int, features array<float>"
            )
        return cls(
            customers.join(user_factors.toDF("owner", "factors"), "owner"),
            products.join(item_factors.toDF("item", "factors"), "item"),
            purchases,
        )

    @classmethod
    def load(cls, folder: Folder) -> "TasteModel":
        """Load the latest model version from `folder`."""
        version_folder = VersionedArtifact(folder).current()
        return cls(
            *(
                folder.spark.read.parquet((version_folder / field.name).path)
                for field in fields(cls)
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the model as a new version in `folder`."""

        def write(target: Folder) -> None:
            for field in fields(self):
                getattr(self, field.name).write.parquet((target / field.name).path)

        VersionedArtifact(folder).add(write)

    def suggest(self, list_length: int = LIST_LENGTH) -> DataFrame:
        """Recommend each customer's top-scoring products, excluding those already purchased."""
        return (
            recommend_top_items(
                self.customers, self.products, self.purchases, list_length
            )
            .join(self.customers.drop("factors"), "owner")
            .join(self.products.drop("factors"), "item")
            .selectExpr("customer_id", "rank AS suggest_rank", "product_id", "score")
        )


def _shard_items(purchases: DataFrame, buyers_per_shard: int, stride: int) -> DataFrame:
    """Hash each item's buyers into shards, where shard n gets the id `item + n * stride`."""
    shard_counts = purchases.groupBy("item").agg(
        F.ceil(count("*") / buyers_per_shard).alias("shards")
    )
    sharded_item = col("item") + stride * pmod(xxhash64("owner", "item"), "shards")
    return materialize(
        purchases.join(materialize(shard_counts), "item").select(
            "owner", sharded_item.alias("item")
        )
    )


def _sum_shard_factors(factors: DataFrame, stride: int) -> DataFrame:
    sums = array(
        *(F.sum(col("features")[n]).cast("float") for n in range(ALS_SETTINGS["rank"]))
    )
    return factors.groupBy(col("id") % stride).agg(sums)


def suggest_learned(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: DateLike = "2024-10-01",
    train: bool = True,
    buyers_per_shard: int = BUYERS_PER_SHARD,
) -> DataFrame:
    """Train ALS on orders before `cutoff`, save the model, and generate recommendations from the saved model.

    If `train` is false, the model that a previous run saved in `output` is used. A product with
    more than `buyers_per_shard` buyers is sharded for training, so that no task has to hold them all.

    Returns ten ranked rows per customer in the model, each with a product it has not purchased and its score.
    """
    folder = output_folder(spark, output) / "taste_model"
    if train:
        TasteModel.train(
            stage_pairs(read_sales(spark, source), end=cutoff), buyers_per_shard
        ).save(folder)
    return TasteModel.load(folder).suggest()
