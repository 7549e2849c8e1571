"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source directory. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from nextshelf.llm.frames import unique_column_name
from nextshelf.llm.jobs import (
    TOXICITY_THRESHOLD,
    packing_manifest,
    train_toxicity_model,
)
from nextshelf.llm.lines import remove_repeated_lines
from nextshelf.llm.near_duplicates import keep_one_per_class
from nextshelf.llm.quality import drop_low_quality
from nextshelf.sources.reader import read_raw_table
from nextshelf.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ones. Keep all documents if there are no labels."""
    return docs.filter(
        train_toxicity_model(spark, docs, sf_dir).score(col("text"))
        < TOXICITY_THRESHOLD
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages and update `n_chars`. Drop documents that lose all their lines."""
    removed_count_col = unique_column_name(docs, "lines_removed")
    deduped_df = remove_repeated_lines(docs, count_as=removed_count_col)
    has_removed_lines = col(removed_count_col) > 0
    deduped_df = deduped_df.withColumn(
        "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    )
    return deduped_df.filter(~has_removed_lines | (col("text") != "")).drop(
        removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one document per near-duplicate group, choosing the lowest id."""
    return keep_one_per_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a training sequence. Null text is treated as empty."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", apply_quality_rules),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_raw_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
