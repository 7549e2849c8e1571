"""Entity resolution for duplicate accounts that belong to the same shop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode

from nextshelf.functions.text import normalize_text, phone_digits
from nextshelf.operators.components import connected_components
from nextshelf.sources.reader import read_table
from nextshelf.sources.scratch import materialize


def duplicate_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts by shared phone or tax number, labeling each with its group's lowest ID and size.

    Each account gets an edge only to the lowest customer ID sharing each of its identifiers, which yields the
    same connected components as linking all pairs.
    """
    identifiers = array(phone_digits("phone"), normalize_text("tax_no"))
    match_keys = accounts.select(
        "customer_id", posexplode(identifiers).alias("kind", "number")
    )
    match_keys = match_keys.filter("number IS NOT NULL")
    shared_keys = materialize(
        match_keys.groupBy("kind", "number")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = match_keys.join(shared_keys, ["kind", "number"]).select(
        "customer_id", "first_holder"
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return accounts.join(components, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS master_id",
        "coalesce(size, 1) AS group_size",
    )


def account_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the accounts that share a phone or tax number, directly or transitively.

    Phone numbers are matched on digits only; tax numbers are trimmed and matched case-insensitively. Blank values
    and all-zero phone numbers never match.

    Returns one row per account, with the lowest ID in its group and the group's size.
    """
    return duplicate_groups(read_table(spark, source, "accounts"))
