"""Fuzzy matching and entity resolution for customer and product names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.hashing import hash_128
from ordersift.functions.text import is_filled
from ordersift.operators.components import connected_components, star_edges
from ordersift.operators.joins import bucket_mates, lookup_join
from ordersift.operators.ordering import weighted_mode
from ordersift.operators.scratch import materialize
from ordersift.operators.typos import typo_keys


def find_similar_customer_names(orders: DataFrame) -> DataFrame:
    """Return name pairs at edit distance 1 within a country, with each name's order count in that country."""
    counts = orders.groupBy("country", F.col("customer_name").alias("name")).agg(
        F.count("*").alias("rows")
    )
    names = materialize(counts.withColumn("id", hash_128("country", "name"))).rows
    pairs = bucket_mates(
        typo_keys(names, "id", "name", within=["country"]), "typo_key", "id"
    ).distinct()

    def select_names(side: str) -> DataFrame:
        return names.select(
            F.col("id").alias(side),
            F.struct("name", "rows", "country").alias(f"named_{side}"),
        )

    first = F.least("named_a", "named_b")
    second = F.greatest("named_a", "named_b")
    return (
        pairs.join(select_names("a"), "a")
        .join(select_names("b"), "b")
        .select(
            first["country"].alias("country"),
            first["name"].alias("name_a"),
            second["name"].alias("name_b"),
            first["rows"].alias("rows_a"),
            second["rows"].alias("rows_b"),
        )
    )


def link_customer_names(orders: DataFrame) -> DataFrame:
    """Group names linked by shared email addresses, and label each with its group's minimum name and size."""
    name_emails = materialize(
        orders.select(F.col("customer_name").alias("node"), "email").distinct()
    ).rows
    edges = star_edges(name_emails.filter(is_filled(F.col("email"))), "node", "email")
    aggregations = {"group_name": F.min("node"), "group_size": F.count("*")}
    linked = _with_group_summary(
        name_emails.select("node").distinct(), edges, aggregations
    )
    return linked.select(F.col("node").alias("customer_name"), *aggregations)


def group_product_spellings(orders: DataFrame) -> DataFrame:
    """Map each product spelling to the most frequent one among its transitively linked case variants and typos."""
    counts = orders.groupBy("product").agg(F.count("*").alias("product_rows"))
    spellings = materialize(
        counts.withColumn("node", hash_128(F.lower("product")))
    ).rows
    lowercased = spellings.select("node", F.lower("product").alias("text")).distinct()
    edges = star_edges(typo_keys(lowercased, "node", "text"), "node", "typo_key")
    aggregations = {
        "canonical_product": weighted_mode("product", "product_rows"),
        "spellings": F.count("*"),
    }
    return _with_group_summary(spellings, edges, aggregations).select(
        "product", "product_rows", *aggregations
    )


def _with_group_summary(
    df: DataFrame, edges: DataFrame, aggregations: dict[str, Column]
) -> DataFrame:
    """Aggregate rows by the connected component of their ``node`` and join the results back to each row."""
    joined = df.join(connected_components(edges), "node", "left")
    labeled = materialize(joined.withColumn("group", F.coalesce("group", "node"))).rows
    group_stats = labeled.groupBy("group").agg(
        *(aggregate.alias(name) for name, aggregate in aggregations.items())
    )
    return lookup_join(labeled, group_stats, "group", "inner")
