"""Entity resolution: cluster the customer accounts that belong to the same person.

Exact and fuzzy matching both take identity records: rows of `customer_id`, `first_name`, `last_name`
and `city_id` from orders or the customer dimension. Accounts with the same name and city are linked,
and matches are transitive. A group of n matching accounts produces n - 1 edges rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    xxhash64,
)

from tallyhouse.functions.names import normalize_name, typo_patterns
from tallyhouse.operators.graph import connected_components, link_by_shared_key
from tallyhouse.operators.skew import over_groups, spread_join
from tallyhouse.scratch import materialize
from tallyhouse.session import shuffle_partitions

MATCH_COLUMNS = ["first_name", "last_name", "city_id"]

# Allows one typo in a full name of at least seven characters.
MIN_SIMILARITY = 0.85


def distinct_identity_records(*tables: DataFrame) -> DataFrame:
    """Union and deduplicate the identity records in `tables`, which must have `customer_id` and `MATCH_COLUMNS`."""
    records = reduce(
        DataFrame.union,
        (table.select("customer_id", *MATCH_COLUMNS) for table in tables),
    )
    return materialize(records.dropna(subset="customer_id").distinct())


def exact_clusters(identity_records: DataFrame) -> DataFrame:
    """Cluster accounts by exact name and city, returning each account with its cluster's smallest id and size."""
    edges = link_by_shared_key(identity_records.dropna(), "customer_id", MATCH_COLUMNS)
    return _build_clusters(identity_records.select("customer_id").distinct(), edges)


def fuzzy_clusters(
    identity_records: DataFrame,
    shared_accounts: Collection[int] = (),
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Cluster like `exact_clusters`, ignoring case, spacing and accents and allowing one typo in either name.

    Spellings that differ by one typo have similarity 1 - 1/n, where n is the combined first and last name
    length of the shorter spelling. They match if this is at least `min_similarity`. `shared_accounts`, such
    as a guest checkout, are flagged `is_shared` and left as singletons to avoid merging unrelated users.
    """
    normalized = identity_records.withColumns(
        {column: normalize_name(column) for column in ("first_name", "last_name")}
    )
    normalized = materialize(normalized.distinct())
    is_shared = col("customer_id").isin(list(shared_accounts))
    accounts = normalized.select("customer_id", is_shared.alias("is_shared")).distinct()
    matchable = normalized.dropna().filter(~is_shared)
    exact_matches = materialize(
        over_groups(
            matchable, MATCH_COLUMNS, keys_like=normalized, parent=F.min("customer_id")
        )
    )
    exact_edges = exact_matches.selectExpr("customer_id AS node", "parent")
    meets_min_similarity = (
        1 - 1 / char_length(concat("first_name", "last_name")) >= min_similarity
    )
    fuzzy_edges = _fuzzy_match_edges(
        exact_matches.filter("customer_id = parent").filter(meets_min_similarity)
    )
    return _build_clusters(accounts, exact_edges.union(fuzzy_edges))


def resolve_customer_ids(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each `customer_id` with its cluster id, so that reports count people rather than accounts."""
    id_mapping = materialize(
        clusters.filter("customer_id != cluster_id").select("customer_id", "cluster_id")
    )
    joined = spread_join(df, id_mapping, ["customer_id"])
    return joined.withColumn("customer_id", coalesce("cluster_id", "customer_id")).drop(
        "cluster_id"
    )


def _fuzzy_match_edges(names: DataFrame) -> DataFrame:
    """Link distinct normalized `names` that match on city and one name part, and differ by one typo in the other."""
    name_parts = names.selectExpr(
        "customer_id",
        """stack(2, xxhash64(city_id, 'last', last_name), first_name,
                    xxhash64(city_id, 'first', first_name), last_name) AS (block, varied)""",
    )
    candidates = over_groups(name_parts, ["block"], names=count("*")).filter(
        "names > 1"
    )
    # Each name explodes into dozens of patterns, so use more partitions than the input size alone would need.
    patterns = (
        materialize(
            candidates.repartition(
                shuffle_partitions(names.sparkSession), "customer_id"
            )
        )
        .withColumn("place", expr("explode(sequence(1, char_length(varied) + 1))"))
        .select(
            "customer_id",
            "block",
            explode(typo_patterns("varied", "place")).alias("pattern"),
        )
    )
    # Names are distinct, so the number sharing a pattern (one window partition) is bounded by the alphabet size.
    parent = (
        F.min("customer_id")
        .over(Window.partitionBy("pattern", "block"))
        .alias("parent")
    )
    hashed = patterns.withColumn("pattern", xxhash64("block", "pattern"))
    return hashed.select(expr("customer_id AS node"), parent).filter("node != parent")


def _build_clusters(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).selectExpr(
        "node AS customer_id", "parent AS cluster_id"
    )
    cluster_id = coalesce("cluster_id", "customer_id")
    members = accounts.join(components, "customer_id", "left").withColumn(
        "cluster_id", cluster_id
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clusters = spread_join(
        members, cluster_sizes, ["cluster_id"], keys_like=components
    ).fillna({"cluster_size": 1})
    return clusters.select(
        "customer_id", "cluster_id", "cluster_size", *accounts.columns[1:]
    )
