"""Recommendations of unpurchased items, based on what similar customers buy.

Customers are clustered into a fixed number of segments (the `taste` column), each a probability
distribution over items (a mixture of multinomials, fitted by hard expectation-maximization). A
customer's recommendations are their segment's top-ranked items that they have not purchased. This
is exact under the model and requires neither item pairs nor a score for every customer-item pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from tallyhouse.models.store import read_model_table
from tallyhouse.operators.ordered import scan, scan_in_ranges, preceding_sum
from tallyhouse.operators.skew import spread_join
from tallyhouse.schemas import Table
from tallyhouse.scratch import materialize
from tallyhouse.warehouse import Warehouse

NUM_SEGMENTS = 24
# Pseudo-purchases per segment, distributed by global item popularity, so small segments shrink towards it.
PRIOR_PURCHASES = 200
# Additional pseudo-purchases per purchase, since a large segment may mix niches that do not buy each other's items.
PRIOR_PER_PURCHASE = 1.0

CUSTOMER_SEGMENTS = Table(
    "models",
    "customer_tastes",
    {"customer_id": "bigint", "taste": "int"},
    key=("customer_id",),
)
SEGMENT_RANKINGS = Table(
    "models",
    "taste_rankings",
    {"taste": "int", "rank": "bigint", "item_id": "bigint", "score": "double"},
    key=("taste", "rank"),
)


def count_item_purchases(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Count purchases per customer and item up to `cutoff`, as the `times` column."""
    grouped = purchases.filter(col("sale_day") <= cutoff).groupBy(
        "customer_id", "item_id"
    )
    return grouped.agg(count("*").alias("times"))


def fit_segments(
    warehouse: Warehouse,
    purchase_counts: DataFrame,
    tastes: int = NUM_SEGMENTS,
    iterations: int = 1,
) -> None:
    """Fit and save customer segments and each segment's ranking of all items. Reads `purchase_counts` several times."""
    assignments = _init_clusters_by_best_seller(purchase_counts, tastes)
    for _ in range(iterations):
        assignments = _assign_clusters_by_likelihood(
            purchase_counts,
            _item_probabilities(purchase_counts, materialize(assignments), tastes),
            tastes,
        )
    probabilities = _item_probabilities(
        purchase_counts, warehouse.publish(CUSTOMER_SEGMENTS, assignments), tastes
    )
    scores = probabilities.selectExpr(
        "item_id", "posexplode(chances) AS (taste, score)"
    )
    ranked = scan_in_ranges(
        scores, ["taste"], [desc("score"), "item_id"], better=preceding_sum(lit(1))
    )
    warehouse.replace(SEGMENT_RANKINGS, ranked.withColumn("rank", col("better") + 1))


def recommend_items(
    warehouse: Warehouse, purchase_counts: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the `top_k` highest-ranked unpurchased items for each customer with a saved segment."""
    assignments = read_model_table(warehouse, CUSTOMER_SEGMENTS)
    rankings = read_model_table(warehouse, SEGMENT_RANKINGS)
    with_segment = spread_join(
        purchase_counts.drop("times"), assignments, ["customer_id"], "inner"
    )
    purchased_ranks = spread_join(
        with_segment, rankings.drop("score"), ["item_id", "taste"], "inner"
    ).select("customer_id", "rank")
    running_counts = scan(
        purchased_ranks, ["customer_id"], ["rank"], owned_above=preceding_sum(lit(1))
    )

    # A purchased item with fewer than p unpurchased items above it shifts the p-th unpurchased item down one rank.
    unpurchased_above = expr("rank - 1 - owned_above")
    rank_offsets = array(
        *(count_if(unpurchased_above < position) for position in range(1, top_k + 1))
    )
    customer_offsets = (
        running_counts.filter(unpurchased_above < top_k)
        .groupBy("customer_id")
        .agg(rank_offsets.alias("pushes"))
    )
    positions = assignments.join(customer_offsets, "customer_id", "left").selectExpr(
        "customer_id",
        "taste",
        f"posexplode(coalesce(pushes, array_repeat(0L, {top_k}))) AS (place, push)",
    )
    target_ranks = positions.selectExpr(
        "customer_id", "taste", "place + 1 AS position", "place + 1 + push AS rank"
    )
    recommendations = spread_join(
        materialize(target_ranks), rankings, ["taste", "rank"], "inner"
    )
    return recommendations.select("customer_id", "position", "item_id", "score")


def _init_clusters_by_best_seller(purchase_counts: DataFrame, tastes: int) -> DataFrame:
    """Initialize one segment per best-selling item, with segment 0 for customers who purchased none of them."""
    best_sellers = (
        purchase_counts.groupBy("item_id")
        .count()
        .orderBy(desc("count"), "item_id")
        .head(tastes - 1)
    )
    segment = array_position(
        lit([row.item_id for row in best_sellers]).cast("array<bigint>"), col("item_id")
    )
    # A single integer key orders by purchase count, breaking ties in favor of the less popular best seller.
    sort_key = when(segment > 0, col("times") * tastes + segment).otherwise(0)
    return purchase_counts.groupBy("customer_id").agg(
        (F.max(sort_key) % tastes).cast("int").alias("taste")
    )


def _item_probabilities(
    purchase_counts: DataFrame, assignments: DataFrame, tastes: int
) -> DataFrame:
    """Compute each item's smoothed probability in each segment, as the `chances` array column."""
    count_exprs = (
        expr(f"count_if(taste = {segment}) AS buyers_{segment}")
        for segment in range(tastes)
    )
    with_segment = spread_join(purchase_counts, assignments, ["customer_id"], "inner")
    item_counts = materialize(
        with_segment.groupBy("item_id").agg(count("*").alias("buyers"), *count_exprs)
    )
    total, *segment_sizes = item_counts.selectExpr(
        *(f"coalesce(sum({name}), 1)" for name in item_counts.columns[1:])
    ).first()
    priors = [PRIOR_PURCHASES + PRIOR_PER_PURCHASE * size for size in segment_sizes]
    probability_exprs = (
        f"(buyers_{segment} + {prior}D * buyers / {total}) / {size + prior}D"
        for segment, (size, prior) in enumerate(zip(segment_sizes, priors, strict=True))
    )
    return item_counts.selectExpr(
        "item_id", f"array({', '.join(probability_exprs)}) AS chances"
    )


def _assign_clusters_by_likelihood(
    purchase_counts: DataFrame, probabilities: DataFrame, tastes: int
) -> DataFrame:
    """Assign each customer to the segment that maximizes the likelihood of their purchases.

    Log probabilities are scaled by 1e6 and summed as integers, so near ties do not depend on row order.
    """
    log_probs = probabilities.selectExpr(
        "item_id",
        *(f"bigint(ln(chances[{i}]) * 1e6) AS fit_{i}" for i in range(tastes)),
    )
    sums_sql = ", ".join(f"sum(times * fit_{segment})" for segment in range(tastes))
    scored = spread_join(purchase_counts, log_probs, ["item_id"], "inner")
    log_likelihoods = scored.groupBy("customer_id").agg(
        expr(f"array({sums_sql}) AS fits")
    )
    return log_likelihoods.selectExpr(
        "customer_id", "int(array_position(fits, array_max(fits)) - 1) AS taste"
    )
