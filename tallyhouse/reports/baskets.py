"""Market basket analysis and item ranking by purchase sequence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, struct

from tallyhouse.operators.graph import page_rank
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.ordered import previous_non_null, scan
from tallyhouse.operators.skew import spread_join
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.scratch import materialize

BASKET_KEY = ["customer_id", "city_id", "date_time"]
MIN_BASKETS = 3


def basket_contents(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (`basket`, `item`) rows and the basket count, with one basket per checkout."""
    order_lines = orders.select(*BASKET_KEY, "item_id").dropna().distinct()
    basket_items = materialize(
        order_lines.select(
            struct(*BASKET_KEY).alias("basket"), col("item_id").alias("item")
        )
    )
    return basket_items, basket_items.select("basket.*").distinct().count()


def frequent_item_pairs(orders: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return item pairs that co-occur in at least `min_baskets` baskets, with confidence in each direction and lift."""
    basket_items, basket_count = basket_contents(orders)
    singletons, pairs = find_frequent_itemsets(basket_items, min_baskets, max_size=2)
    pairs = pairs.selectExpr("items[0] AS item_a", "items[1] AS item_b", "baskets")
    for side in ("a", "b"):
        item_counts = singletons.selectExpr(
            f"items[0] AS item_{side}", f"baskets AS baskets_{side}"
        )
        pairs = spread_join(pairs, item_counts, [f"item_{side}"], "inner")
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "baskets / baskets_a AS confidence_a_b",
        "baskets / baskets_b AS confidence_b_a",
        f"double(baskets) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_bundles(
    orders: DataFrame, min_baskets: int = MIN_BASKETS, support_denominator: int = 10_000
) -> DataFrame:
    """Return frequent itemsets of two or more items.

    An itemset must appear in at least `min_baskets` baskets and have support of at least 1 / `support_denominator`.
    """
    basket_items, basket_count = basket_contents(orders)
    _, *bundles_by_size = find_frequent_itemsets(
        basket_items, max(min_baskets, -(-basket_count // support_denominator))
    )
    return reduce(DataFrame.union, bundles_by_size).selectExpr(
        "items AS item_ids",
        "array_size(items) AS set_size",
        "baskets",
        f"baskets / {max(basket_count, 1)} AS support",
    )


def next_purchase_rank(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Score items by PageRank over the transitions between each customer's consecutively ordered items."""
    order_lines = orders.select(
        "customer_id", "date_time", *ARRIVAL_ORDER, "item_id"
    ).dropna()
    transitions = scan(
        order_lines,
        ["customer_id"],
        ["date_time", *ARRIVAL_ORDER],
        previous=previous_non_null(col("item_id")),
    )
    # Keep rows with a null source so that items without any edges still become nodes.
    edges = materialize(
        transitions.groupBy(
            expr("nullif(previous, item_id) AS source"), expr("item_id AS target")
        ).agg(count("*").alias("weight"))
    )
    inbound_weight = expr("sum(IF(source IS NULL, 0, weight)) AS inbound_weight")
    nodes = edges.groupBy(expr("target AS node")).agg(inbound_weight)
    scores = page_rank(nodes.select("node"), edges.dropna(subset="source"), iterations)
    return scores.join(nodes, "node").selectExpr(
        "node AS item_id", "score", "inbound_weight"
    )
