"""Exact level-wise mining of frequent itemsets.

Baskets are never collected into a single row. Narrow baskets are paired with a self-join. That is
quadratic for a wide basket, such as a wholesale order of the whole catalogue, so each item's widest
baskets are deferred during candidate generation. As long as fewer than n are deferred, an itemset
found in n baskets still appears in one that is not deferred for any of its items (the prefix filter
of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). The deferred
baskets are then probed only for the resulting candidates, which makes the support counts exact.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.picking import flag_members, top_n_per_group
from tallyhouse.operators.skew import spread_join
from tallyhouse.scratch import materialize, materialize_with

NARROW_BASKET = 32
MAX_HELD_BACK = 16

# An itemset is stored as its largest `item` plus a `prefix`, the array of its other items.
# Two itemsets with the same prefix combine into one of the next size, whose largest item is `partner`.
_GROUP = ["basket", "prefix"]
_PAIR = ["prefix", "item", "partner"]


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int | None = None
) -> list[DataFrame]:
    """Find the itemsets that occur in at least `min_baskets` baskets: single items, pairs, and so on.

    `basket_items` must hold distinct (`basket`, `item`) rows and is read several times. Returns one
    DataFrame per size, at least two, with `items` in ascending order and the support count `baskets`.
    """
    empty_prefix = array().cast(
        f"array<{basket_items.schema['item'].dataType.simpleString()}>"
    )
    occurrences = basket_items.select(empty_prefix.alias("prefix"), "basket", "item")
    levels, has_wide = [], True
    for size in count(1):
        support = occurrences.groupBy("prefix", "item").agg(
            F.count("*").alias("baskets")
        )
        frequent, metrics = materialize_with(
            support.filter(col("baskets") >= min_baskets), sets="count(*)"
        )
        levels.append(
            frequent.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )
        # Apriori property: a frequent itemset at the next level needs size + 1 frequent subsets at this one.
        if size > 1 and (size == max_size or metrics["sets"] <= size):
            break
        members = spread_join(
            occurrences, frequent.drop("baskets"), ["prefix", "item"], "left_semi"
        )
        if size > 1:
            # Candidates are generated twice, for counting and again here, so that only frequent itemsets are written.
            members = materialize(members)
        if has_wide:
            widths = members.groupBy(*_GROUP).agg(F.count("*").alias("width"))
            wide_baskets, metrics = materialize_with(
                widths.filter(col("width") > NARROW_BASKET), baskets="count(*)"
            )
            has_wide = metrics["baskets"] > 0
        pairs = (
            _pair_with_pruning(members, wide_baskets, min_baskets)
            if has_wide
            else _pair_by_self_join(members)
        )
        occurrences = pairs.selectExpr(
            "array_append(prefix, item) AS prefix", "basket", "partner AS item"
        )
    return levels


def _pair_by_self_join(members: DataFrame) -> DataFrame:
    return members.join(_as_partners(members), _GROUP).filter("item < partner")


def _pair_with_pruning(
    members: DataFrame, wide_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return all occurrences of potentially frequent pairs, plus some occurrences of infrequent ones."""
    max_deferred = min(min_baskets - 1, MAX_HELD_BACK)
    sized = materialize(spread_join(members, wide_baskets, _GROUP))
    widest = top_n_per_group(
        sized.dropna(subset="width"),
        ["prefix", "item"],
        [desc("width"), "basket"],
        max_deferred,
        "_rank",
    )
    flagged = materialize(flag_members(sized, widest, [*_GROUP, "item"], "held"))
    deferred = flagged.filter("held").drop("held", "width")
    active = flagged.filter("NOT held").drop("held")

    direct_pairs = materialize(_pair_in_shards(active))
    candidates = (
        direct_pairs.groupBy(*_PAIR)
        .count()
        .filter(col("count") >= min_baskets - max_deferred)
        .drop("count")
    )
    candidates = materialize(candidates)
    item_deferred = spread_join(candidates, deferred, ["prefix", "item"], "inner").join(
        _as_partners(sized.dropna(subset="width")), [*_GROUP, "partner"], "left_semi"
    )
    only_partner_deferred = spread_join(
        candidates, _as_partners(deferred), ["prefix", "partner"], "inner"
    ).join(active.dropna(subset="width"), [*_GROUP, "item"], "left_semi")
    return direct_pairs.unionByName(item_deferred).unionByName(only_partner_deferred)


def _pair_in_shards(members: DataFrame) -> DataFrame:
    """Generate the pairs in each basket, sharding wide baskets across tasks."""
    num_shards = coalesce(ceil(col("width") / NARROW_BASKET), lit(1))
    left = members.select(
        *_GROUP, "item", pmod(xxhash64("item"), num_shards).alias("shard")
    )
    right = _as_partners(members).select(
        *_GROUP, "partner", explode(sequence(lit(0), num_shards - 1)).alias("shard")
    )
    return (
        left.join(right, [*_GROUP, "shard"])
        .filter(col("item") < col("partner"))
        .drop("shard")
    )


def _as_partners(members: DataFrame) -> DataFrame:
    return members.withColumnRenamed("item", "partner")
