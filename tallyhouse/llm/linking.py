"""Cluster similar sets from hash buckets, without missing a link within a bucket or enumerating all its pairs.

1. The most central member of each bucket is its pivot, and buckets with the same pivot form a group. Every
   member is compared with the pivot, which resolves a group of near-duplicates in linear time.
2. A member with too many elements unique to it within its group cannot match another member and is pruned.
   This resolves groups that only share a passage, also in linear time.
3. Remaining members outside the largest component of their group are compared with the members of
   other components, in tiles of bounded size. This needs only their differences from the pivot,
   since the symmetric difference of two sets equals that of their symmetric differences from a third.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import over_groups, spread_join
from tallyhouse.scratch import materialize

TILE_SIDE = 256
# Fraction of rows sampled to detect skewed buckets. This only affects how they are shuffled.
_SKETCHED_SHARE = 0.05
# Size of the bitmap filter of grouped nodes, in 64-bit words. More nodes only raise its false positive rate.
_FILTER_WORDS = 1 << 17
_MARKER = (1 << 63) - 1

# Takes rows with `content` and `other_content`, and a threshold. Adds `size` (of the first set), `added` (elements
# only in the first set), `removed` (elements only in the second) and `linked` (whether the pair matches).
Compare = Callable[[DataFrame, float], DataFrame]


def pivot_groups(buckets: DataFrame) -> DataFrame:
    """Pick a pivot per bucket from distinct (`node`, `bucket`) rows and return distinct (`pivot`, `node`) rows."""
    sample_df = buckets.sample(_SKETCHED_SHARE, seed=0)
    collisions = over_groups(
        buckets, ["bucket"], keys_like=sample_df, crowd=count("*")
    ).filter("crowd > 1")
    centrality = F.sum(col("crowd") - 1).over(Window.partitionBy("node"))
    ranked_df = materialize(
        collisions.select("bucket", "node", centrality.alias("centrality"))
    )
    assignments = over_groups(
        ranked_df, ["bucket"], pivot=max_by("node", struct("centrality", "node"))
    )
    return assignments.filter("node != pivot").select("pivot", "node").distinct()


def prune_unused_content(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Null out `content` for most nodes outside `groups`, using a broadcast bitmap filter to avoid shuffling `rows`."""
    word_index = expr(f"pmod(shiftright(node, 6), {_FILTER_WORDS}) AS word")
    bit_mask = expr("shiftleft(1L, int(node & 63))")
    bitmap_df = _nodes(groups).groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined_df = rows.select("*", word_index).join(broadcast(bitmap_df), "word", "left")
    is_needed = col("bits").bitwiseAND(bit_mask) != 0
    return joined_df.withColumn("content", when(is_needed, col("content"))).select(
        *rows.columns
    )


def similar_components(
    groups: DataFrame,
    contents: DataFrame,
    compare: Compare,
    threshold: float,
    confirm: bool = False,
) -> DataFrame:
    """Cluster nodes that share a pivot group and whose sets have a Jaccard similarity of at least `threshold`.

    `contents` must contain the `content` of every `node` in `groups` at least once. With `confirm`,
    every link is verified by `compare`, which may apply stricter criteria than Jaccard similarity.
    Returns `node` and `parent`, like `connected_components`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    contents = contents.select("node", "content").dropna().dropDuplicates(["node"])
    contents = materialize(contents.join(_nodes(groups).distinct(), "node"))

    def compare_pairs(pairs: DataFrame, other_key: str) -> DataFrame:
        joined_df = spread_join(pairs, contents, ["node"], "inner")
        other_contents = contents.selectExpr(
            f"node AS {other_key}", "content AS other_content"
        )
        return compare(
            spread_join(
                joined_df, other_contents, [other_key], "inner", keys_like=pairs
            ),
            threshold,
        )

    members = materialize(
        compare_pairs(groups, "pivot").select(
            "pivot", "node", "size", "added", "removed", "linked"
        )
    )
    pivot_components = connected_components(
        members.filter("linked").selectExpr("node", "pivot AS parent")
    )

    links = _links_across_components(
        materialize(_candidate_members(members, pivot_components, threshold)), threshold
    )
    if confirm:
        comparisons = compare_pairs(materialize(links), "other_node").select(
            "component", "other_component", "linked"
        )
        links = materialize(comparisons).filter("linked")
    merged_components = connected_components(
        links.selectExpr("component AS node", "other_component AS parent")
    )
    remapped_df = spread_join(
        pivot_components,
        merged_components.selectExpr("node AS parent", "parent AS root"),
        ["parent"],
    )
    return materialize(
        remapped_df.selectExpr("node", "coalesce(root, parent) AS parent").union(
            merged_components
        )
    )


def compare_sets(
    pairs: DataFrame, threshold: float, elements: Callable[[Column], Column]
) -> DataFrame:
    """Implement `Compare` with exact Jaccard similarity. `elements` returns 64-bit hashes, duplicates allowed."""
    sets_df = pairs.withColumns(
        {"own": elements(col("content")), "others": elements(col("other_content"))}
    )
    # A sentinel lets one hash table yield both the size of the first set and the elements only in the second.
    merged_df = sets_df.withColumn(
        "merged", expr(f"array_union(array_append(own, {_MARKER}L), others)")
    )
    differences = merged_df.withColumn(
        "size", expr(f"array_position(merged, {_MARKER}L) - 1")
    ).selectExpr(
        "*",
        "array_except(own, others) AS added",
        "slice(merged, int(size) + 2, size(merged)) AS removed",
    )
    return differences.withColumn(
        "linked", expr("(size - size(added)) / (size + size(removed))") >= threshold
    )


def with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. A node with no links is its own component."""
    return (
        spread_join(rows, components, ["node"])
        .withColumn("component", coalesce("parent", "node"))
        .drop("parent")
    )


def _nodes(groups: DataFrame) -> DataFrame:
    return groups.select(explode(array("node", "pivot")).alias("node"))


def _candidate_members(
    members: DataFrame, pivot_components: DataFrame, threshold: float
) -> DataFrame:
    """Return members that may still match within their group, with current `component` and `changes` from the pivot."""
    group_stats = members.groupBy("pivot").agg(
        count("*").alias("members"), every("linked").alias("is_settled")
    )
    unresolved_groups = materialize(
        group_stats.filter("members > 1 AND NOT is_settled").select("pivot")
    )
    members = spread_join(members, unresolved_groups, ["pivot"], "left_semi")
    added_elements = members.select("pivot", "node", explode("added").alias("element"))
    element_counts = added_elements.groupBy("pivot", "element").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        element_counts.filter("holders = 1")
        .groupBy("pivot", "node")
        .agg(count("*").alias("own"))
    )
    joined_df = members.join(unique_counts, ["pivot", "node"], "left").fillna(
        {"own": 0}
    )
    candidates = joined_df.filter(expr("(size - own) / size") >= threshold).join(
        pivot_components, "node", "left"
    )
    return candidates.selectExpr(
        "pivot",
        "node",
        "coalesce(parent, node) AS component",
        "bigint(size) AS size",
        "concat(added, removed) AS changes",
        "size(added) + size(removed) - own AS shareable",
    )


def _links_across_components(members: DataFrame, threshold: float) -> DataFrame:
    component_sizes = members.groupBy("pivot", "component").agg(
        count("*").alias("members")
    )
    tile_grids = component_sizes.groupBy("pivot").agg(
        expr("max_by(component, struct(members, component)) AS largest"),
        expr(f"ceil((sum(members) - max(members)) / {TILE_SIDE}) AS rows"),
        expr(f"ceil(sum(members) / {TILE_SIDE}) AS columns"),
    )
    members_with_grid = spread_join(
        members, materialize(tile_grids.filter("rows > 0")), ["pivot"], "inner"
    )
    member_columns = ["node", "component", "size", "changes", "shareable"]
    left_df = members_with_grid.filter("component != largest").selectExpr(
        "pivot",
        "pmod(xxhash64(node), rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
        "largest",
        *member_columns,
    )
    right_df = members_with_grid.selectExpr(
        "pivot",
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(xxhash64(node), columns) AS column",
        *(f"{name} AS other_{name}" for name in member_columns),
    )

    def is_similar(overlap_expr: str) -> Column:
        total_size = expr("size + other_size")
        symmetric_diff_size = expr(
            f"size(changes) + size(other_changes) - 2 * {overlap_expr}"
        )
        return (total_size - symmetric_diff_size) / (
            total_size + symmetric_diff_size
        ) >= threshold

    is_new_pair = expr(
        "component != other_component AND (other_component = largest OR node < other_node)"
    )
    is_candidate = is_new_pair & is_similar("least(shareable, other_shareable)")
    is_match = is_candidate & is_similar(
        "size(array_intersect(changes, other_changes))"
    )
    links = left_df.join(right_df.hint("merge"), ["pivot", "row", "column"]).filter(
        is_match
    )
    return links.select("node", "component", "other_node", "other_component")
