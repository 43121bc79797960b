"""Tests comparing customer clustering and item PageRank with pure-Python references. All customer names are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from tallyhouse.plans.sql import EXPORT_ORDERS
from tallyhouse.reports import identity, queries
from tests.brute_force import find_connected_components, compute_page_rank
from tests.support import (
    assert_same_rows,
    create_df,
    order,
    query_sql,
    sale,
    sample_folder,
    collect_sorted_tuples,
    write_tables,
)

CUSTOMER_RECORD_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, city_id bigint"
)


@pytest.fixture(params=["sample", "odd"])
def folder(request: pytest.FixtureRequest, odd_folder: str) -> str:
    if request.param == "sample":
        return sample_folder("sf0.01")
    request.getfixturevalue("as_if_large")
    return odd_folder


def compute_expected_clusters(edges: list[tuple[int, int]]) -> list[tuple]:
    roots = find_connected_components(edges)
    sizes = Counter(roots.values())
    return sorted(
        (customer_id, root, sizes[root]) for customer_id, root in roots.items()
    )


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left in (
        right[1:],
        right[1::-1] + right[2:],
    )


def test_exact_clusters(spark, folder):
    union_sql = "FROM user_order_log UNION ALL BY NAME FROM user_order_log_inc UNION ALL BY NAME FROM d_customer"
    records = query_sql(
        folder, f"SELECT customer_id, first_name, last_name, city_id FROM ({union_sql})"
    )
    first_id_by_match_key = {}
    edges = [
        (
            customer_id,
            (
                customer_id
                if None in match_key
                else first_id_by_match_key.setdefault(tuple(match_key), customer_id)
            ),
        )
        for customer_id, *match_key in records
        if customer_id is not None
    ]
    assert collect_sorted_tuples(
        queries.customer_identity_clusters(spark, folder)
    ) == compute_expected_clusters(edges)


def test_next_purchase_rank(spark, folder):
    order_lines = query_sql(
        folder,
        f"""SELECT customer_id, item_id FROM {EXPORT_ORDERS}
        WHERE customer_id NOT NULL AND item_id NOT NULL AND date_time NOT NULL
        ORDER BY customer_id, date_time, row_no""",
    )
    edge_weights = Counter(
        (left[1], right[1])
        for left, right in pairwise(order_lines)
        if left[0] == right[0] and left != right
    )
    inbound_counts = Counter(target for _, target in edge_weights.elements())
    scores = compute_page_rank(
        {item for _, item in order_lines}, edge_weights, iterations=20
    )
    expected = [(item, score, inbound_counts[item]) for item, score in scores.items()]
    assert_same_rows(queries.item_next_purchase_rank(spark, folder).collect(), expected)


def test_fuzzy_clusters_merge_name_variants_but_not_distinct_people(spark):
    # The last variant is two edits from the first and matches transitively through an intermediate variant.
    name_variants = [
        ("Marénka", "Tolvane"),
        ("MARÉNKA", " tolvane "),
        ("Mare\u0301nka", "Tol-vane"),
        ("Marenka", "Tolvana"),
        ("Marenka", "Tlovane"),
        ("Marnka", "Tolvane"),
        ("Marenka", "Tollvane"),
        ("Marenka", "Telvana"),
    ]
    other_names = [
        ("Marenka", "Tulvine"),
        ("Marinka", "Tolvank"),
        *((first_name, "Orb") for first_name in ("Ana", "Ina", None, "-")),
    ]
    records = [
        (customer_id, *name, 1)
        for customer_id, name in enumerate(name_variants + other_names)
    ]
    records.append((50, "Marénka", "Tolvane", 2))
    guest_records = [
        (-1, *name, 1)
        for name in [
            *name_variants,
            *other_names,
            *((f"Guest{n}", "Orb") for n in range(30)),
        ]
    ]
    clusters_df = identity.fuzzy_clusters(
        create_df(spark, CUSTOMER_RECORD_SCHEMA, records + guest_records),
        shared_accounts=[-1],
    )
    assert collect_sorted_tuples(clusters_df.filter("cluster_size > 1")) == [
        (customer_id, 0, 8, False) for customer_id in range(8)
    ]
    assert collect_sorted_tuples(clusters_df.filter("is_shared")) == [(-1, -1, 1, True)]
    assert clusters_df.count() == len(records) + 1


def test_fuzzy_clusters_handle_short_first_names_and_accounts_with_many_names(spark):
    multi_name_records = [
        (1, letter * 6, "Quill", 1) for letter in "abcdefghijklmnopqrstu"
    ]
    short_name_records = [
        (customer_id, name, "Tolvane", 1)
        for customer_id, name in enumerate(["Maria", "Mara", "Ivan", "Ivam"], 3)
    ]
    records_df = create_df(
        spark,
        CUSTOMER_RECORD_SCHEMA,
        [*multi_name_records, (2, "aaaaaa", "Quill", 1), *short_name_records],
    )
    assert [
        row[1] for row in collect_sorted_tuples(identity.fuzzy_clusters(records_df))
    ] == [1, 1, 3, 3, 5, 5]
    assert [
        row[1]
        for row in collect_sorted_tuples(
            identity.fuzzy_clusters(records_df, min_similarity=0.95)
        )
    ] == [1, 1, 3, 4, 5, 6]


def test_fuzzy_clusters_match_brute_force_pairwise_comparison(spark, as_if_large):
    rng = Random(4)
    names = [
        "".join(rng.choices("abc", k=rng.choice([3, 4, 5, 5, 6]))) for _ in range(150)
    ]
    records = [
        (
            rng.randrange(400),
            *rng.sample([rng.choice(names), "abcab"], 2),
            rng.randrange(3),
        )
        for _ in range(300)
    ]
    edges = [(customer_id, customer_id) for customer_id, *_ in records] + [
        (a[0], b[0])
        for a, b in combinations(records, 2)
        if a[3] == b[3]
        and any(
            a[exact_idx] == b[exact_idx]
            and is_within_one_edit(a[3 - exact_idx], b[3 - exact_idx])
            for exact_idx in (1, 2)
        )
    ]
    assert collect_sorted_tuples(
        identity.fuzzy_clusters(create_df(spark, CUSTOMER_RECORD_SCHEMA, records)).drop(
            "is_shared"
        )
    ) == compute_expected_clusters(edges)


def test_purchase_from_linked_account_counts_toward_retention(spark, tmp_path):
    orders = [
        order("a", customer_id=1, last_name="Tolvane"),
        order("b", customer_id=2, last_name="tolvan"),
    ]
    sales = [
        sale(20250105, customer_id=2),
        sale(20250205, customer_id=1),
        sale(20250205, customer_id=3),
    ]
    cohorts_df = queries.cohort_retention_by_person(
        spark, write_tables(tmp_path, user_order_log=orders, f_sales=sales)
    )
    metrics = collect_sorted_tuples(
        cohorts_df,
        "month(cohort_month)",
        "months_since",
        "cohort_size",
        "active_customers",
    )
    assert metrics == [(1, 0, 1, 1), (1, 1, 1, 1), (2, 0, 1, 1)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    for query in (
        queries.customer_identity_clusters,
        queries.fuzzy_customer_matching,
        queries.item_next_purchase_rank,
    ):
        assert query(spark, write_tables(tmp_path)).collect() == []
