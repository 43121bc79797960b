"""Test the URL filter's digest index against brute-force rule matching."""

from __future__ import annotations

import random

import duckdb
import pytest

from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.sql import URL_VERDICTS
from tallyhouse.llm.url_filter import build_index, classify_urls
from tests.support import assert_same_rows, get_physical_plan, sample_folder

RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, urls: list[str | None], rules, **options) -> list[tuple]:
    urls_df = spark.createDataFrame(
        list(enumerate(urls)), "row int, url string"
    ).selectExpr("*", "1 AS host", "2 AS rule")
    result_df = classify_urls(
        urls_df,
        build_index(spark.createDataFrame(list(rules), RULES_SCHEMA), **options),
    )
    assert ("Exchange" in get_physical_plan(result_df)) == ("max_bytes" in options)
    return [
        (row.host, row.path, row.rule, row.verdict)
        for row in sorted(result_df.collect())
    ]


def test_sample_matches_reference_sql(spark):
    expected = (
        duckdb.read_parquet(f"{sample_folder('sf0.1')}/pages.parquet")
        .query("pages", URL_VERDICTS)
        .fetchall()
    )
    assert_same_rows(url_verdicts(spark, sample_folder("sf0.1")).collect(), expected)


@pytest.mark.parametrize("options", [{}, {"max_bytes": 10}], ids=["mapped", "joined"])
def test_classifies_edge_case_urls(spark, options):
    long_host = "a." * 50_000 + "org"
    cases = {
        "https://WWW.Example.ORG/es/1?x=/y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://É.com/de/\nx?u=ftp://b.org/": ("É.com", "/de/\nx", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "org/", "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(spark, [*cases, *cases], URL_RULES, **options)
        == [*cases.values()] * 2
    )


@pytest.mark.parametrize(
    "options", [{}, {"digest_bits": 3}, {"max_bytes": 10}], ids=str
)
def test_sharded_index_matches_brute_force_even_with_hash_collisions(
    spark, as_if_large, options
):
    rng = random.Random(2)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (host, path, best[0] + best[1], best[2])
            if best
            else (host, path, None, "allow")
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    actual = run_url_filter(
        spark, [f"http://{host}{path}" for host, path in url_parts], rules, **options
    )
    assert actual == [classify_brute_force(*parts) for parts in url_parts]


def test_handles_null_rule_fields_and_empty_inputs(spark):
    rules = [(None, "/", "block"), ("A.com", None, "block")]
    assert run_url_filter(spark, ["x://b.a.com"], rules) == [
        ("b.a.com", "", "a.com", "block")
    ]
    assert run_url_filter(spark, ["x://a.com/"], []) == [("a.com", "/", None, "allow")]
    assert run_url_filter(spark, [], rules) == []


def test_rejects_invalid_rules(spark):
    with pytest.raises(ValueError, match="2 rules"):
        run_url_filter(spark, [], [("a.com", "/", None), ("b.com", "x", "block")])
