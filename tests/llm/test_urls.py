"""Tests for URL rule matching against a brute-force reference."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from airshed.llm import queries
from airshed.llm.urls import build_index, apply_url_rules
from tests.llm import corpus

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://a.www.example.com/en/",
    "http://badexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://É.net/es/\nx?y",
    "a/b?c=x://.net/fr/ftp://com/",
    "http://net./es/",
    "http://" + "a." * 50_000 + "net/es/" + "b" * 100_000,
]


def reference_url_verdict(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matches, default=(0, 0, None, default))[2:]


def verdicts(spark, urls, rules, default="allow", **index_options) -> list[tuple]:
    pages = corpus.with_colliding_columns(
        spark.createDataFrame(enumerate(urls), "n bigint, url string")
    )
    result = apply_url_rules(
        pages,
        build_index(spark.createDataFrame(rules, RULES_SCHEMA), **index_options),
        default,
    )
    return [
        row[1:]
        for row in sorted(result["n", "host", "path", "rule", "verdict"].collect())
    ]


@pytest.mark.parametrize("sizes", [{}, {"max_bytes": 0}])
def test_edge_case_urls_match_reference(spark, sizes):
    actual = verdicts(spark, EDGE_CASE_URLS * 2, queries.URL_RULES, **sizes)
    assert actual == [
        reference_url_verdict(url, queries.URL_RULES) for url in EDGE_CASE_URLS * 2
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"digest_bits": 3, "part_rules": 16}, {"max_bytes": 0}]
)
def test_longest_match_wins_despite_hash_collisions(spark, sizes):
    rng = random.Random(16)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randrange(1, 5)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randrange(4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = ["https://{}{}?q".format(*random_host_and_path()) for _ in range(1000)]
    actual = verdicts(spark, urls, rules, "block", **sizes)
    assert actual == [reference_url_verdict(url, rules, "block") for url in urls]


def test_sample_pages_match_reference(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pydict()
    expected = [
        (page_id, *reference_url_verdict(url, queries.URL_RULES))
        for page_id, url in zip(*table.values())
    ]
    assert sorted(queries.url_verdicts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_empty_tables(spark):
    assert verdicts(spark, ["http://a/"], []) == [("a", "/", None, "allow")]
    assert verdicts(spark, [], queries.URL_RULES) == []
    assert verdicts(spark, [], queries.URL_RULES, max_bytes=0) == []


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("a", "x", "block"), ("a", "/", None)]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="A rule needs"):
        build_index(spark.createDataFrame([rule], RULES_SCHEMA))


def test_oversized_index_falls_back_from_broadcast_to_join(spark):
    rules = spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA)
    broadcast_index = build_index(rules)
    join_index = build_index(rules, max_bytes=50)
    assert broadcast_index.parts and not join_index.parts
    pages = corpus.with_colliding_columns(
        spark.createDataFrame([("http://a.net/fr/",)], "url string")
    )
    broadcast_row, join_row = (
        apply_url_rules(pages, index).first().asDict()
        for index in (broadcast_index, join_index)
    )
    assert list(join_row.items()) == list(broadcast_row.items())
