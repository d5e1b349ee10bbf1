"""Tests for URL filtering rules and the Bloom filter cascade. All URLs are synthetic."""

import random

import pyarrow as pa

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table, write_table
from tillwright.llm import queries
from tillwright.llm.bloom_cascade import build_cascade, compute_fingerprints
from tillwright.llm.url_filter import apply_url_rules

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://example.com/EN/",
    "http://badexample.com/en/",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://.com/",
    "http://com/",
    "http://ÉCOLE.net/fr/\nx",
    "x?to=ftp://a.net/es/1#://b.com/",
    "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_filter(spark, sample_dir), sample_dir, queries.URL_FILTER_SQL
    )


def test_edge_case_urls_match_reference_sql_without_join_or_shuffle(
    spark, tmp_path, plan_of
):
    pages = list(enumerate(EDGE_CASE_URLS)) * 2 + [(None, "http://a.net/es/")]
    write_table(tmp_path, "pages", pages, page_id=pa.int64(), url=pa.string())
    result_df = queries.url_filter(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries.URL_FILTER_SQL)
    plan = plan_of(result_df)
    assert (
        "Join" not in plan
        and "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


def test_bloom_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = spark.range(200_000).selectExpr("concat('key', id % 100000) AS key")
    cascade = build_cascade(
        spark.range(5_000).selectExpr("concat('key', id) AS key"), universe_df
    )
    is_member = cascade.contains(
        compute_fingerprints(pa.array([f"key{i}" for i in range(100_000)]))
    )
    assert is_member[:5_000].all() and not is_member[5_000:].any()
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 5_000


def test_resolves_overlapping_rules_across_two_passes(spark):
    rng = random.Random(0)

    def generate_address():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(150)]
    invalid_rules = [
        (None, "/", "block"),
        ("a", "x", "block"),
        ("a", "/", None),
        ("a/", "/", "block"),
    ]
    addresses = [generate_address() for _ in range(600)] + [("whole.site", "")]
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in [*rules, ("site", "", "allow")]
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:], "own")
        )
    pages_df = table(
        spark, [(f"s://{h}{p}",) for h, p in addresses], "url string", clashing=True
    )
    rules_df = table(
        spark, [*rules, *invalid_rules, ("SITE", None, "allow")], RULES_SCHEMA
    )
    result_df = apply_url_rules(pages_df, rules_df, default="block", rules_per_pass=100)
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict", "hits"), expected
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = table(spark, [("s://a/",)], "url string")
    rules = [("a", "/", "block")]
    result_df = apply_url_rules(pages_df, table(spark, [], RULES_SCHEMA))
    assert_same_rows(result_df, [("s://a/", "a", "/", None, "allow")])
    assert not apply_url_rules(
        pages_df.limit(0), table(spark, rules, RULES_SCHEMA)
    ).collect()
