"""Tests for URL filtering. All URLs are synthetic."""

import random

from parcelval.llm import recipe
from parcelval.llm.url_filter import apply_url_rules
from parcelval.sources.tables import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns

RULE_DDL = "host string, path string, verdict string"


def judged(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(urls), "page_id long, url string")
    )
    result_df = apply_url_rules(
        pages_df, create_local_dataframe(spark, rules, RULE_DDL), **options
    ).orderBy("page_id")
    return [
        tuple(row)
        for row in result_df.select("host", "path", "rule", "verdict").collect()
    ]


def test_url_parsing_and_rule_precedence(spark):
    long_host = "a." * 5000 + "net"
    cases = {
        "https://M.Example.NET/en/1?q#f": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://É.subnet/x://example.com/de/": (
            "É.subnet",
            "/x://example.com/de/",
            None,
            "allow",
        ),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        f"x://{long_host}{'/b' * 5000}": (long_host, "/b" * 5000, "net/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, [*cases] * 2, recipe.URL_RULES) == [*cases.values()] * 2


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark, as_if_large):
    rng = random.Random(0)

    def random_host_and_path(max_depth):
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_depth)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_depth)))

    rules = [
        (*random_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [random_host_and_path(6) for _ in range(600)]

    def get_expected_row(host, path):
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    urls = [f"http://{host}{path}" for host, path in url_parts]
    actual = judged(spark, urls, rules, default="block", prefix_bytes=1)
    assert actual == [get_expected_row(*parts) for parts in url_parts]
    assert 100 < sum(rule is None for _, _, rule, _ in actual) < 500


def test_handles_edge_case_rules_and_empty_inputs(spark):
    rules = [
        ("A", None, "block"),
        ("b", "/", "allow"),
        ("b", "/", "block"),
        ("c", "/", None),
    ]
    actual = judged(
        spark, ["x://a", "x://b/", "x://c/"], [*rules, (None, "/", "block")]
    )
    assert [row[2:] for row in actual] == [
        ("a", "block"),
        ("b/", "block"),
        (None, "allow"),
    ]
    assert judged(spark, ["x://a/"], []) == [("a", "/", None, "allow")]
    assert judged(spark, [], rules) == []
