"""URL filter tests. All hosts and URLs are synthetic."""

import random
import re

import pytest

from shiftproof.llm.queries import url_verdicts
from shiftproof.llm.url_filter import create_rule_table, with_url_verdict
from tests.llm.corpus import (
    assert_native_plan,
    write_temp_tables,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, table


def pages(spark, urls):
    return table(spark, "page_id long, url string", enumerate(urls))


def fits(kind, rule, host, path, query):
    if kind == "site":
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain.lower()}") and path.startswith(
            slash + path_prefix
        )
    wildcards = {"*": ".*", "^": r"(?:\A|[^a-z0-9]|\Z)"}
    regex = "".join(
        wildcards.get(character, re.escape(character)) for character in rule.lower()
    )
    return re.search(
        regex, host if kind == "host" else (host + path + query).lower(), re.DOTALL
    )


def brute_force_rule_match(url, rules):
    host, path, query = re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups()
    matches = [
        (kind == "site", len(rule), action, rule, kind)
        for action, kind, rule in rules
        if fits(kind, rule, host.lower(), path, query)
    ]
    return max(matches)[2:] if matches else ("allow", None, None)


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    words = ["ab", "abc", "B", "c1", "de", "é"]

    def random_text(separators, n_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )[:-1]

    urls = [
        f"http://{random_text('.-', 3)}{rng.choice('/?#')}{random_text('/./?=#', 4)}"
        for _ in range(1500)
    ]
    site_rules = [
        ("site", random_text(".", 2) + rng.choice(["", "/", "/a", "/ab/"]))
        for _ in range(25)
    ]
    kinds = ["host", "address"]
    pattern_rules = [
        (
            rng.choice(kinds),
            rng.choice(["", "^"]) + random_text("^*./=-", rng.randint(2, 3)),
        )
        for _ in range(60)
    ]
    rules = [
        (rng.choice(["allow", "block"]), *rule)
        for rule in [*site_rules, *pattern_rules, *site_rules[:5]]
    ]
    verdicts_df = with_url_verdict(pages(spark, urls), create_rule_table(spark, rules))
    expected = [
        (page_id, *brute_force_rule_match(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert len({row[2] for row in expected}) > 40
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict", "rule", "rule_kind"), expected
    )
    assert_native_plan(verdicts_df)


def test_uses_longest_site_rule_and_falls_back_to_patterns(spark, tmp_path):
    long_path = "/cart/" * 50_000
    cases = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "x://example.com/de/?to=x://a.org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://my-casino.example.org/": ("my-casino.example.org", "/", None, "block"),
        "http://roads.example.org/casino": (
            "roads.example.org",
            "/casino",
            None,
            "allow",
        ),
        f"http://a.org{long_path}": ("a.org", long_path, None, "allow"),
        f"http://a.org{long_path}checkout": (
            "a.org",
            f"{long_path}checkout",
            None,
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = url_verdicts(
        spark, write_temp_tables(tmp_path, pages=pages(spark, cases))
    )
    assert collect_rows(
        verdicts_df.orderBy("page_id").drop("page_id", "pattern")
    ) == list(cases.values())


def test_handles_ties_duplicates_column_conflicts_and_empty_input(spark):
    pages_df = table(spark, "page_id long, url string", [(None, "http://a.org/")] * 2)
    conflicting_df = with_conflicting_columns(pages_df, "host winner parsed_url token")
    rules_df = create_rule_table(
        spark, [("allow", "site", "org/"), *[("block", "site", "org/")] * 2]
    )
    verdicts_df = with_url_verdict(conflicting_df, rules_df).select(
        "page_id", "winner", "host", "verdict"
    )
    assert collect_rows(verdicts_df) == [(None, "theirs", "a.org", "block")] * 2
    assert (
        collect_rows(with_url_verdict(pages_df, rules_df.limit(0)).select("verdict"))
        == [("allow",)] * 2
    )
    assert with_url_verdict(pages_df.limit(0), rules_df).isEmpty()


@pytest.mark.parametrize("rule", [("deny", "site", "org/"), ("block", "host", None)])
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(Exception, match="Not a URL rule"):
        with_url_verdict(pages(spark, []), create_rule_table(spark, [rule]))
