"""URL filtering. Rules are indexed by their rarest token to limit the candidates for each URL.

The rule table has the columns `action` (allow or block), `kind` and `rule`, and may hold millions
of rows:

- A `site` rule is a host and a path prefix, like `example.net/en/`. It also matches subdomains.
- A `host` rule is a pattern searched for in the host.
- An `address` rule is a pattern searched for in the host, path and query.

In a pattern, `*` matches any text, and `^` matches the start, the end or one character other than
an ASCII letter or digit. Hosts and patterns are ASCII case-insensitive; site paths are not.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftproof.functions.logic import null_to_zero, build_struct, lookup_value
from shiftproof.llm.expressions import (
    ascii_lower,
    create_lookup_table,
    find_matches,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from shiftproof.operators.keyed import lookup
from shiftproof.scratch import materialize

ALLOW, BLOCK = "allow", "block"
SITE, HOST, ADDRESS = "site", "host", "address"

# Keywords in the hostnames of gambling, adult, spam and advertising sites.
_BLOCKED_HOST_KEYWORDS = (
    "adult ads adserver bets betting casino pills poker porn spam viagra xxx"
)
# URLs of logins, shopping carts, session links and executables, which contain no prose.
_BLOCKED_ADDRESS_PATTERNS = (
    "/wp-login.php /wp-admin/ /cart/*checkout^ ^add-to-cart= ^phpsessid= /*.exe^"
)

BLOCKLIST_RULES = (
    *((BLOCK, HOST, f"^{word}^") for word in _BLOCKED_HOST_KEYWORDS.split()),
    *((BLOCK, ADDRESS, pattern) for pattern in _BLOCKED_ADDRESS_PATTERNS.split()),
)

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
# Every URL emits this token. Rules with no complete token of their own are indexed under it.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table from (action, kind, rule) tuples."""
    rows = (
        {"action": action, "kind": kind, "rule": rule} for action, kind, rule in rules
    )
    return create_lookup_table(spark, "action string, kind string, rule string", rows)


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, the deciding `rule` and `rule_kind`, and the `verdict`.

    Site rules take precedence over patterns, then longer rules over shorter ones. Ties go to block
    rules, then to the rule that sorts last. If no rule matches, the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Long URLs are not truncated.
    Duplicate rows each get a verdict, duplicate rules count once, and either table may be empty.
    A null or empty rule, or one with an unknown action or kind, raises an error.
    """
    url = _parse_url(text_or_empty(url_column))
    url_tokens = pages.select(url.alias("url")).withColumn(
        "token", F.explode(_tokenize_url(F.col("url")))
    )
    rule_index = _build_rule_index(materialize(_compile_rules(rules)), url_tokens)

    match_targets = {
        SITE: F.concat("url.host", "url.path"),
        HOST: F.col("url.host"),
        ADDRESS: _normalize_address(F.col("url")),
    }
    is_match = F.regexp_like(
        lookup_value(F.col("entry.kind"), match_targets), F.col("regex")
    )
    matches = url_tokens.join(rule_index, "token").filter(is_match)
    join_key = unique_column_name(pages, "parsed_url")
    match_column = unique_column_name(pages, "winner")
    best_matches = matches.groupBy(F.col("url").alias(join_key)).agg(
        F.max("entry").alias(match_column)
    )

    verdict_fields = build_struct(
        host=F.col(join_key)["host"],
        path=F.col(join_key)["path"],
        rule=F.col(match_column)["rule"],
        rule_kind=F.col(match_column)["kind"],
        verdict=F.coalesce(F.col(match_column)["action"], F.lit(default)),
    )
    joined = lookup(pages.withColumn(join_key, url), best_matches, [join_key])
    return with_struct_fields(joined, verdict_fields).drop(join_key, match_column)


def _parse_url(url: Column) -> Column:
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return build_struct(host=ascii_lower(host), path=path, query=query)


def _normalize_address(url: Column) -> Column:
    return ascii_lower(F.concat(url["host"], url["path"], url["query"]))


def _tokenize_url(url: Column) -> Column:
    return F.array_union(
        find_matches(_normalize_address(url), "[a-z0-9]+"), F.lit([_WILDCARD_TOKEN])
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a `regex` and an `entry` sortable by precedence, per required `token`."""
    rule = F.col("rule")
    is_site = F.col("kind") == SITE
    is_supported = F.col("action").isin(ALLOW, BLOCK) & F.col("kind").isin(
        SITE, HOST, ADDRESS
    )
    error_message = F.concat_ws(" ", F.lit("Not a URL rule:"), "action", "kind", rule)
    precedence = (
        is_site.alias("site"),
        F.length(rule).alias("length"),
        "action",
        "rule",
        "kind",
    )
    entry = F.when(is_supported & (rule != ""), F.struct(*precedence)).otherwise(
        F.raise_error(error_message)
    )

    host = ascii_lower(F.substring_index(rule, "/", 1))
    path = F.substr(rule, F.length(host) + 1)
    host_end = F.lit(r"(?=/|\z)")
    site_regex = F.concat(
        F.lit(r"\A(?:[^/]*\.)?"), _escape_regex(host), host_end, _escape_regex(path)
    )

    # A token next to a wildcard or an unanchored end may match only part of a URL token.
    site_pattern = F.concat(F.lit("^"), host, F.lit("^"), path)
    pattern = ascii_lower(F.when(is_site, site_pattern).otherwise(rule))
    complete_tokens = find_matches(pattern, "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])")
    return rules.select(
        entry.alias("entry"),
        F.when(is_site, site_regex)
        .otherwise(_pattern_to_regex(ascii_lower(rule)))
        .alias("regex"),
        F.explode_outer(complete_tokens).alias("token"),
    ).fillna({"token": _WILDCARD_TOKEN})


def _pattern_to_regex(pattern: Column) -> Column:
    """Build a regex that matches each segment between wildcards atomically to avoid backtracking."""

    def to_atomic_group(segment: Column) -> Column:
        literals = F.transform(F.split(segment, r"\^"), _escape_regex)
        return F.concat(
            F.lit("(?>.*?"), F.array_join(literals, r"(?:\A|[^a-z0-9]|\z)"), F.lit(")")
        )

    return F.concat_ws(
        "", F.lit(r"(?s)\A"), F.transform(F.split(pattern, r"\*"), to_atomic_group)
    )


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _build_rule_index(compiled_rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by whichever of its tokens occurs in the fewest URLs.

    Materializing the index lets Spark choose a broadcast or shuffle join based on its actual size.
    """
    frequencies = (
        url_tokens.join(compiled_rules, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = F.min_by("token", F.struct(null_to_zero("count"), "token")).alias(
        "token"
    )
    rules_with_counts = lookup(compiled_rules, frequencies, ["token"])
    return materialize(rules_with_counts.groupBy("entry", "regex").agg(rarest_token))
