"""URL filtering against large allowlists and blocklists, using only built-in DataFrame functions.

Each rule is compiled to a regular expression and indexed by one token that any matching URL must
contain: the rule's complete token that occurs in the fewest URLs. URLs are joined to the index on
their tokens and tested only against those candidates, so cost barely depends on the rule count.

A rule has a ``verdict`` (``allow`` or ``block``) and a ``kind``:

- ``site``: a host and a path prefix, as in ``example.org/es/``. It matches that host and all its
  subdomains. Only the path is case-sensitive.
- ``pattern``: a case-insensitive match anywhere in the host, path and query. ``*`` matches any
  text and ``^`` matches a token boundary, as in ``^casino^`` or ``/ads/*.gif``.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.operators.joins import KeySet, LookupTable, spread_join
from carelens.session import materialize

# Catch-all token added to every URL, used to index rules that have no complete token.
ANY_TOKEN = ""

_HOST_PATH_AND_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_BOUNDARY = "(?:(?<![a-z0-9])|(?![a-z0-9]))"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``kind`` and ``verdict`` for each page.

    When several rules match, precedence goes to sites over patterns, then the longest rule, then
    ``block``, then the rule that sorts last. If none matches, the verdict is ``default``. A null
    URL or one without ``://`` has an empty host and path. Rules with a null field or empty text
    are ignored.
    """
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_AND_QUERY, n)
        for n in (1, 2, 3)
    )
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        F.concat(_ascii_lower(host), path, query).alias("address"),
    )
    token_array = F.regexp_extract_all(_ascii_lower("address"), F.lit("[a-z0-9]+"), 0)
    token = F.explode(F.array_union(token_array, F.array(F.lit(ANY_TOKEN)))).alias(
        "token"
    )
    url_tokens = materialize(urls.select("address").distinct()).select("address", token)

    precedence = F.struct(
        F.col("kind") == "site", F.length("rule"), "verdict", "rule", "kind"
    )
    best_matches = (
        LookupTable(build_rule_index(rules, url_tokens), "token")
        .join(url_tokens)
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    joined = spread_join(urls, best_matches, "address", "left", salt=["page_id"])
    return joined.select(
        "page_id", "host", "path", "winner.rule", "winner.kind", verdict
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its rarest ``token`` as the index key.

    ``url_tokens`` has one row per URL and ``token``. Ties go to the longer token.
    """
    valid = (
        rules.select("rule", "kind", "verdict")
        .dropna()
        .filter(F.col("rule") != "")
        .distinct()
    )
    # A token is complete if the rule itself fixes both of its boundaries.
    padded = F.concat(
        F.when(F.col("kind") == "site", "^").otherwise("*"), "rule", F.lit("*")
    )
    tokens = F.regexp_extract_all(
        _ascii_lower(padded), F.lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )
    candidate_tokens = F.when(F.size(tokens) > 0, tokens).otherwise(
        F.array(F.lit(ANY_TOKEN))
    )
    candidates = valid.withColumn("token", F.explode(candidate_tokens))

    matched = KeySet(candidates.select("token").distinct()).restrict(url_tokens)
    counts = LookupTable(matched.groupBy("token").count(), "token").join(
        candidates, "left"
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    index = counts.groupBy("rule", "kind", "verdict").agg(
        F.min(sort_key)["token"].alias("token")
    )
    return index.withColumn("regex", _rule_regex())


def _rule_regex() -> Column:
    host = F.substring_index("rule", "/", 1)
    path = F.substr("rule", F.length(host) + 1)
    subdomains = F.lit(r"^(?:[^/?]*\.)?")
    host_end = F.lit("(?![^/?])")
    site = F.concat(
        subdomains, _escape_regex(_ascii_lower(host)), host_end, _escape_regex(path)
    )
    # Atomic groups pin each part between wildcards to its first match, which avoids backtracking
    # on long URLs.
    parts = F.regexp_replace(
        F.regexp_replace("rule", r"[^\w*^]", r"\\$0"), r"\*+", ")(?>.*?"
    )
    pattern = F.format_string(
        "(?is)^(?>.*?%s)", F.replace(parts, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
    )
    return F.when(F.col("kind") == "site", site).otherwise(pattern)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\W", r"\\$0")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
