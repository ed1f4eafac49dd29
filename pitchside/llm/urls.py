"""Filter pages using host and path rules and a URL blocklist. No Python runs on the executors.

The blocklist may be far too large to broadcast, and very few pages match it. A blocked Bloom filter of its canonical
URLs rules out most pages map-side. Only the possible hits are shuffled for an exact hash join against the blocklist,
which removes the false positives.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.llm.bloom import BlockedBloomFilter
from pitchside.llm.documents import row_struct
from pitchside.operators.joins import SaltedFacts

# Captures the host, path and query after the first "://".
_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the requested page.
_TRACKING = r"(?i)^(utm_[^=]*|fbclid|gclid|ref)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case host and its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("A rule's verdict is 'allow' or 'block'.")

    @property
    def name(self) -> str:
        """The host and the path, as in `example.org/news/`."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host between the first "://" and the path, lower-casing A-Z. Empty if the URL has no "://"."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, leading "www.", default port, trailing dot or slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    parameters = F.split(F.regexp_extract(url, _PARTS, 3), "&")
    query = F.array_join(
        F.sort_array(
            F.filter(parameters, lambda pair: (pair != "") & ~pair.rlike(_TRACKING))
        ),
        "&",
    )
    path_and_query = F.concat_ws(
        "?", F.rtrim(extract_path(url), F.lit("/")), F.nullif(query, F.lit(""))
    )
    return F.concat(F.nullif(host, F.lit("")), path_and_query)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`. Block rules win ties."""
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: float = 16,
) -> DataFrame:
    """Classify pages (`page_id`, `url`), returning `row`, `host`, `path`, `canonical_url`, `rule` and `verdict`.

    `rules` should be small, and the longest matching rule takes precedence. If none matches, a page is blocked when
    its canonical URL matches that of a `url` in `blocklist` (`is_listed`). `possible_hit` is the Bloom filter result.

    URLs that are null, empty or missing "://" have an empty host and path and are allowed; in the blocklist they are
    ignored. Long URLs are compared in full. Rows are classified independently regardless of id, and the blocklist is
    deduplicated. Other columns pass through in `row`. Empty input gives no rows, and an empty blocklist blocks nothing.
    """
    url = F.col("url")
    entries = materialize(
        blocklist.select(canonical_url(url).alias("canonical_url")).distinct()
    ).dropna()
    bloom = BlockedBloomFilter.of(entries, "canonical_url", bits_per_key)
    # Include the id so that salting can spread a hot URL across several tasks.
    keyed = pages.select(
        "page_id", canonical_url(url).alias("canonical_url"), row_struct()
    )

    lookup = entries.withColumn("is_listed", F.lit(True))
    hits = SaltedFacts(bloom.possible_hits(keyed), ["canonical_url"]).join(
        lookup, "left", "shuffle_hash"
    )
    hits = hits.fillna({"is_listed": False}).withColumn("possible_hit", F.lit(True))
    misses = bloom.misses(keyed).withColumns(
        {"is_listed": F.lit(False), "possible_hit": F.lit(False)}
    )

    url_parts = {
        "host": extract_host(F.col("row.url")),
        "path": extract_path(F.col("row.url")),
    }
    with_rules = (
        misses.unionByName(hits)
        .withColumns(url_parts)
        .withColumn("rule", _longest_matching_rule(rules))
    )
    verdict_expr = "coalesce(rule.verdict, if(is_listed, 'block', 'allow')) AS verdict"
    return with_rules.selectExpr(
        "row",
        "host",
        "path",
        "rule.name AS rule",
        verdict_expr,
        "canonical_url",
        "possible_hit",
        "is_listed",
    )


def drop_blocked(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return the pages that `classify_urls` allows, with their original columns."""
    return (
        classify_urls(pages, blocklist, rules)
        .filter("verdict = 'allow'")
        .select("row.*")
    )
