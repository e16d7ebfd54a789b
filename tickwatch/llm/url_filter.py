"""Classify URLs with allow and block rules, propagating decisions across URL aliases.

A blocked page is often reachable through other URLs, such as a shortener that redirects to it or a
mirror that declares it canonical. These links form a graph in which each connected component holds
the URLs of one page. A URL with no matching rule inherits its component's decision.
"""

from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.documents import sanitize_text
from tickwatch.llm.urls import normalize_url, ascii_lower, extract_host, extract_path
from tickwatch.operators.components import with_component
from tickwatch.operators.joins import broadcast_if_small, lookup_join
from tickwatch.session import materialize_scratch_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

# Group 1 captures a link or meta tag. Comments and scripts are matched only to skip them.
_HEAD_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)


class _AliasTagParser(HTMLParser):
    """Collect target URLs from canonical link and meta refresh tags."""

    def __init__(self) -> None:
        super().__init__()
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = {name: value or "" for name, value in attrs}
        if tag == "link" and "canonical" in values.get("rel", "").lower().split():
            self.targets.append(values.get("href", "").strip())
        elif tag == "meta" and values.get("http-equiv", "").lower() == "refresh":
            self.targets.append(
                values.get("content", "").partition("=")[2].strip(" \t\n'\"")
            )


def _resolve_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"url": pa.string(), "target": pa.string()})
    for batch in batches:
        links = []
        for url, tag in zip(batch["url"].to_pylist(), batch["tag"].to_pylist()):
            with suppress(ValueError):
                parser = _AliasTagParser()
                parser.feed(tag)
                links += [
                    {"url": url, "target": urljoin(url, target)}
                    for target in parser.targets
                    if target
                ]
        yield pa.RecordBatch.from_pylist(links, schema)


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of each canonical link and meta refresh in `html`.

    Targets that cannot be parsed as URLs are skipped.
    """
    tags = F.regexp_extract_all(sanitize_text("html"), F.lit(_HEAD_TAG_PATTERN))
    return (
        pages.select(sanitize_text("url"), F.explode(tags).alias("tag"))
        .filter(F.col("tag").rlike("(?i)canonical|refresh"))
        .mapInArrow(_resolve_targets, "url string, target string")
    )


def _parent_domains(host: Column, max_labels: int) -> Column:
    """Return the host's domain suffixes, from one label up to `max_labels` labels."""
    num_labels = F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(max_labels))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each `url`'s `host` and `path`, and its best-matching `rule` and `action`, if any.

    Each path is truncated to every prefix length used by its domain's rules, and the prefixes serve
    as join keys. This avoids comparing a URL with every rule for its domain.
    """
    urls = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    rule = F.concat("domain", "prefix").alias("rule")
    rank = F.struct(
        F.length(rule), F.col("action") == ALLOW, F.length("domain"), rule, "action"
    )
    prefix_lengths = materialize_scratch_table(
        rules.select("domain", F.length("prefix").alias("length")).distinct()
    )
    best_matches = (
        urls.select("host", "path")
        .withColumn("domain", F.explode(_parent_domains(F.col("host"), max_labels)))
        .join(broadcast_if_small(prefix_lengths), "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(broadcast_if_small(rules), ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
    )
    return lookup_join(
        urls,
        best_matches.select("host", "path", "best.rule", "best.action"),
        ["host", "path"],
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return materialize_scratch_table(
        rules.filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .select(
            "action",
            ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .distinct()
    )


def _resolve_alias_rules(aliases: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each linked `address` to its component's decision, omitting components with no rule."""
    endpoints = {
        "source": normalize_url(F.col("url")),
        "destination": normalize_url(F.col("target")),
    }
    edges = materialize_scratch_table(
        aliases.withColumns(endpoints).filter("source != destination")
    )
    urls = edges.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    # 'allow' sorts before 'block', so taking the minimum gives allow rules precedence.
    decision = F.when(F.isnotnull("rule"), F.struct("action", "rule", "url"))
    nodes = materialize_scratch_table(
        _with_matching_rule(urls, rules)
        .groupBy(normalize_url(F.col("url")).alias("address"))
        .agg(F.min(decision).alias("decision"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    for endpoint in endpoints:
        node_ids = nodes.select(
            F.col("address").alias(endpoint), F.col("node").alias(f"{endpoint}_node")
        )
        edges = edges.join(node_ids, endpoint)
    members = with_component(
        nodes, "node", edges.select("source_node", "destination_node"), "page"
    )
    decisions = members.groupBy("page").agg(F.min("decision").alias("alias")).dropna()
    return lookup_join(members, decisions, ["page"], "inner").select("address", "alias")


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `alias_rule` and `alias_url` per row.

    `pages` has `page_id`, `url` and `html`; `rules` has `action` (allow or block), `host` and
    `path`. A rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    The longest rule takes precedence, with ties resolved in favour of allow. Rules with no host or
    an unknown action are ignored, and a null rule path matches every path.

    Aliases come from canonical links and meta refreshes in the HTML, and from crawler `redirects`
    (`url`, `target`). They are symmetric and transitive, including through URLs not in `pages`. A
    URL with no matching rule is allowed if a rule allows any alias, otherwise blocked if a rule
    blocks one, and allowed by default. `alias_rule` and `alias_url` identify that rule and alias.

    A URL that is null or lacks `://` has an empty host and path, has no aliases, and is allowed.
    Null HTML yields no aliases. Every row is classified, including duplicates and rows with no ID.
    URLs and pages are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    rules = _normalize_rules(rules)
    aliases = extract_aliases(pages)
    if redirects is not None:
        aliases = aliases.union(redirects.select("url", "target"))
    urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"), sanitize_text("url")
    )
    urls_with_rules = _with_matching_rule(urls, rules).withColumn(
        "address", normalize_url(F.col("url"))
    )
    alias = F.when(F.isnull("rule"), F.col("alias"))
    return urls_with_rules.join(
        materialize_scratch_table(_resolve_alias_rules(aliases, rules)),
        "address",
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("action", alias["action"], F.lit(ALLOW)).alias("verdict"),
        alias["rule"].alias("alias_rule"),
        alias["url"].alias("alias_url"),
    )
