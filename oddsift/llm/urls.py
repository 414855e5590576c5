"""URL allow and block rules, with blocks propagated through redirects and canonical links. SQL functions only."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from oddsift.llm.components import find_connected_components
from oddsift.llm.frames import quoted_col, lean_steps
from oddsift.operators.joins import LookupTable, lookup
from oddsift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures link and meta tags. Comments and scripts are matched too, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)\Alink(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)\Ameta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if absent."""
    return _part(url, r"://[^/?#]*([^?#]*)")


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list of ``(action, host, path)`` tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.tvf.inline(
        rows.cast("array<struct<action: string, host: string, path: string>>")
    )


def extract_aliases(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return a ``source`` and an absolute ``target`` URL for each canonical link and meta refresh in the HTML."""
    tag = explode(regexp_extract_all(quoted_col(html_col), lit(_TAG_PATTERN), 1))
    href = concat(
        regexp_extract("tag", _CANONICAL_LINK_PATTERN, 1),
        regexp_extract("tag", _META_REFRESH_PATTERN, 1),
    )
    return (
        pages.select(quoted_col(url_col).alias("source"), tag.alias("tag"))
        .select("source", replace(href, lit("&amp;"), lit("&")).alias("href"))
        .filter("href != ''")
        .select("source", _resolve_href(col("source"), col("href")).alias("target"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row of ``pages``.

    A rule has an ``action``, a ``host`` and a ``path``. It matches URLs on that host and its subdomains by path
    prefix. The longest matching rule determines the verdict, and allow rules win ties. Rules with a null field
    or an unknown action are ignored.

    ``aliases`` has a ``source`` and a ``target`` URL per redirect or canonical link. URLs connected by these links,
    in either direction and over any number of hops, are treated as the same page, ignoring scheme and fragment. A URL
    with no matching rule is blocked if a rule blocks any of its aliases (reported in ``blocked_alias``), and is
    allowed otherwise. An explicit allow overrides an inherited block, but only for the URLs that it matches.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no alias, and is allowed. Duplicate
    rows and null ids are evaluated like any other row, extra columns are ignored, and empty input returns no rows.
    """
    with lean_steps(pages.sparkSession):
        edges = aliases.select(
            _normalize_url(col("source")).alias("a"),
            _normalize_url(col("target")).alias("b"),
        )
        components = find_connected_components(materialize(edges).filter("a != b"))
        alias_urls = components.select("component", *_parse_url_parts(col("node")))
        urls = pages.select(
            quoted_col(id_col).alias("id"), *_parse_url_parts(quoted_col(url_col))
        )
        host_rules = _build_host_rule_lookup(
            urls.select("host").union(alias_urls.select("host")).distinct(), rules
        )

        blocked_aliases = _with_best_matching_rule(alias_urls, host_rules).filter(
            col("winner.action") == BLOCK
        )
        block_reasons = blocked_aliases.groupBy("component").agg(
            F.min("address").alias("reason")
        )
        propagated_blocks = (
            lookup(components, block_reasons, ["component"])
            .dropna()
            .selectExpr("node AS address", "reason")
        )
        evaluated_urls = lookup(
            _with_best_matching_rule(urls, host_rules), propagated_blocks, ["address"]
        )
    inherited_reason = when(isnull("winner"), col("reason"))
    return evaluated_urls.select(
        col("id").alias(id_col),
        "host",
        "path",
        "winner.rule",
        when(inherited_reason.isNotNull(), BLOCK)
        .otherwise(coalesce("winner.action", lit(ALLOW)))
        .alias("verdict"),
        regexp_replace(inherited_reason, r"\A://", "").alias("blocked_alias"),
    )


def _build_host_rule_lookup(hosts: DataFrame, rules: DataFrame) -> LookupTable:
    """Map each host to the rules for it and its parent domains, highest precedence first."""
    valid_rules = rules.select(
        "action", _ascii_lower(col("host")).alias("domain"), "path"
    ).dropna()
    valid_rules = valid_rules.filter(
        col("action").isin(ALLOW, BLOCK) & (col("domain") != "")
    )
    rule_name = concat("domain", "path")
    rule_struct = struct(
        (-length(rule_name)).alias("priority"),
        "action",
        rule_name.alias("rule"),
        "path",
    )
    domain_rules = LookupTable.store(
        valid_rules.groupBy("domain").agg(collect_set(rule_struct).alias("rules")),
        depth=F.max(size(split("domain", r"\."))),
    )
    depths = f"sequence(1, {domain_rules.measured['depth'] or 1})"
    domains = expr(
        f"explode(array_distinct(transform({depths}, depth -> substring_index(host, '.', -depth))))"
    )
    matches = domain_rules.attach(
        hosts.withColumn("domain", domains), ["domain"]
    ).dropna()
    return LookupTable.store(
        matches.groupBy("host").agg(
            sort_array(flatten(collect_list("rules"))).alias("rules")
        )
    )


def _with_best_matching_rule(urls: DataFrame, rules: LookupTable) -> DataFrame:
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    return (
        rules.attach(urls, ["host"])
        .withColumn("winner", get(matching_rules, 0))
        .drop("rules")
    )


def _parse_url_parts(url: Column) -> list[Column]:
    return [
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _normalize_url(url).alias("address"),
    ]


def _normalize_url(url: Column) -> Column:
    """Return the URL without its scheme and fragment, or null if it has no host."""
    path = regexp_replace(extract_path(url), r"\A\z", "/")
    return when(
        extract_host(url) != "",
        concat(lit("://"), extract_host(url), path, _part(url, r"://[^?#]*([^#]*)")),
    )


def _resolve_href(base: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL (RFC 3986, section 5.2); null for a fragment-only reference."""
    path, origin = _part(href, r"\A([^?#]*)"), _part(base, r"(?s)\A(.*?://[^/?#]*)")
    base_dir = concat(_part(extract_path(base), r"(?s)\A(.*)/"), lit("/"))
    merged_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = regexp_extract_all(
        regexp_replace(merged_path, r"(/\.\.?)\z", "$1/"), lit("/([^/]*)"), 1
    )
    resolved_url = concat(
        origin,
        aggregate(segments, lit(""), apply_segment),
        _part(href, r"(?s)([?#].*)"),
    )
    return (
        when(href.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), concat(_part(base, r"(?s)\A(.*?:)//"), href))
        .when(~href.startswith("#"), resolved_url)
    )


def _part(text: Column, regex: str) -> Column:
    return coalesce(regexp_extract(text, regex, 1), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
