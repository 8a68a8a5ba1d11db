"""Allowlist and blocklist filtering of pages by URL and URL aliases.

Redirects and canonical links make URLs equivalent. Connected components over those links
propagate a block from any URL to all its aliases, except those that a rule explicitly allows.
Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.columns import column, prevent_filter_pushdown
from fundlens.operators.components import connected_components
from fundlens.operators.joins import skew_join
from fundlens.sources.scratch import materialise, materialise_with_metrics, release

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*+&?"
_MAX_PARENT_SEGMENTS = 8


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(action, host, path)`` rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), F.lit(""))
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit(""))


def normalise_url(url: Column) -> Column:
    """Strip a URL's scheme, fragment and tracking parameters. Return null if it has no host."""
    query = F.regexp_replace(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, F.rtrim(query, F.lit("?&"))
    )


def extract_alias_links(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract canonical links and ``meta`` redirects as rows of ``url`` and absolute ``target``.

    Only the first tag of each kind outside HTML comments is used. Null HTML yields no links.
    """
    html = F.col("html")
    canonical = _extract_attribute(
        _extract_tag(html, "link", "rel", "canonical"), "href"
    )
    refresh = _extract_attribute(
        _extract_tag(html, "meta", "http-equiv", "refresh"), "content"
    )
    redirect = F.regexp_extract(
        refresh, r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""", 1
    )
    reference = F.replace(F.trim("reference"), F.lit("&amp;"), F.lit("&"))
    return (
        pages.select(column(url_column).alias("url"), column(html_column).alias("html"))
        .filter(html.rlike(r"<(?i:(?:link|meta)\s[^<>]*?(?:canonical|refresh))"))
        .select(
            "url",
            prevent_filter_pushdown(
                F.regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", "")
            ),
        )
        .toDF("url", "html")
        .select("url", F.explode(F.array(canonical, redirect)).alias("reference"))
        .filter(reference != "")
        .select(
            "url",
            prevent_filter_pushdown(_resolve_url(F.col("url"), reference)).alias(
                "target"
            ),
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per row.

    ``rules`` has ``action``, ``host`` and ``path`` columns, and may be large. A rule matches pages
    on its host or any subdomain by path prefix. The longest match takes precedence, and allow
    rules win ties. ``links`` has ``url`` and ``target`` columns, from ``extract_alias_links`` or a
    crawler's redirects; neither endpoint has to be in ``pages``.

    A page with no matching rule is blocked if links in either direction connect it to a URL that a
    rule blocks. Its ``blocked_alias`` is the first such URL in sort order. Otherwise it is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Links and rules
    containing nulls are ignored. Every row is evaluated, even with a null or duplicate id. Other
    columns are ignored, and empty input gives empty output.
    """
    rules, metrics = materialise_with_metrics(
        rules.select("action", _ascii_lower(F.col("host")).alias("suffix"), "path")
        .dropna()
        .distinct(),
        depth=F.max(F.size(F.split("suffix", r"\."))),
        reach=F.max(F.length("path")),
        unknown=F.min(F.when(~F.col("action").isin(ALLOW, BLOCK), F.col("action"))),
    )
    if metrics["unknown"] is not None:
        raise ValueError(f"A rule must allow or block, not {metrics['unknown']!r}")
    with_rule = partial(
        _with_matching_rule, rules, metrics["depth"] or 1, metrics["reach"] or 0
    )
    url = column(url_column)
    parsed_urls = pages.select(
        column(id_column).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        normalise_url(url).alias("node"),
    )
    aliases = _blocked_aliases(links, with_rule)
    joined = skew_join(
        with_rule(parsed_urls), aliases, ["node"], spread_by=["page_id"], how="left"
    )
    release(rules)
    inherited = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "rule.action", F.when(inherited.isNotNull(), BLOCK), F.lit(ALLOW)
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        inherited.alias("blocked_alias"),
    )


def _blocked_aliases(
    links: DataFrame, with_rule: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    edge = F.struct(
        *(normalise_url(F.col(name)).alias(name) for name in ("url", "target"))
    )
    components = materialise(
        connected_components(links.select(F.inline(F.array(edge))).dropna())
    )
    url = F.concat(F.lit("://"), "node")
    parsed_urls = components.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    blocked = materialise(
        with_rule(parsed_urls)
        .filter(F.col("rule.action") == BLOCK)
        .groupBy("component")
        .agg(F.min("node").alias("blocked_alias"))
    )
    aliases = materialise(
        skew_join(components, blocked, ["component"], spread_by=["node"]).drop(
            "component"
        )
    )
    release(components, blocked)
    return aliases


def _with_matching_rule(
    rules: DataFrame, depth: int, reach: int, rows: DataFrame
) -> DataFrame:
    """Add the highest-precedence matching ``rule`` to each row.

    ``depth`` is the maximum number of host labels in a rule, and ``reach`` the maximum path length.

    Only distinct path lengths are collected per host suffix. Each length gives one prefix to join
    on, so a host can have any number of rules without collecting them into one row or task.
    """
    url_keys = ["host", "stem"]
    with_stem = rows.withColumn("stem", F.left("path", F.lit(reach)))
    suffixes = F.array(
        *(F.substring_index("host", ".", -size) for size in range(1, depth + 1))
    )
    distinct_keys = materialise(with_stem.select(*url_keys).distinct())
    candidates = distinct_keys.withColumn(
        "suffix", F.explode(F.array_distinct(suffixes))
    )
    lengths = rules.groupBy("suffix").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    prefixes = (
        skew_join(candidates, lengths, ["suffix"], spread_by=url_keys)
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("stem"))
        .select(*url_keys, "suffix", F.left("stem", "length").alias("path"))
    )
    name = F.concat("suffix", "path")
    rule = F.struct((-F.length(name)).alias("order"), "action", name.alias("name"))
    best_matches = materialise(
        skew_join(prefixes, rules, ["suffix", "path"], spread_by=url_keys)
        .groupBy(*url_keys)
        .agg(F.min(rule).alias("rule"))
    )
    release(distinct_keys)
    return skew_join(
        with_stem, best_matches, url_keys, spread_by=rows.columns, how="left"
    ).drop("stem")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_tag(html: Column, name: str, attribute: str, value: str) -> Column:
    lookahead = rf"""(?=[^<>]*?\s{attribute}\s*=\s*["']?{value}\b)"""
    return F.regexp_extract(html, rf"(?i)<{name}(?=\s){lookahead}[^<>]*+>", 0)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def _resolve_url(base: Column, reference: Column) -> Column:
    def prepend_base(prefix_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base, prefix_pattern, 0), reference)

    origin = F.regexp_extract(base, r"^.*?://[^/?#]*", 0)
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    path = F.concat(base_dir, F.lit("/"), reference)
    for _ in range(_MAX_PARENT_SEGMENTS):
        path = F.regexp_replace(
            path, r"/\.(?=/)|^/\.\.(?=/)|/(?!\.\.?/)[^/?#]++/\.\.(?=/)", ""
        )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base(r"^[^:]*:"))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.startswith("?"), prepend_base(r"^[^?#]*"))
        .when(reference.startswith("#"), prepend_base(r"^[^#]*"))
        .otherwise(F.concat(origin, path))
    )
