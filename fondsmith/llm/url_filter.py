"""URL allow and block rules, with blocks propagated to a page's aliases.

Redirects and canonical links form a graph of normalized URLs. Each connected component is a set of
equivalent URLs, and blocking one of them blocks all the others, except those that a rule explicitly
allows. Implemented entirely with DataFrame operations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.components import find_connected_components
from fondsmith.llm.frames import ascii_lower, stored
from fondsmith.llm.urls import (
    normalize_url,
    extract_alias_references,
    extract_host,
    extract_path,
    resolve_url,
)
from fondsmith.operators.staging import stage_frame, stage_with_metrics

ALLOW, BLOCK = "allow", "block"
_BROADCAST_BYTES = 32 << 20


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` per distinct matched ``host`` and ``path``."""
    rules, metrics = stage_with_metrics(
        rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
        ).select(
            "verdict",
            ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        ),
        labels=F.max(F.size(F.split("domain", r"\."))),
        bytes=F.sum(F.octet_length("domain") + F.octet_length("prefix") + 64),
    )
    if (metrics["bytes"] or 0) <= _BROADCAST_BYTES:
        rules = F.broadcast(rules)
    depths = f"sequence(1, {metrics['labels'] or 1})"
    domains = (
        f"array_distinct(transform({depths}, n -> substring_index(host, '.', -n)))"
    )
    precedence = "struct(-length(domain || prefix), verdict, domain || prefix AS rule)"
    return stage_frame(
        urls.selectExpr("host", "path", f"explode({domains}) AS domain")
        .join(rules, "domain")
        .filter("startswith(path, prefix)")
        .groupBy("host", "path")
        .agg(F.expr(f"min({precedence}) AS best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = F.col("url")
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "address": normalize_url(url),
    }
    return df.withColumns(parts)


def _with_alias_set(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "address"), "address", "left")
    return joined.withColumn("alias_set", F.coalesce("component", "address"))


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per page.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has ``verdict`` (allow or block),
    ``host`` and ``path``, and may be of any size. ``redirects`` has the ``url`` and ``target`` of
    redirects seen by a crawler, which supplement the pages' canonical links and meta refreshes.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule wins, and allow wins a tie. A page with no matching rule is blocked if any chain of links,
    in either direction and through crawled or uncrawled URLs, connects it to a URL blocked by a
    rule; ``blocked_alias`` is then the first such URL in sort order. Otherwise it is allowed.

    A null URL or one without ``://`` has an empty host and path, has no aliases and is allowed.
    Null or empty HTML has no links, and HTML is never truncated. Every row gets a result, including
    duplicates and rows with a null id. Rules without a host or a known verdict are ignored, and a
    null rule path matches every path. Other columns are ignored. Empty input gives an empty result.
    """
    references = extract_alias_references(F.col("html")).alias("references")
    crawled = stored(_with_url_parts(pages.select("page_id", "url", references)))
    links = crawled.selectExpr("url", "explode(references) AS target")
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = stage_frame(
        links.withColumn("target", resolve_url(F.col("target"), F.col("url")))
    )
    components = find_connected_components(
        links.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    )

    link_urls = _with_url_parts(links.selectExpr("explode(array(url, target)) AS url"))
    all_urls = link_urls.unionByName(crawled.select(link_urls.columns))
    matches = _find_best_rules(all_urls, rules)
    blocked = all_urls.join(
        matches.filter(F.col("verdict") == BLOCK), ["host", "path"], "left_semi"
    )
    blocked_sets = stage_frame(
        _with_alias_set(blocked, components)
        .groupBy("alias_set")
        .agg(F.min("url").alias("culprit"))
    )
    inherited_verdict = F.when(F.col("culprit").isNull(), ALLOW).otherwise(BLOCK)
    return (
        _with_alias_set(crawled.join(matches, ["host", "path"], "left"), components)
        .join(blocked_sets, "alias_set", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", inherited_verdict).alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("culprit")).alias("blocked_alias"),
        )
    )
