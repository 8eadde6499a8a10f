"""URL filtering by allow and block rules, with blocks propagated to aliases through redirects and canonical links.

A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or any subdomain whose path starts
with the rule's path. The longest match wins, and allow wins ties. A URL with no matching rule is blocked if it is
in the same connected component of the undirected link graph as a blocked URL.

An explicit allow takes precedence: an allowlisted URL neither inherits nor propagates a block. A spam page that
redirects to an allowlisted home page therefore does not block all the other pages that redirect there.

The implementation uses only built-in expressions, joins and aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapstar.llm import urls
from tapstar.llm.components import connected_components, relabel
from tapstar.llm.tables import MaterialisedTable, materialise
from tapstar.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Links come from each page's canonical link and meta refresh, from :func:`urls.normalize_url`, and from the
    optional crawl ``redirects`` (``url``, ``location``). They may pass through URLs that were never fetched.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` (host and path, or null), ``verdict``,
    ``alias_group``, and ``inherited_rule``: the rule that blocks an alias, if it determined the verdict.

    A URL that is null or has no host gets an empty host, no aliases and no rule, and is allowed. Null HTML
    contributes no links. Duplicate rows are preserved, other columns are ignored, and empty input returns an empty
    result. A rule with a null path matches every path; rules without a host or a valid verdict are ignored.
    """
    url = F.col("url")
    targets = F.array_append(
        urls.extract_target_urls(url, F.col("html")), urls.normalize_url(url)
    )
    parsed_pages = materialise(
        pages.select(
            "page_id",
            urls.host(url).alias("host"),
            urls.path(url).alias("path"),
            urls.address(url).alias("address"),
            F.transform(targets, urls.address).alias("targets"),
        )
    ).rows
    links = parsed_pages.select("address", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.select(urls.address(url), urls.address(F.col("location")))
        )

    rule_matches = materialise(
        _match_rules(
            links.select(F.explode(F.array("address", "target")).alias("address")),
            rules,
        )
    )
    components = connected_components(_exclude_allowlisted_links(links, rule_matches))
    blocked = relabel(
        rule_matches.rows.where(F.col("verdict") == BLOCK), "address", components
    )
    blocked_groups = materialise(
        blocked.groupBy(F.col("address").alias("alias_group")).agg(
            F.min("rule").alias("alias_rule")
        )
    )

    classified = parsed_pages.join(
        rule_matches.for_join(), "address", "left"
    ).withColumnRenamed("address", "alias_group")
    classified = relabel(classified, "alias_group", components).join(
        blocked_groups.for_join(), "alias_group", "left"
    )
    inherited_rule = F.when(F.col("rule").isNull(), F.col("alias_rule"))
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(inherited_rule.isNotNull(), BLOCK), F.lit(ALLOW)
        ).alias("verdict"),
        F.regexp_replace("alias_group", "^://", "").alias("alias_group"),
        inherited_rule.alias("inherited_rule"),
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each address that matches a rule."""
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    address = F.col("address")
    parsed = addresses.select(
        address, urls.host(address).alias("host"), urls.path(address).alias("path")
    )
    candidates = parsed.withColumn(
        "domain", F.explode(_domain_suffixes(F.col("host")))
    ).join(materialise(valid_rules).for_join(), "domain")
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = (
        candidates.where(F.startswith("path", "prefix"))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
    )
    return best_matches.select("address", "best.rule", "best.verdict")


def _domain_suffixes(host: Column) -> Column:
    """Return the host and all its parent domains."""
    depths = F.sequence(F.lit(1), F.size(F.split(host, r"\.")))
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", host, F.lit("."), -depth),
    )


def _exclude_allowlisted_links(
    links: DataFrame, rule_matches: MaterialisedTable
) -> DataFrame:
    allowed = rule_matches.for_join().where(F.col("verdict") == ALLOW).select("address")
    non_self_links = links.where(F.col("address") != F.col("target"))
    return non_self_links.join(allowed, "address", "left_anti").join(
        allowed.toDF("target"), "target", "left_anti"
    )
