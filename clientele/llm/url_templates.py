"""URL filtering by host and path rules, then by learned path templates.

Where no rule fits, a page is judged by its template.  Per host, a tree of path
segments is grown level by level.  A branch keeps its own name if it has enough
labelled pages and its share of poor ones differs significantly from that of its
parent; all other branches merge into a wildcard.  A template is
blocked if its purity, the smoothed share of good pages, is far below that of all
pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import join_by_size, stored

LEAST_PAGES = 20                                   # labelled ones, of a branch with its own name
SIGNIFICANT_Z = 3.0
PRIOR_PAGES = 20.0
POOR_ODDS = 3.0                                    # of a blocked template, over those of all pages


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lowered, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Longest rule (``host/path``) that fits the URL, or null.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        of_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(of_host & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to pages with host, path and poor (true, false or null).

    Every level costs one aggregation over narrow rows.  Growth ends, at any depth,
    when no node is left that has both good and poor pages and enough of them.
    """
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    pages = pages.withColumn("template", F.lit(""))
    node, level = ["host", "template"], 0
    while True:
        child = F.get(segments, F.lit(level))
        branches = stored(pages.where(child.isNotNull()).groupBy(*node, child.alias("child"))
                          .agg(F.count("poor").alias("n"), F.sum(F.col("poor").cast("int")).alias("bad")))
        nodes = stored(branches.groupBy(*node).agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
                       .where(f"all_n >= {LEAST_PAGES} and all_bad > 0 and all_bad < all_n"))
        if nodes.isEmpty():
            rest = F.repeat(F.lit("/*"), F.greatest(F.size(segments) - level, F.lit(0)))
            return pages.withColumn("template", F.concat("template", rest))
        rate = F.col("all_bad") / F.col("all_n")
        gap = F.abs(F.col("bad") / F.col("n") - rate)
        distinct = gap > SIGNIFICANT_Z * F.sqrt(rate * (1 - rate) / F.col("n"))
        named = stored(join_by_size(branches.where(f"n >= {LEAST_PAGES}"), nodes, node, "inner", 300)
                       .where(distinct).select(*node, "child", F.lit(True).alias("named")))
        pages = join_by_size(pages.withColumn("child", child), named, [*node, "child"], "left", 500)
        step = F.when(F.col("named"), F.col("child")).otherwise(F.lit("*"))
        pages = stored(pages.withColumn("template", F.when(F.col("child").isNull(), F.col("template"))
                                        .otherwise(F.concat("template", F.lit("/"), step))).drop("child", "named"))
        level += 1


def judge_urls(pages: DataFrame, rules: dict[str, str], poor: Column) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule, verdict, template, purity.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; ``poor`` marks pages
    known to be poor (true) or good (false).  A null or malformed URL has an
    empty host and path and is judged with all others like it.  Without any
    marks every template is allowed.
    """
    host, path = url_parts(F.col("url"))
    facts = stored(pages.select("page_id", host.alias("host"), path.alias("path"), poor.alias("poor")))
    overall = facts.agg(F.avg((~F.col("poor")).cast("int"))).first()[0]
    prior = 1.0 if overall is None else float(overall)
    judged = stored(path_templates(facts))
    good = F.sum((~F.col("poor")).cast("int"))
    purity = (judged.groupBy("host", "template")
              .agg(((F.coalesce(good, F.lit(0)) + PRIOR_PAGES * prior)
                    / (F.count("poor") + PRIOR_PAGES)).alias("purity")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()],
                         F.lit(None).cast("string"))
    # Odds are compared without a division: all pages may be good, or none.
    poorer = (1 - F.col("purity")) * prior > POOR_ODDS * F.col("purity") * (1 - prior)
    learned = F.when(poorer | (F.col("purity") == 0), "block").otherwise("allow")
    return (join_by_size(judged, purity, ["host", "template"], "left", 300)
            .withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, learned))
            .select("page_id", "host", "path", "rule", "verdict", "template", "purity"))
