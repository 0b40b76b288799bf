"""Judge URLs by host and path rules, and by a tree of path templates per host.

Paths of a host are generalised level by level: where a level's segments hardly
repeat they become a wildcard. Sibling branches whose labelled pages don't differ
in their share of good ones are merged and judged by their summed labels;
templates of branches with a low share are blocked.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbridge.llm.common import cut

# A level varies if it has at least this share of distinct segments among its distinct paths.
VARIES = 0.5
# Standard errors by which a branch must differ from the siblings it is merged with to part from them.
APART = 2.0
# Labelled pages that the prior of a branch or host is worth.
PRIOR = 5.0
# Share of good pages under which a template is blocked.
LEAST_PURITY = 0.2


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits columns ``host`` and ``path``; null if none.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = (((F.col("host") == name) | F.col("host").endswith("." + name))
                & F.col("path").startswith(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def templates(urls: DataFrame) -> DataFrame:
    """Template of each (host, path) of ``urls`` (host, path, labelled, good), a row each.

    Goes on level by level with the paths that have a further segment. A path
    that is alone in its branch is done: each further level has one segment for
    one path, a wildcard. So a single deep URL costs no level of its own.
    """
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    rest = urls.withColumn("segments", segments).withColumn("template", F.lit(""))
    done, level = rest.where("false"), 0
    while not rest.isEmpty():
        tree = rest.withColumn("segment", F.get("segments", F.lit(level)))
        spread = (tree.groupBy("host", "template", "segment")
                  .agg(F.count("*").alias("n")).groupBy("host", "template")
                  .agg((F.count("*") >= VARIES * F.sum("n")).alias("varies"), (F.sum("n") == 1).alias("alone")))
        left = F.when(F.col("alone"), F.size("segments") - level).otherwise(1)
        tree = cut(tree.join(spread, ["host", "template"])
                   .withColumn("template", F.concat("template", F.when(F.col("varies"), F.repeat(F.lit("/*"), left))
                                                    .otherwise(F.concat(F.lit("/"), "segment"))))
                   .drop("varies", "segment"))
        level += 1
        ended = F.col("alone") | (F.size("segments") == level)
        done = done.unionByName(tree.where(ended).drop("alone"))
        rest = tree.where(~ended).drop("alone")
    return done.drop("segments")


def merged_branches(leaves: DataFrame) -> DataFrame:
    """Add ``branch`` to ``leaves`` (host, template, labelled, good): the merged branch each belongs to.

    From the top of a host's tree downwards, all siblings begin as one branch.
    Those whose share of good pages is APART standard errors below or above
    their branch's part from it as two branches, until no sibling differs from
    its own. The children of a merged branch are siblings on the next level; where
    each sibling is a single template, the next level would test the same again.
    """
    leaves = cut(leaves.withColumn("branch", F.lit("")))
    level, parts, branch = 1, 0, ["host", "branch"]
    sums = [F.sum(c).alias(c) for c in ("labelled", "good")]
    while True:
        sibling = F.substring_index("template", "/", level + 1)
        siblings = leaves.groupBy(*branch, sibling.alias("sibling")).agg(
            *sums, (F.count("*") > 1).alias("deeper"))
        mixed = (siblings.groupBy(*branch).agg(F.sum("labelled").alias("n"), F.sum("good").alias("n_good"),
                                               F.max("deeper").alias("any_deeper"))
                 .where("n_good > 0 and n_good < n").withColumn("share", F.col("n_good") / F.col("n")))
        own = (F.col("good") + PRIOR * F.col("share")) / (F.col("labelled") + PRIOR)
        error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + PRIOR))
        side = F.when(own < F.col("share") - APART * error, "-").when(own > F.col("share") + APART * error, "+")
        tested = cut(siblings.join(mixed, branch).select(*branch, "sibling", side.alias("side"), "any_deeper"))
        parted = tested.where("side is not null").drop("any_deeper")
        if not parted.isEmpty():
            parts += 1
            name = F.coalesce(F.concat("side", F.lit(str(parts))), F.lit(""))
            leaves = cut(leaves.withColumn("sibling", sibling).join(parted, [*branch, "sibling"], "left")
                         .withColumn("branch", F.concat("branch", name)).drop("sibling", "side"))
        elif tested.where("any_deeper").isEmpty():
            return leaves
        else:
            level += 1


def template_purity(tree: DataFrame) -> DataFrame:
    """(host, template, purity) of every template of ``tree``.

    A template has the share of good pages of its merged branch, smoothed towards
    its host's; a host's is smoothed towards the share of all labelled pages, and
    is what counts where all of the host is one branch.
    """
    sums = [F.sum(c).alias(c) for c in ("labelled", "good")]
    leaves = merged_branches(tree.groupBy("host", "template").agg(*sums))
    branches = leaves.groupBy("host", "branch").agg(*sums)
    hosts = branches.groupBy("host").agg(F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"),
                                         F.count("*").alias("n"))
    labelled, good = hosts.agg(F.sum("all_labelled"), F.sum("all_good")).first()
    overall = (good or 0) / labelled if labelled else 1.0
    prior = (F.col("all_good") + PRIOR * overall) / (F.col("all_labelled") + PRIOR)
    own = (F.col("good") + PRIOR * F.col("prior")) / (F.col("labelled") + PRIOR)
    judged = (branches.join(hosts.withColumn("prior", prior), "host")
              .select("host", "branch", F.when(F.col("n") == 1, F.col("prior")).otherwise(own).alias("purity")))
    return leaves.join(judged, ["host", "branch"]).select("host", "template", "purity")


def judge(pages: DataFrame, labels: DataFrame, rules: dict[str, str], id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, template, purity, verdict) of every row.

    ``labels`` (url, good: boolean) are labelled URLs; ``rules`` map ``host/path``
    to allow or block, and the longest fitting rule decides. Other URLs are
    blocked if their template's purity is under LEAST_PURITY. A null URL, or one
    without ``://``, has an empty host and path and is judged like any other;
    repeated rows are judged each. An empty table gives no rows.
    """
    parts = [host(F.col("url")).alias("host"), path(F.col("url")).alias("path")]
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", *parts)
    known = labels.select("url", F.col("good").cast("long").alias("good")).where("good is not null")
    seen = (rows.select("host", "path", F.lit(0).alias("labelled"), F.lit(0).alias("good"))
            .unionByName(known.select(*parts, F.lit(1).alias("labelled"), "good"))
            .groupBy("host", "path").agg(*[F.sum(c).alias(c) for c in ("labelled", "good")]))
    tree = templates(cut(seen))
    judged = tree.join(template_purity(tree), ["host", "template"]).select("host", "path", "template", "purity")
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    return (rows.join(judged, ["host", "path"]).withColumn("rule", rule_for(rules))
            .select("id", "host", "path", "rule", "template", "purity", F.coalesce(
                decided, F.when(F.col("purity") < LEAST_PURITY, F.lit("block")).otherwise(F.lit("allow")))
                .alias("verdict")))
