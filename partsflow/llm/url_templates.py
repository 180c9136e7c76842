"""Allow or block decisions for URLs, from explicit rules and from a tree of path templates, with DataFrame functions only.

Explicit rules decide first.  For the rest, each host has a tree of path templates: variable parts of a path (numbers,
hashes, branches with very many children) become wildcards.  Pages that rules decide are the labelled ones.  A branch
whose share of blocked pages does not differ significantly from that of its siblings is merged with them.  A template is
blocked if that share, smoothed towards its parents on the same host, reaches ``BLOCKED_FROM``.  Other hosts are no
evidence: where the first path segment of a host has no labelled pages, everything below it is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsflow.llm.texts import table

#: (verdict, host and path prefix) of the rules that hold for this corpus.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
#: Path segments that the tree tells apart; what follows is one more branch.
DEPTH = 3
#: A branch with more children than this has them replaced by a wildcard.
MANY_CHILDREN = 50
#: Standard deviations by which a branch must differ from its siblings to stand alone.
DIFFERS_FROM = 2.0
#: Weight of the smoothing, in pages, and the smoothed share of blocked pages from which a template is blocked.
SMOOTHING, BLOCKED_FROM = 10.0, 0.5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty if ``url`` is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits the host or a parent domain; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def path_parts(path: Column) -> list[Column]:
    """The first ``DEPTH`` segments of a path and the rest, with numbers and hashes as wildcards; empty beyond its end."""
    plain = F.regexp_replace(F.regexp_replace(path, r"(?<=/)[0-9a-fA-F-]{16,}(?=[/.]|$)", "{hash}"), r"[0-9]+", "{n}")
    parts = F.split(F.regexp_replace(plain, "^/", ""), "/", DEPTH + 1)
    return [F.coalesce(F.get(parts, k), F.lit("")) for k in range(DEPTH + 1)]


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """All rows of ``pages`` (``page_id``, ``url``): ``page_id, host, path, rule, verdict, template, blocked_share``.

    ``verdict`` is ``allow`` or ``block``, also for null and malformed URLs, which share one empty host and template.
    ``blocked_share`` is null where no labelled pages tell it.
    """
    host, path = split_url(F.col("url"))
    levels = [f"s{k}" for k in range(DEPTH + 1)]
    known = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = known.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"), *[p.alias(n) for p, n in zip(path_parts(F.col("path")), levels, strict=True)])

    blocked = F.sum((F.col("ruled") == "block").cast("long"))
    tree = known.groupBy("host", *levels).agg(F.count("ruled").alias("labelled"), F.coalesce(blocked, F.lit(0)).alias("blocked"))
    general = [f"g{k}" for k in range(DEPTH + 1)]
    for k, name in enumerate(levels):
        parent = ["host", *general[:k]]
        children = tree.groupBy(*parent).agg(F.countDistinct(name).alias("children"))
        tree = tree.join(children, parent).withColumn(general[k], F.when(F.col("children") > MANY_CHILDREN, "*").otherwise(F.col(name))).drop("children")

    counts = F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    branches = tree.groupBy("host", *general).agg(*counts)
    siblings = branches.groupBy("host", general[0]).agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    hosts = siblings.groupBy("host").agg((F.sum("all_blocked") / F.greatest(F.sum("all_labelled"), F.lit(1))).alias("host_share"))
    joined = branches.join(siblings.join(hosts, "host"), ["host", general[0]])
    usual = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    spread = F.sqrt(F.greatest(usual * (1 - usual), F.lit(0.01)) * F.greatest("labelled", F.lit(1)))
    alike = F.abs(F.col("blocked") - usual * F.col("labelled")) <= DIFFERS_FROM * spread
    own_labelled, own_blocked = (F.when(alike, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("labelled", "blocked"))
    parent = (F.col("all_blocked") + SMOOTHING * F.col("host_share")) / (F.col("all_labelled") + SMOOTHING)
    smoothed = joined.select(
        "host", *general, F.when(F.col("all_labelled") > 0, (own_blocked + SMOOTHING * parent) / (own_labelled + SMOOTHING)).alias("blocked_share"))
    decided = tree.select("host", *levels, *general).join(smoothed, ["host", *general]).select(
        "host", *levels, F.rtrim(F.concat_ws("/", F.lit(""), *general), F.lit("/")).alias("template"), "blocked_share")
    verdict = F.coalesce("ruled", F.when(F.col("blocked_share") >= BLOCKED_FROM, "block").otherwise("allow"))
    return known.join(decided, ["host", *levels], "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, root, "pages"))
