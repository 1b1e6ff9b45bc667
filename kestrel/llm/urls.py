"""URL filtering by rules and, where no rule fits, by learned path templates.

Within a host, path segments that repeat are kept and variable ones become
``*``, which turns the paths into a tree of templates.  Sibling branches whose
labelled rates do not differ significantly are merged.  A template is rejected
when the smoothed share of bad labels in its branch exceeds a threshold.
Everything is DataFrame operations on the URL columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host and path prefix): the policy that comes before anything learned.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-case host and path of a URL column; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits a host or one of its parents and the path's start, else null."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    ordered = sorted((rule for _, rule in rules), key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def path_templates(paths: DataFrame, min_share: float = 0.05) -> DataFrame:
    """``paths`` (one row per host and path, seen ``n`` times) with each path's template and branch.

    A segment stays literal when at least two of the host's urls, and at least
    ``min_share`` of them, have it at that depth; others become ``*``.  The branch is
    the template without its last two segments.
    """
    segments = paths.select("host", "path", "n", F.posexplode(F.split("path", "/")).alias("depth", "segment"))
    common = segments.groupBy("host", "depth", "segment").agg(F.sum("n").alias("with_segment"))
    level = common.groupBy("host", "depth").agg(F.sum("with_segment").alias("at_depth"))
    literal = (common.where("with_segment > 1").join(level, ["host", "depth"])
               .where(F.col("with_segment") >= F.col("at_depth") * min_share)
               .select("host", "depth", "segment", F.lit(True).alias("literal")))
    named = segments.join(literal, ["host", "depth", "segment"], "left").select("host", "path", F.struct(
        "depth", F.when(F.col("literal") | (F.col("segment") == ""), F.col("segment")).otherwise("*").alias("name")).alias("part"))
    parts = (named.groupBy("host", "path").agg(F.array_sort(F.collect_list("part")).alias("parts"))
             .select("host", "path", F.col("parts.name").alias("parts")))
    return paths.join(parts, ["host", "path"]).withColumns({
        "template": F.array_join("parts", "/"),
        "branch": F.array_join(F.slice("parts", 1, F.greatest(F.size("parts") - 2, F.lit(1))), "/")}).drop("parts")


def judge_templates(templates: DataFrame, prior_share: float = 0.25, prior_weight: float = 4.0, significance: float = 1.96) -> DataFrame:
    """Smoothed share of urls labelled bad, ``bad_share``, for every (host, template).

    ``templates`` counts labelled urls, ``n_labelled``, and the bad ones of them, ``n_bad``.
    A template with labels keeps its own counts only if they differ significantly from its
    branch; otherwise the branches are merged.  Shares are smoothed towards the same template's
    share on all hosts of the site (the last two labels of the host), and those towards
    ``prior_share``, so a template about which nothing is known is good.
    """
    n, n_bad = F.sum("n_labelled"), F.sum("n_bad")
    site = F.substring_index("host", ".", -2)
    own = templates.groupBy("host", "branch", "template").agg(n.alias("n"), n_bad.alias("n_bad")).withColumn("site", site)
    branch = own.groupBy("host", "branch").agg(F.sum("n").alias("branch_n"), F.sum("n_bad").alias("branch_bad"))
    on_site = own.groupBy("site", "template").agg(((F.sum("n_bad") + prior_weight * prior_share) / (F.sum("n") + prior_weight)).alias("prior"))
    expected = (F.col("branch_bad") + 1) / (F.col("branch_n") + 2)
    n = F.col("n")
    differs = F.abs(F.col("n_bad") - expected * n) > significance * F.sqrt(expected * (1 - expected) * n)
    bad, of = (F.when(differs | (n == 0), F.col(a)).otherwise(F.col(b)) for a, b in (("n_bad", "branch_bad"), ("n", "branch_n")))
    return own.join(branch, ["host", "branch"]).join(on_site, ["site", "template"]).select(
        "host", "template", ((bad + prior_weight * F.col("prior")) / (of + prior_weight)).alias("bad_share"))


def filter_urls(pages: DataFrame, rules=RULES, threshold: float = 0.5, **options) -> DataFrame:
    """``pages`` (with ``url``) plus host, path, rule, template, bad_share and verdict.

    Urls that a rule covers are the labelled ones: bad if it is a block rule.  A url without
    a rule is blocked when more than ``threshold`` of its template's urls are bad, after smoothing.
    Null urls have empty host and path, and are judged like any other.  Columns of
    ``pages`` with one of the new names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "template", "bad_share", "verdict")
    host, path = host_and_path("url")
    named = pages.withColumns({"host": host, "path": path})
    named = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("rule").isin([rule for verdict, rule in rules if verdict == "block"]), F.lit(False))
    paths = named.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("rule").alias("n_labelled"),
                                              F.sum(blocked.cast("long")).alias("n_bad"))
    templates = path_templates(paths)
    known = templates.select("host", "path", "template").join(judge_templates(templates, **options), ["host", "template"])
    verdict = F.when(blocked | (F.col("rule").isNull() & (F.col("bad_share") > threshold)), "block").otherwise("allow")
    return named.join(known, ["host", "path"]).withColumn("verdict", verdict).select(
        *pages.columns, "host", "path", "rule", "template", "bad_share", "verdict")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")
