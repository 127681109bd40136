"""Judges URLs by rules for hosts and paths, and by a tree of path templates for the rest.

Numbers in a path vary from page to page, so they become a sign. Then each host's paths form a
tree, one segment to a level. The URLs that rules judge are the labelled examples. From the root
down, segments that are rare or whose pages are as often blocked as their siblings' merge into
wildcard branches: one for segments whose labelled pages are mostly blocked, one for those whose
aren't, and one for segments without labels, so no page is condemned by its siblings alone. A
template is rejected if most of its labelled pages are blocked, also after smoothing by the
overall rate, so few examples can't condemn a branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotsight.llm.frames import stage

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (a host, then the start of a path) that fits, or null. A rule
    fits its host and all subdomains."""

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string"))


def _undecided(tree: DataFrame, following: Column) -> bool:
    """Whether a template still holds both blocked and allowed pages that a further segment could
    part."""
    deeper = F.sum(F.when(following != "", F.col("known")))
    mixed = tree.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("blocked").alias("blocked"), deeper.alias("deeper"))
    return not mixed.where("0 < blocked and blocked < known and deeper > 0").isEmpty()


def blocked_templates(
    labelled: DataFrame, depth: int, rare: int, alike: float, strength: float, most_blocked: float
) -> DataFrame:
    """Hosts and shapes whose template is rejected.

    ``labelled`` has host, shape, and how many pages have a label and are blocked. In a template,
    ``*`` stands for mostly blocked segments, ``?clean`` for other labelled ones and ``?unknown``
    for those without labels; no segment has a question mark."""
    segment = lambda level: F.coalesce(F.get(F.split("shape", "/"), F.lit(level)), F.lit(""))
    tree = labelled.withColumn("template", F.lit(""))
    rate = lambda blocked, known: (blocked + 0.5) / (known + 1)
    level = 0
    while level < depth or _undecided(tree, segment(level + 1)):
        level += 1
        at = tree.withColumn("segment", segment(level))
        branches = at.groupBy("host", "template", "segment").agg(*[F.sum(c).alias(c) for c in ("pages", "known", "blocked")])
        parents = branches.groupBy("host", "template").agg(F.sum("known").alias("all_known"), F.sum("blocked").alias("all_blocked"))
        mean = rate(F.col("all_blocked"), F.col("all_known"))
        differs = F.abs(rate(F.col("blocked"), F.col("known")) - mean) > alike * F.sqrt(mean * (1 - mean) / F.col("known"))
        name = (
            F.when((F.col("pages") >= rare) & differs, F.col("segment"))
            .when(F.col("blocked") > most_blocked * F.col("known"), "*")
            .otherwise("?clean")
        )
        named = (
            branches.where("known > 0")
            .join(parents, ["host", "template"])
            .select("host", "template", "segment", name.alias("name"))
        )
        branch = F.coalesce("name", F.lit("?unknown"))
        grown = at.join(named, ["host", "template", "segment"], "left").select(
            "host", "shape", "pages", "known", "blocked", F.concat_ws("/", "template", branch).alias("template")
        )
        tree = stage(grown, "url-tree")  # each level reads the one above several times
    overall = labelled.agg(F.sum("blocked") / F.greatest(F.sum("known"), F.lit(1))).first()[0] or 0.0
    purity = (F.sum("blocked") + strength * overall) / (F.sum("known") + strength)
    own = F.sum("blocked") > most_blocked * F.sum("known")
    judged = tree.groupBy("host", "template").agg(purity.alias("purity"), own.alias("own"))
    rejected = judged.where(F.col("own") & (F.col("purity") > most_blocked)).drop("own")
    return tree.join(rejected, ["host", "template"]).select("host", "shape", "template", "purity")


def judge_urls(
    pages: DataFrame,
    allow: Sequence[str],
    block: Sequence[str],
    depth: int = 3,
    rare: int = 20,
    alike: float = 3.0,
    strength: float = 10.0,
    most_blocked: float = 0.5,
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Allow or block every URL.

    ``allow`` and ``block`` are rules as ``match_rule`` takes them; the longest that fits
    decides. Other URLs are blocked if their template is rejected: a segment keeps a branch of
    its own from ``rare`` pages on, if its share of blocked pages is more than ``alike``
    standard errors from its siblings'; a template is rejected if more than ``most_blocked`` of
    its labelled pages are blocked, without and with ``strength`` more pages at the overall rate.
    The tree has ``depth`` levels, and more while templates hold both blocked and allowed pages.

    Returns page_id, host, path, rule, verdict, and the template and purity that blocked a URL
    without a rule. A null URL, or one without ``://``, has an empty host and path and is
    allowed. Repeated rows are judged alike; other columns are ignored."""
    urls = pages.select(
        F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    urls = urls.withColumn("rule", match_rule(F.col("host"), F.col("path"), [*allow, *block]))
    urls = urls.withColumn("shape", F.regexp_replace("path", "[0-9]+", "#"))
    known, bad = F.col("rule").isNotNull(), F.col("rule").isin(list(block))
    count = lambda which: F.sum(F.when(which, 1).otherwise(0))
    shapes = urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), count(known).alias("known"), count(known & bad).alias("blocked")
    )
    rejected = blocked_templates(stage(shapes, "url-shapes"), depth, rare, alike, strength, most_blocked)
    verdict = F.when(known, F.when(bad, "block").otherwise("allow")).otherwise(
        F.when(F.col("template").isNotNull(), "block").otherwise("allow")
    )
    ruled = lambda c: F.when(~known, F.col(c)).alias(c)
    return urls.join(rejected, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), ruled("template"), ruled("purity")
    )
