"""URL verdicts from hand-written rules and, where none fits, from path templates.

The paths of a host form a tree: a segment that is frequent below its parent gets a
branch of its own, all others share the branch ``*``.  From the deepest level upwards,
branches that differ in one segment only are merged if both have labelled URLs and
their shares of blocked ones do not differ clearly.  A branch is rejected if the
smoothed share of blocked URLs among its labelled ones is high; one without labelled
URLs is allowed.  The rules' own verdicts are the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.llm.common import broadcast_if_small, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Levels of the tree; what follows them in a path counts as one more segment, ``**``.
LEVELS = 8
# A segment gets its own branch if it has this share of the URLs below its parent,
# and this many of them; so a parent has at most 1 / share such branches.
FIXED_SHARE = 0.02
FIXED_COUNT = 5
# Standard errors by which the shares of two branches must differ to keep them apart.
APART = 2.0
# Labelled URLs that the host's own share of blocked ones counts as, and the least purity to reject.
PRIOR_URLS = 2.0
REJECT_PURITY = 0.75


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits, or NULL.

    A rule such as ``example.org/es/`` fits its host and all subdomains if the
    path starts with the rule's path.  Rules are written into the query, one
    condition each.
    """
    choice = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = (
            (F.col(host) == rule_host) | F.col(host).endswith("." + rule_host)
        ) & F.col(path).startswith(slash + rest)
        then = F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))
        choice = F.when(fits, then) if choice is None else choice.when(fits, then)
    return choice if choice is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _with_template(paths: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``paths`` with ``template``: their way through the branches that ``levels`` list."""
    placed = paths.withColumn("template", F.lit(""))
    for depth, branches in enumerate(levels):
        segment = F.get("segments", F.lit(depth))
        fits = (F.col("host") == F.col("_host")) & (F.col("template") == F.col("_parent")) & (segment == F.col("_segment"))
        step = F.concat("template", F.lit("/"), F.coalesce("_segment", F.lit("*")))
        placed = (
            placed.join(branches, fits, "left")
            .withColumn("template", F.when(segment.isNull(), F.col("template")).otherwise(step))
            .drop("_host", "_parent", "_segment")
        )
    return placed


def _tree_levels(paths: DataFrame) -> list[DataFrame]:
    """Per level of the tree, the segments that are frequent below their parent's template."""
    levels = []
    for depth in range(paths.agg(F.max(F.size("segments"))).first()[0] or 0):
        segment = F.get("segments", F.lit(depth))
        counts = (
            _with_template(paths, levels)
            .where(segment.isNotNull())
            .groupBy("host", "template", segment.alias("segment"))
            .agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
        frequent = (F.col("n") >= FIXED_COUNT) & (F.col("n") >= FIXED_SHARE * F.col("total"))
        branches = counts.join(totals, ["host", "template"]).where(frequent).select(
            F.col("host").alias("_host"), F.col("template").alias("_parent"), F.col("segment").alias("_segment")
        )
        levels.append(broadcast_if_small(saved(branches, "template-branches")))
    return levels


def _branch_purity(labelled: DataFrame, depth: int) -> DataFrame:
    """``host``, ``template`` and ``purity``: the smoothed share of blocked URLs of the merged branch.

    ``labelled`` has the labelled URLs (``n``) and the blocked ones among them (``b``) of
    each template that has any.  Windows hold templates of one host, never URLs.
    """
    merged = labelled.withColumn("branch", F.split("template", "/"))
    for level in range(depth, 0, -1):
        # No segment holds a slash, so merged branches are not taken for the branch ``*``.
        family = F.transform("branch", lambda s, i: F.when(i == level, F.lit("/*")).otherwise(s))
        siblings, own = Window.partitionBy("host", "family"), Window.partitionBy("host", "family", "branch")
        merged = merged.withColumn("family", family).withColumns({
            "own_n": F.sum("n").over(own), "own_b": F.sum("b").over(own),
            "all_n": F.sum("n").over(siblings), "all_b": F.sum("b").over(siblings),
        })
        others_n, others_b = F.col("all_n") - F.col("own_n"), F.col("all_b") - F.col("own_b")
        mean = F.col("all_b") / F.col("all_n")
        error = F.sqrt(mean * (1 - mean) * (1 / F.col("own_n") + F.try_divide(F.lit(1), others_n)))
        # NULL for a branch without siblings.
        differs = F.abs(F.col("own_b") / F.col("own_n") - F.try_divide(others_b, others_n)) > APART * error
        merged = merged.withColumn("branch", F.when(~differs, F.col("family")).otherwise(F.col("branch")))
        merged = merged.select("host", "template", "n", "b", "branch")
    host, branch = Window.partitionBy("host"), Window.partitionBy("host", "branch")
    prior = (F.sum("b").over(host) + 1) / (F.sum("n").over(host) + 2)
    purity = (F.sum("b").over(branch) + PRIOR_URLS * prior) / (F.sum("n").over(branch) + PRIOR_URLS)
    return merged.select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``verdict`` is that of the longest fitting rule, else ``block`` for a rejected
    template and ``allow`` for any other.  ``purity`` is NULL for a template without
    labelled URLs.  A NULL url, or one without ``://``, has an empty host and path and
    is allowed.  Repeated rows are judged alike.  The tree is built from distinct paths
    with their counts; pages meet it by broadcast unless it is large.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rest = F.when(F.size(segments) > LEVELS, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    urls = (
        pages.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{url_col}`").alias("url"))
        .withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
        .withColumn("fit", F.coalesce(fitting_rule("host", "path", rules), F.lit(None)))
        .select(id_col, "host", "path", "fit.*", F.concat(F.slice(segments, 1, LEVELS), rest).alias("segments"))
    )
    paths = saved(
        urls.groupBy("host", "segments").agg(
            F.count(F.lit(1)).alias("n"), F.count("verdict").alias("labelled"),
            F.count_if(F.col("verdict") == "block").alias("blocked"),
        ),
        "url-paths",
    )
    levels = _tree_levels(paths)
    labelled = (
        _with_template(paths.where("labelled > 0"), levels)
        .groupBy("host", "template")
        .agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    )
    purity = broadcast_if_small(saved(_branch_purity(labelled, len(levels)), "template-purity"))
    return _with_template(urls, levels).join(purity, ["host", "template"], "left").select(
        id_col,
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("purity") >= REJECT_PURITY, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("template") == "", "/").otherwise(F.col("template")).alias("template"),
        "purity",
    )
