"""URL filtering by site rules and, where no rule fits, by path templates."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.frames import to_members
from netvigil.sources.tables import materialize

ALLOW, BLOCK = "allow", "block"
URL = "(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str = "url") -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str = "url") -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (verdict, ``host/path``) rules that fits a row's host or a parent domain, and its path."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.startswith(F.col("path"), F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def run_of(*columns: str) -> Column:
    """A number by which ``to_members`` shares the rows of a large group among as many tasks as a shuffle has."""
    partitions = int(SparkSession.getActiveSession().conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*columns), F.lit(partitions)).cast("int")


def named_segments(nodes: DataFrame, rare: float, least: int) -> DataFrame:
    """The segments that keep their name below each node of the template tree, as a list for each host and template.

    ``nodes`` has host, template (down to the node), segment (below the node),
    after (the one below that), pages and blocked.  See ``path_templates``.
    """
    node = ["host", "template"]
    cells = nodes.groupBy(*node, "segment", "after").agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
    values = cells.select(*node, "pages", F.posexplode(F.array("segment", "after")).alias("depth", "value"))
    values = values.groupBy(*node, "depth", "value").agg(F.sum("pages").alias("pages")).withColumn("run", run_of("depth", "value"))
    sizes = values.where("depth = 0").groupBy(*node).agg(F.sum("pages").alias("total"), F.count("*").alias("segments"))
    # more segments than pages for each: the segment is a variable, and only much larger ones stand out
    varied = F.when((F.col("depth") == 0) & (F.col("segments") ** 2 > F.col("total")), 2 * F.col("total") / F.col("segments"))
    enough = F.col("pages") >= F.greatest(F.lit(least), rare * F.col("total"), varied)
    large = to_members(values, sizes, node).where(enough | (F.col("depth") == 0) & (F.col("segments") == 1))
    listed = lambda depth: F.collect_list(F.when(F.col("depth") == depth, F.col("value")))
    large = large.groupBy(*node).agg(listed(0).alias("large"), listed(1).alias("large_after"))

    # from here on a node has at most 1 / rare segments, and as many after them, besides *
    named = lambda names, c: F.when(F.array_contains(names, F.col(c)), F.col(c)).otherwise(F.lit("*")).alias(c)
    cells = to_members(cells.withColumn("run", run_of("segment", "after")), large, node)
    cells = cells.select(*node, named("large", "segment"), named("large_after", "after"), "blocked", (F.col("pages") - F.col("blocked")).alias("free"))
    cells = cells.groupBy(*node, "segment", "after").agg(F.sum("blocked").alias("blocked"), F.sum("free").alias("free"))
    across = cells.groupBy(*node, "after").agg(F.sum("blocked").alias("all_blocked"), F.sum("free").alias("all_free"))
    kinds = F.sum((F.col("all_blocked") > 0).cast("int") + (F.col("all_free") > 0).cast("int"))
    sizes = across.groupBy(*node).agg(F.sum(F.col("all_blocked") + F.col("all_free")).alias("total"), (kinds - 1).alias("freedom"))
    share = lambda c: F.when(F.col(c) > 0, F.col(c) ** 2 / F.col("all_" + c)).otherwise(0.0)
    found = cells.join(across, [*node, "after"]).groupBy(*node, "segment").agg(
        F.sum(F.col("blocked") + F.col("free")).alias("pages"), F.sum(share("blocked") + share("free")).alias("squares")
    )
    # chi-square of a segment against the others of its node, times the pages of the others
    distance = (F.col("total") * F.col("squares") / F.col("pages") - F.col("pages")) * F.col("total")
    limit = (F.col("freedom") + 2 * F.sqrt(2.0 * F.col("freedom"))) * (F.col("total") - F.col("pages"))
    differs = (F.col("pages") == F.col("total")) | (F.col("freedom") > 0) & (distance > limit)
    return found.join(sizes, node).where(differs).groupBy(*node).agg(F.collect_list("segment").alias("names"))


def path_templates(
    addresses: DataFrame, smoothing: float = 2.0, reject_at: float = 0.8, rare: float = 0.01, least: int = 5
) -> DataFrame:
    """Build the template tree of every host and judge its templates.

    ``addresses`` has host, address (the path, digits already generalised) and
    the label of its pages, if any.  The tree grows by one path segment at a
    time, as deep as the paths of a host differ.  At each node a segment becomes
    ``*``, and what follows it is pooled, if

    * it has under ``rare`` of the node's pages or under ``least`` pages;
    * the node has more segments than pages for each, and this one has less than
      twice the average: such segments are names of pages, not sections;
    * its pages go on, and are blocked, in the same proportions as those of the
      other segments (a chi-square test).

    An only segment keeps its name, and so does a section: a first segment that at
    least ``least`` hosts and a share ``rare`` of all hosts have, such as a language.
    A template is rejected when the smoothed share of its labelled pages that are
    labelled ``block`` exceeds ``reject_at``.  By default that takes four such pages
    if no other is labelled; a template without labelled pages is never rejected.

    Figures of a node are summed in parts and joined back in parts, so no task
    holds a whole host.  Returns host, address, template and rejected.
    """
    tree = addresses.groupBy("host", "address").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"), F.count(F.when(F.col("label") == BLOCK, 1)).alias("blocked")
    )
    first = F.coalesce(F.get(F.split("address", "/"), F.lit(1)), F.lit(""))
    tree = tree.withColumns({"run": run_of("address"), "template": F.lit(""), "complete": F.col("address") == "", "first": first})
    tree = materialize(tree, "addresses")
    hosts = tree.select("host", "first").distinct()
    common = F.col("hosts") >= max(least, rare * hosts.select("host").distinct().count())
    sections = hosts.groupBy("first").agg(F.count("*").alias("hosts")).select("first", common.alias("section")).where("section")
    tree = materialize(to_members(tree, sections, ["first"]).drop("first"), "sections")
    complete, depth = tree.where("complete").drop("section"), 0
    while not (growing := tree.where("not complete")).isEmpty():
        depth += 1
        segments = F.split("address", "/")
        # no segment has a slash, so one stands for the end of the path
        nodes = growing.withColumns({"segment": F.get(segments, F.lit(depth)), "after": F.coalesce(F.get(segments, F.lit(depth + 1)), F.lit("/"))})
        alone = growing.groupBy("host", "template").agg((F.count("*") == 1).alias("alone"))
        figures = alone.join(named_segments(nodes, rare, least), ["host", "template"], "left")
        named = F.array_contains("names", F.col("segment")) | (F.col("section") if depth == 1 else F.lit(False))
        name = F.when(named, F.col("segment")).otherwise(F.lit("*"))
        # below a node with a single address every segment is an only one
        rest = F.when(F.col("alone"), F.array_join(F.slice(segments, depth + 1, F.size(segments)), "/")).otherwise(name)
        tree = to_members(nodes, figures, ["host", "template"]).select(
            "host", "address", "pages", "labelled", "blocked", "run", F.concat_ws("/", "template", rest).alias("template"),
            (F.col("alone") | (F.col("after") == "/")).alias("complete"),
        )
        tree = materialize(tree, "templates")
        complete = complete.unionByName(tree.where("complete"))
    purity = (F.sum("blocked") + smoothing / 2) / (F.sum("labelled") + smoothing)
    judged = complete.groupBy("host", "template").agg((purity > reject_at).alias("rejected"))
    return to_members(complete, judged, ["host", "template"]).select("host", "address", "template", "rejected")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Allow or block every page by its url.

    The longest fitting rule decides.  Pages that rules decide are the labelled
    examples for the path templates of their host, which decide the rest.
    Returns one row per input row: page_id, host, path, rule (null where none
    fits), verdict, template (null under a rule).  A url that is null or has no
    ``://`` has an empty host and path; such pages share one template and are
    allowed.
    """
    rows = materialize(
        pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
        .withColumn("found", matching_rule(rules))
        .select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("label"),
            F.regexp_replace("path", "[0-9a-fA-F-]*[0-9][0-9a-fA-F-]*", "*").alias("address"),
            F.spark_partition_id().alias("run"),
        ),
        "urls",
    )
    judged = to_members(rows, path_templates(rows), ["host", "address"])
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("label", F.when(F.col("rejected"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("template")).alias("template"),
    )
