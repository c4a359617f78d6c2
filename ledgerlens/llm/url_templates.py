"""URL filtering by rules and, where no rule decides, by learned path templates.

Every host has a tree of path templates.  A path segment stays literal if many
of the addresses below its parent have it; the others are variable (ids, dates,
titles) and become one wildcard branch.  The addresses that rules decide are
the labels.  A branch whose share of allowed labels is statistically like its
parent's takes over the parent's purity.  The other branches are put in order
of that share, and neighbours that are statistically alike are merged into one
branch, such as ``(ads|promo)``, below which their addresses are looked at
together; its purity is smoothed towards the parent's.  Templates below the
least purity are rejected.

All steps are DataFrame operations on distinct addresses with their counts.

Defined results: an address that is null or has no ``://`` has an empty host
and path; a branch without labels is judged as its parent; without any label,
nothing is rejected; repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

#: A literal segment is in this share of its parent's addresses and in so many of them at least.
LITERAL_SHARE, LITERAL_COUNT = 0.02, 5
#: Labels that the parent's purity counts for.
SMOOTHING = 4.0
#: Standard errors by which a branch must differ from its parent, or from its neighbour, to be judged on its own.
DISTINCT_Z = 2.0
LEAST_PURITY = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    after = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.translate(F.regexp_extract(after, "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    after = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits the host or its parent domains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _alike(difference: Column, share: Column, per_label: Column) -> Column:
    """Whether two shares of allowed labels may differ by chance, given their common share."""
    # At 0 or 1 a share has no spread of its own; one more label each way gives it some.
    spread = (share * SMOOTHING + 1) / (SMOOTHING + 2)
    return F.abs(difference) <= DISTINCT_Z * F.sqrt(spread * (1 - spread) * per_label)


def _merged(branches: DataFrame) -> DataFrame:
    """``name`` and purity (``now``) of each branch; those that are merged share both.

    A parent has at most ``1 / LITERAL_SHARE`` literal branches and a wildcard, so windows stay small.
    """
    parent, rate, per_label = F.col("parent"), F.try_divide("good", "labels"), F.try_divide(F.lit(1.0), F.col("labels"))
    siblings = Window.partitionBy("host", "template", "own").orderBy("rate", "branch")
    group = Window.partitionBy("host", "template", "own", "group")
    rated = branches.withColumn("rate", rate).withColumn("per_label", per_label).withColumn(
        "own", F.coalesce(~_alike(F.col("rate") - parent, parent, F.col("per_label")), F.lit(False)))
    common = (F.col("good") + F.lag("good").over(siblings)) / (F.col("labels") + F.lag("labels").over(siblings))
    joins = _alike(F.col("rate") - F.lag("rate").over(siblings), common, F.col("per_label") + F.lag("per_label").over(siblings))
    grouped = (rated.withColumn("joins", F.when(F.col("own"), F.coalesce(joins, F.lit(False))).otherwise(False))
               .withColumn("group", F.sum((~F.col("joins")).cast("int")).over(siblings))
               .withColumn("names", F.array_sort(F.collect_list("branch").over(group)))
               .withColumn("labels", F.sum("labels").over(group)).withColumn("good", F.sum("good").over(group)))
    purity = (F.col("good") + SMOOTHING * parent) / (F.col("labels") + SMOOTHING)
    return grouped.select(
        "host", "template", "branch", F.when(F.col("own"), purity).otherwise(parent).alias("now"),
        F.when(F.size("names") > 1, F.concat(F.lit("("), F.array_join("names", "|"), F.lit(")"))).otherwise(F.col("branch")).alias("name"))


def _next_level(urls: DataFrame, level: int) -> DataFrame:
    """``urls``, all with a segment at ``level``, with ``template`` and ``purity`` moved on by it."""
    urls = urls.withColumn("segment", F.element_at("segments", level))
    counts = urls.groupBy("host", "template", "segment").agg(
        F.sum("n").alias("n"), F.sum("labels").alias("labels"), F.sum("good").alias("good"),
        F.first("purity").alias("parent"))
    totals = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
    literal = (F.col("n") >= F.col("total") * LITERAL_SHARE) & (F.col("n") >= LITERAL_COUNT)
    named = counts.join(totals, ["host", "template"]).withColumn(
        "branch", F.when(literal, F.col("segment")).otherwise(F.lit("*")))
    branches = _merged(named.groupBy("host", "template", "branch").agg(
        F.sum("labels").alias("labels"), F.sum("good").alias("good"), F.first("parent").alias("parent")))
    steps = (named.select("host", "template", "segment", "branch")
             .join(branches, ["host", "template", "branch"]).select("host", "template", "segment", "name", "now"))
    return (urls.join(steps, ["host", "template", "segment"])
            .withColumn("template", F.concat("template", F.lit("/"), "name"))
            .withColumn("purity", F.col("now")).drop("segment", "name", "now").checkpoint())


def learn_templates(urls: DataFrame) -> DataFrame:
    """``template`` and ``purity`` of each (``host``, ``path``).

    ``urls`` has these two and ``allowed``: true or false for labelled rows, else null.
    """
    ensure_checkpoint_dir(urls.sparkSession)
    urls = urls.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count("allowed").alias("labels"),
        F.coalesce(F.sum(F.col("allowed").cast("int")), F.lit(0)).alias("good")).checkpoint()
    known = urls.agg(F.sum("labels").alias("labels"), F.sum("good").alias("good")).first()
    overall = known["good"] / known["labels"] if known["labels"] else 1.0
    hosts = urls.groupBy("host").agg(
        ((F.sum("good") + SMOOTHING * overall) / (F.sum("labels") + SMOOTHING)).alias("purity"))
    urls = urls.join(hosts, "host").select(
        "host", "path", "n", "labels", "good", "purity", F.lit("").alias("template"),
        F.filter(F.split("path", "/"), lambda s: s != "").alias("segments")).checkpoint()
    level, ended = 0, [urls.where(F.size("segments") == 0)]
    while not (longer := urls.where(F.size("segments") > level)).isEmpty():
        level += 1
        urls = _next_level(longer, level)
        ended.append(urls.where(F.size("segments") == level))
    return reduce(DataFrame.unionByName, ended).select("host", "path", "template", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every row."""
    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    templates = learn_templates(parts.select("host", "path", (verdict == "allow").alias("allowed")))
    learned = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return parts.join(templates, ["host", "path"]).select(
        key, "host", "path", "rule", F.coalesce(verdict, learned).alias("verdict"), "template", "purity")
