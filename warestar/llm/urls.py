"""Pages allowed or blocked by their url, with built-in functions of Spark alone.

Rules for hosts and paths come first. All other urls are judged by the template
of their path, learned from pages that bear a label. Each host's paths make up a
tree, one segment a level. Segments that are rare among their siblings, such as
ids and titles, become a wildcard; siblings whose labelled pages are bad about
equally often become one branch. A template is rejected if nearly all of its
labelled pages are bad, where two more pages, one good and one bad, are counted
so that a few labels decide nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Segments of a path that tell templates apart; deeper ones are not looked at.
LEVELS = 3
#: A segment keeps its name with at least so many pages and this share of its siblings' pages: at most 50 names a branch.
NAMED_PAGES, NAMED_SHARE = 20, 0.02
#: Siblings are one branch unless their shares of bad pages lie further apart than so many standard errors.
SIMILAR = 1.96
REJECTED = 0.9
WILDCARD = "*"


@dataclass(frozen=True)
class Rule:
    """A verdict on all urls of a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A to Z in lower case; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(name, verdict) of the longest rule that fits, or null."""
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: (-len(r.name), r.name))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<name:string,verdict:string>"))


def _differ(a: Column, b: Column) -> Column:
    """Whether the shares of bad pages of two groups (labelled, bad) are too far apart to be one."""
    share = (a["bad"] + b["bad"]) / (a["labelled"] + b["labelled"])
    error = F.sqrt(share * (1 - share) * (1 / a["labelled"] + 1 / b["labelled"]))
    return F.abs(a["bad"] / a["labelled"] - b["bad"] / b["labelled"]) > SIMILAR * error


def merged_branches(segments: DataFrame) -> DataFrame:
    """(host, template, segment, branch): the branch of each named segment (host, template, segment, labelled, bad).

    The labelled siblings, in the order of their shares of bad pages, each join the branch before them or start a new one.
    """
    def add(branches: Column, one: Column) -> Column:
        last = F.element_at(branches, -1)
        new = F.struct(one["labelled"].alias("labelled"), one["bad"].alias("bad"), F.array(one["segment"]).alias("names"))
        both = F.struct((last["labelled"] + one["labelled"]).alias("labelled"), (last["bad"] + one["bad"]).alias("bad"),
                        F.concat(last["names"], F.array(one["segment"])).alias("names"))
        return F.when((F.size(branches) == 0) | _differ(last, one), F.concat(branches, F.array(new))).otherwise(
            F.concat(F.slice(branches, F.lit(1), F.size(branches) - 1), F.array(both)))

    siblings = F.sort_array(F.collect_list(F.struct((F.col("bad") / F.col("labelled")).alias("share"), "segment", "labelled", "bad")))
    nothing = F.array().cast("array<struct<labelled:bigint,bad:bigint,names:array<string>>>")
    branches = segments.where("labelled > 0").groupBy("host", "template").agg(siblings.alias("siblings")).select(
        "host", "template", F.explode(F.aggregate("siblings", nothing, add)).alias("branch"))
    labelled = branches.select("host", "template", F.explode("branch.names").alias("segment"),
                               F.array_join(F.array_sort("branch.names"), "|").alias("branch"))
    return labelled.unionByName(segments.where("labelled = 0").select("host", "template", "segment", F.col("segment").alias("branch")))


def _label_counts() -> list[Column]:
    return [F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")]


def with_templates(urls: DataFrame) -> DataFrame:
    """urls (host, path, bad, ...) with the template of each path."""
    urls = stored(urls.withColumn("template", F.lit("")).withColumn(
        "segments", F.slice(F.array_remove(F.split("path", "/"), ""), 1, LEVELS)), "urls")
    for level in range(LEVELS):
        here = urls.where(F.size("segments") > level).withColumn("segment", F.col("segments")[level])
        counts = here.groupBy("host", "template", "segment").agg(F.count("*").alias("pages"), *_label_counts())
        all_pages = counts.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"))
        named = counts.where(F.col("pages") >= NAMED_PAGES).join(all_pages, ["host", "template"]).where(
            F.col("pages") >= NAMED_SHARE * F.col("all_pages")).drop("pages", "all_pages")
        branches = merged_branches(stored(named, "segments"))
        urls = urls.withColumn("segment", F.get("segments", F.lit(level))).join(branches, ["host", "template", "segment"], "left")
        deeper = F.concat_ws("/", "template", F.coalesce("branch", F.lit(WILDCARD)))
        urls = stored(urls.withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(deeper)).drop("segment", "branch"), "urls")
    return urls.drop("segments")


def judged_urls(pages: DataFrame, labels: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template) of every page (page_id, url).

    labels (host, path, bad) need not cover all pages. A null url, or one without `://`, has an empty host and path.
    Repeated pages are judged alike; without labels, only rules block.
    """
    known = labels.groupBy("host", "path").agg(F.max("bad").alias("bad"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = with_templates(urls.join(known, ["host", "path"], "left"))
    purity = (F.col("bad") + 1) / (F.col("labelled") + 2)
    rejected = urls.groupBy("host", "template").agg(*_label_counts()).where(purity >= REJECTED).select("host", "template", F.lit(True).alias("rejected"))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    return urls.join(rejected, ["host", "template"], "left").withColumn("rule", rule).select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's verdict. A page shows the document whose id ends its path, so that document's labels are the page's."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    url = F.col("url")
    shown = pages.select(host_of(url).alias("host"), path_of(url).alias("path")).withColumn(
        "doc_id", F.expr("try_cast(regexp_extract(path, '/([0-9]+)[^/0-9]*/?$', 1) as bigint)"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.expr("quality = 0 or toxic = 1").alias("bad"))
    return judged_urls(pages, shown.join(labels.where("bad is not null"), "doc_id").select("host", "path", "bad"))
