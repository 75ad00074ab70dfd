"""Filter web pages by rules on their addresses, and judge the rest by who links to whom (SQL functions only)."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agingledger.session import materialise


@dataclass(frozen=True)
class Rule:
    """What happens to the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
#: A valid host name has at most so many characters, and so at most so many labels.
HOST_CHARS, HOST_LABELS = 253, 127
#: What part of its trust or distrust a host passes on, and how many links far.
DAMPING, ROUNDS = 0.6, 10
#: A host is blocked if its distrust is above its trust by more than rounding errors can make.
MARGIN = 1e-9
#: The host of an absolute link.
LINK = r"(?i)<a\s[^<>]*?\bhref\s*+=\s*+[\"']?\s*+(?:https?:)?//([^/?#\s\"'<>]++)"


def lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """An address's host, in lower case, and its path; both empty if the address is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return lower(part(1)), part(2)


def domains(host: Column) -> Column:
    """The host and all domains above it, longest first, as far as their names are valid."""
    labels = F.split(host, r"\.", -1)
    last = F.slice(labels, F.greatest(F.size(labels) - HOST_LABELS + 1, F.lit(1)), HOST_LABELS)
    names = F.transform(F.sequence(F.lit(1), F.size(last)), lambda i: F.array_join(F.slice(last, i, HOST_LABELS), "."))
    return F.filter(names, lambda n: (F.length(n) > 0) & (F.length(n) <= HOST_CHARS))


def ruled(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (host, path) with ``rule`` and ``verdict`` of the longest rule that fits; NULL without one.

    Rules are looked up once for each host.  Of equally long rules the one with
    the longer host counts, then the one that blocks.
    """
    text = F.concat(F.col("name"), F.col("start"))
    rule = F.struct(F.length(text).alias("size"), F.length("name").alias("host_size"), (F.col("judged") == "block").alias("blocks"), text.alias("text"), "start", "judged")
    known = rules.select(lower(F.col("host")).alias("name"), F.col("path").alias("start"), F.col("verdict").alias("judged"))
    hosts = pages.select("host").distinct().select("host", F.explode(domains(F.col("host"))).alias("name"))
    by_host = hosts.join(known, "name").groupBy("host").agg(F.collect_set(rule).alias("rules"))
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["start"])))
    return pages.join(by_host, "host", "left").withColumn("best", best).select(*pages.columns, F.col("best.text").alias("rule"), F.col("best.judged").alias("verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, pages): how many pages of one host link to another (``pages`` has url and html).

    Each page also counts as a link between its host and the nearest host above
    it that has pages, in both directions: one owner runs both.
    """
    host, _ = host_and_path(F.col("url"))
    linked = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lower))
    links = pages.select(host.alias("source"), F.explode(linked).alias("target")).groupBy("source", "target").agg(F.count("*").alias("pages"))
    sizes = pages.groupBy(host.alias("host")).agg(F.count("*").alias("pages"))
    above = sizes.select("host", "pages", F.posexplode(domains(F.col("host"))).alias("up", "name")).where("up > 0")
    site = above.join(sizes.select(F.col("host").alias("name")), "name").groupBy("host", "pages").agg(F.min_by("name", "up").alias("site"))
    both = site.select("host", "site", "pages").union(site.select("site", "host", "pages"))
    return links.union(both).where("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.sum("pages").alias("pages"))


def host_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust): personalised PageRank of the ``seeds`` (host, trust, distrust).

    Trust goes along the links, distrust against them: who links to a blocked
    host is suspect.  A host divides what it passes on by the pages that link.
    Hosts that nothing reaches have no row.
    """
    ends = (("trust", "source", "target"), ("distrust", "target", "source"))
    flows = F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(a).alias("host"), F.col(b).alias("next"), "pages") for k, a, b in ends)))
    flows = materialise(links.select(flows), "trust-flows")
    shares = flows.groupBy("kind", "host").agg(F.sum("pages").alias("all_pages"))
    flows = materialise(flows.join(shares, ["kind", "host"]).select("kind", "host", "next", (DAMPING * F.col("pages") / F.col("all_pages")).alias("share")), "trust-flows")
    start = seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) AS (kind, score)")).where("score > 0")
    start = materialise(start.select("kind", "host", ((1 - DAMPING) * F.col("score")).alias("score")), "trust-seeds")
    scores = start
    for _ in range(ROUNDS):
        passed = scores.join(flows, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = materialise(passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score")), "trust")
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))


def judged_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for each row of ``pages`` (page_id, url, html).

    The longest fitting rule decides.  Pages without one are judged by their
    host: trust starts from hosts with allowed pages and distrust from those
    with blocked ones, by their share of the host's ruled pages, and both spread
    over links.  A host with more distrust than trust is blocked; one that
    neither reaches is allowed, as are pages without a host.  Repeated rows give
    repeated results; NULL pages link to nothing.
    """
    host, path = host_and_path(F.col("url"))
    known = materialise(ruled(pages.select("page_id", host.alias("host"), path.alias("path")), rules), "ruled-pages")
    share = lambda verdict: F.avg((F.col("verdict") == verdict).cast("double"))
    seeds = known.where("verdict IS NOT NULL").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    trust = host_trust(seeds, host_links(pages.select("url", "html")))
    score = lambda kind: F.round(F.coalesce(kind, F.lit(0.0)), 6).alias(kind)
    other = F.when(F.col("distrust") > F.col("trust") + MARGIN, "block").otherwise("allow")
    return known.join(trust, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"), score("trust"), score("distrust"))


def corpus_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used."""
    rules = spark.createDataFrame([astuple(r) for r in RULES], "host string, path string, verdict string")
    return judged_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
