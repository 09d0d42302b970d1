"""URL filtering by rules, and by the company that hosts keep where no rule decides.

Rules allow or block parts of hosts.  The pages they decide make their hosts
seeds of trust and of distrust.  Trust follows the links between hosts;
distrust follows them backwards, to hosts that link to blocked ones.  Both are
personalised PageRanks over the graph of hosts, which is far smaller than the
pages, and run as joins and sums.

A host is also connected with the domain above it (``blog.site.org`` with
``site.org``), for whose content the same owner usually answers.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import new_output_dir

#: Share of a host's trust that flows on along its links in each step.
DAMPING = 0.85
STEPS = 20
#: Steps after which the scores are written, so that plans stay short.
STEPS_PER_TABLE = 5

LINK_TARGETS = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does.

    ``rules`` maps rules like ``site.org/news/`` to their verdict.  A rule fits
    its host and all subdomains where the path starts with the rule's.
    """

    def fits(rule: str) -> Column:
        owner, slash, start = rule.partition("/")
        return ((host == owner) | F.endswith(host, F.lit(f".{owner}"))) & F.startswith(path, F.lit(slash + start))

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    found = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))) for rule in longest_first]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _connections(pages: DataFrame) -> DataFrame:
    """Distinct pairs ``origin, target`` of hosts: links between pages, and ties between hosts and their domains."""
    links = pages.select(F.col("host").alias("origin"), F.explode("links").alias("target")).distinct()
    named = links.select(F.explode(F.array("origin", "target")).alias("host")).union(pages.select("host")).distinct()
    labels = F.split("host", r"\.")

    def from_label(k: Column) -> Column:
        return F.array_join(F.slice(labels, k, F.size(labels)), ".")

    upwards = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda k: F.struct(from_label(k).alias("host"), from_label(k + 1).alias("domain")))
    named = named.where((F.size(labels) > 2) & F.rlike("host", F.lit("[^0-9.:]")))  # numeric addresses have no domain
    ties = named.select(F.explode(upwards).alias("tie")).select("tie.*").distinct()
    both = F.explode(F.array(F.struct(F.col("host").alias("origin"), F.col("domain").alias("target")), F.struct(F.col("domain").alias("origin"), F.col("host").alias("target"))))
    return links.union(ties.select(both.alias("tie")).select("tie.*")).where("origin != '' AND target != '' AND origin != target").distinct()


def _flows(connections: DataFrame) -> DataFrame:
    """``kind, host, target, share``: how each host hands its trust on, and its distrust back."""
    flows = connections.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("origin").alias("host"), "target"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("origin").alias("target")))).alias("flow")).select("flow.*")
    shares = flows.groupBy("kind", "host").agg((1 / F.count("*")).alias("share"))
    return flows.join(shares, ["kind", "host"])


def host_scores(pages: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Return ``host, trust, distrust`` from a written table of ``host, links, verdict`` per page.

    Each lies between 0 and 1: the score that spreads from the pages decided by
    rules, divided by the score if the rules had decided all pages that way.  A
    host without connections keeps the shares of its own pages.
    """
    spark = pages.sparkSession
    folder = new_output_dir(spark, "hosts")
    _flows(_connections(pages)).write.parquet(f"{folder}/flows")
    flows = spark.read.parquet(f"{folder}/flows")

    def share(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict) / F.count("*")

    decided = pages.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = decided.unpivot("host", ["trust", "distrust"], "kind", "score").withColumn("whole", F.lit(1.0))
    # What a host without outgoing flows would hand on returns to it.
    idle = seeds.join(flows.select("kind", "host").distinct(), ["kind", "host"], "left_anti").select("kind", "host", F.col("host").alias("target"), F.lit(1.0).alias("share"))
    seeds.write.parquet(f"{folder}/scores-0")
    flows.select("kind", "host", "target", "share").union(idle).write.parquet(f"{folder}/all-flows")
    seeds, flows = spark.read.parquet(f"{folder}/scores-0"), spark.read.parquet(f"{folder}/all-flows")
    scores = seeds
    for step in range(1, steps + 1):
        moved = scores.join(flows, ["kind", "host"]).select("kind", F.col("target").alias("host"), *[(damping * F.col("share") * F.col(c)).alias(c) for c in ("score", "whole")])
        started = seeds.select("kind", "host", *[((1 - damping) * F.col(c)).alias(c) for c in ("score", "whole")])
        scores = moved.union(started).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("whole").alias("whole"))
        if step % STEPS_PER_TABLE == 0 or step == steps:
            scores.write.parquet(f"{folder}/scores-{step}")
            scores = spark.read.parquet(f"{folder}/scores-{step}")

    def of(kind: str) -> Column:
        return F.round(F.coalesce(F.max(F.when(F.col("kind") == kind, F.try_divide("score", "whole"))), F.lit(0.0)), 9)

    return scores.groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))


def judge_urls(df: DataFrame, rules: dict[str, str], threshold: float = 0.5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, trust, distrust`` for every row.

    The longest fitting rule decides (see :func:`match_rule`).  Where none
    fits, a page is blocked if its host's distrust reaches ``threshold`` and
    exceeds its trust, and allowed otherwise.  A URL that is NULL or has no
    ``://`` has an empty host and path, no scores, and is allowed.  Rows are
    judged one by one, so repeated rows and NULL ids stay as they are.
    """
    folder = new_output_dir(df.sparkSession, "urls")
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    targets = F.regexp_extract_all(F.coalesce(F.col(html_col), F.lit("")), F.lit(LINK_TARGETS), 1)
    links = F.array_distinct(F.transform(targets, lambda target: F.translate(target, string.ascii_uppercase, string.ascii_lowercase)))
    parsed = df.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), links.alias("links"))
    parsed.withColumn("ruled", match_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "links", "ruled.*").write.parquet(folder)
    pages = df.sparkSession.read.parquet(folder)
    judged = pages.drop("links").join(host_scores(pages), "host", "left")
    distrusted = (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(distrusted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
