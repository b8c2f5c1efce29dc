"""URL filtering: explicit rules first, then a tree of path templates per host.

The rules label the URLs they fit.  For every host the paths become templates:
segments that vary (numbers, long codes) turn into ``*``, and every template hangs under
its shorter ones.  Sibling branches whose shares of blocked URLs can't be told apart are
merged and judged together.  A URL without a rule is judged by the nearest branch above it of which at
least two branches have labels, and blocked where their smoothed share of blocked ones is high
enough.  Each branch has one vote, so the verdict doesn't depend on how many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.sources.tables import read_table

#: (host, path, verdict): holds for the host and its subdomains where the URL's path starts with the path.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Branches that the prior counts for, the prior share of blocked ones, and the share that rejects a template.
PRIOR_WEIGHT, PRIOR, REJECT = 1.0, 0.2, 0.7
#: Labelled branches that it takes to judge others beside them.
VOTES = 2


def host_of(url: str) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty for null and for no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for null and for no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: tuple, value: int) -> Column:
    """The rule (0) or verdict (1) of the longest rule that fits."""
    found = F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda x: len(x[0] + x[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.lit((host + path, verdict)[value])).otherwise(found)
    return found


def _branches(path: str) -> Column:
    """The branches that the path's template lies on, from the host's root to the template itself, as hashes."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    general = F.transform(parts, lambda x: F.when(x.rlike("[0-9]") | (F.length(x) > 24), F.lit("*")).otherwise(x))
    return F.aggregate(general, F.array(F.xxhash64(F.lit("/"))),
                       lambda above, x: F.array_append(above, F.xxhash64(F.element_at(above, -1), x)))


def _merged(shares: str) -> Column:
    """Groups of siblings, given (share, labelled, blocked) in order: neighbours within two standard errors are one group."""
    def add(groups: Column, x: Column) -> Column:
        last = F.element_at(groups, -1)
        labelled, blocked = last.labelled + x.labelled, last.blocked + x.blocked
        error = F.sqrt(blocked / labelled * (1 - blocked / labelled) * (1 / last.labelled + 1 / x.labelled))
        both = F.struct(last.share.alias("share"), labelled.alias("labelled"), blocked.alias("blocked"))
        return F.when(x.share - last.blocked / last.labelled <= 2 * error,
                      F.array_append(F.slice(groups, 1, F.size(groups) - 1), both)).otherwise(F.array_append(groups, x))

    return F.aggregate(F.slice(shares, 2, F.size(shares)), F.slice(shares, 1, 1), add)


def _judges(groups: DataFrame) -> DataFrame:
    """(``host``, ``branch``, ``purity``) of all branches that can judge: the smoothed mean share of blocked URLs in the branches below."""
    above = F.coalesce(F.get("branches", F.col("depth") - 1), F.lit(0))
    branches = (groups.where("labelled > 0").select("host", "branches", F.posexplode("branches").alias("depth", "branch"), "labelled", "blocked")
                .groupBy("host", above.alias("parent"), "branch")
                .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
                .withColumn("share", F.col("blocked") / F.col("labelled")))
    siblings = (branches.groupBy("host", "parent", "share").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
                .groupBy("host", "parent").agg(F.array_sort(F.collect_list(F.struct("share", "labelled", "blocked"))).alias("shares"))
                .select("host", "parent", _merged("shares").alias("merged")))
    own = F.element_at(F.filter("merged", lambda x: x.share <= F.col("share")), -1)
    return (branches.where("parent != 0").join(siblings, ["host", "parent"]).withColumn("own", own)
            .groupBy("host", F.col("parent").alias("branch"))
            .agg(F.count("*").alias("votes"), F.sum(F.col("own.blocked") / F.col("own.labelled")).alias("blocked"))
            .where(F.col("votes") >= VOTES)
            .select("host", "branch", ((F.col("blocked") + PRIOR_WEIGHT * PRIOR) / (F.col("votes") + PRIOR_WEIGHT)).alias("purity")))


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``, block or allow.

    A URL that no rule fits is allowed where no branch above it can judge; so
    are null and broken URLs.  Repeated rows are returned as they are.
    """
    judged = (pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
              .withColumn("rule", _by_rule(rules, 0)).withColumn("ruled", _by_rule(rules, 1))
              .withColumn("branches", _branches("path")))
    groups = judged.groupBy("host", "branches").agg(
        F.count("ruled").alias("labelled"), F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked"))
    nearest = (groups.select("host", "branches", F.posexplode("branches").alias("depth", "branch"))
               .join(_judges(groups), ["host", "branch"])
               .groupBy("host", F.element_at("branches", -1).alias("template")).agg(F.max_by("purity", "depth").alias("purity")))
    verdict = F.coalesce("ruled", F.when(F.col("purity") >= REJECT, F.lit("block")).otherwise(F.lit("allow")))
    return (judged.withColumn("template", F.element_at("branches", -1)).join(nearest, ["host", "template"], "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the stored pages' URLs."""
    return judge_urls(read_table(spark, root, "pages"))
