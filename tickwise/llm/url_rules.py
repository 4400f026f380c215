"""Allow and block rules for page addresses, applied by a sort-merge range join.

A rule names a host and the beginning of a path, and holds for the host and all its
subdomains.  With the labels of a host reversed ("org.example."), the hosts under a rule
are the interval of all keys that begin with the rule's key, and such intervals are either
nested or apart.  A sweep over the sorted keys of rules and hosts therefore needs to
remember only the rule host that opened last: every rule that is still open stands on that
rule host's own stack of enclosing rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.session import materialize

# verdict, host and beginning of the path
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
UNRULED = "allow"  # the verdict where no rule fits

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The same verdicts, with every rule tried on every page.
PAGE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), located AS (
    SELECT page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), fitting AS (
    SELECT l.page_id, max_by(struct_pack(text := r.host || r.path, verdict := r.verdict), length(r.host || r.path)) AS best
    FROM located l JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
    GROUP BY l.page_id
)
SELECT l.page_id, l.host, l.path, f.best.text AS rule, coalesce(f.best.verdict, 'allow') AS verdict
FROM located l LEFT JOIN fitting f USING (page_id)
"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def labels_key(labels: Column) -> Column:
    """Reversed labels, a dot after each; no labels give the key that all others begin with."""
    return F.array_join(F.transform(labels, lambda label: F.concat(label, F.lit("."))), "")


def reversed_labels(host: Column) -> Column:
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.reverse(F.split(host, r"\.")))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """The rules as rows of verdict, host and path."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    kind = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(kind)))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each host with rules its key, and as its stack all rules that hold for it, the longest first."""
    rules = rules.select("verdict", F.translate("host", CAPITALS, SMALL).alias("host"), "path").dropna().distinct()
    rules = rules.withColumn("labels", reversed_labels(F.col("host"))).withColumn("key", labels_key(F.col("labels")))
    above = F.transform(F.sequence(F.lit(0), F.size("labels")), lambda n: labels_key(F.slice("labels", F.lit(1), n)))
    inner = rules.select(F.col("key").alias("opened"), F.explode(above).alias("key")).distinct()
    length = F.length("host") + F.length("path")
    rule = F.struct((-length).alias("length"), (-F.length("host")).alias("host_length"), (F.col("verdict") != "block").alias("allows"),
                    "key", "path", F.concat("host", "path").alias("rule"), "verdict")
    return inner.join(rules, "key").groupBy("opened").agg(F.array_sort(F.collect_list(rule)).alias("stack"))


def open_rules(hosts: DataFrame, stacks: DataFrame) -> DataFrame:
    """Each host that some rule holds for, with its rules, the longest first.

    The keys are sorted over all tasks.  Inside a task a window remembers the rule host that
    opened last; what was open at the end of earlier tasks is one value for each task.
    """
    points = hosts.select("host", labels_key(reversed_labels(F.col("host"))).alias("key"), F.lit(None).cast("string").alias("opened"))
    starts = stacks.select(F.lit(None).cast("string").alias("host"), F.col("opened").alias("key"), "opened")
    ordered = points.union(starts).repartitionByRange("key").withColumn("part", F.spark_partition_id())
    ordered = materialize(ordered, "host-keys")  # keeps the parts as they are if a task runs again
    so_far = Window.partitionBy("part").orderBy("key", F.asc_nulls_last("opened")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.max("opened").alias("latest")).select("part", F.max("latest").over(earlier).alias("before"))
    swept = ordered.withColumn("opened", F.last("opened", ignorenulls=True).over(so_far)).where("host is not null")
    swept = swept.join(parts, "part").withColumn("opened", F.coalesce("opened", "before"))
    still_open = F.filter("stack", lambda rule: F.col("key").startswith(rule["key"]))
    return swept.join(stacks, "opened").select("host", still_open.alias("open")).where(F.size("open") > 0)


def judged_addresses(pages: DataFrame, rules: DataFrame, unruled: str = UNRULED) -> DataFrame:
    """One row for each page: page_id, host, path, rule and verdict.

    ``pages`` has page_id and url, ``rules`` verdict, host and path; other columns are
    ignored.  The longest rule that fits decides, and of equally long ones that with the
    longer host, then one that blocks.  Where none fits, ``rule`` is null and the verdict is
    ``unruled``.  A url that is null or has no :// has an empty host and path, which only
    rules without host and path fit.  Repeated pages are judged each; rules with a null
    are left out.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    opened = materialize(open_rules(located.select("host").distinct(), rule_stacks(rules)), "open-rules")
    fitting = F.get(F.filter("open", lambda rule: F.col("path").startswith(rule["path"])), F.lit(0))
    judged = located.join(opened, "host", "left").withColumn("best", fitting)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unruled)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of RULES on every page."""
    return judged_addresses(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark, RULES))
