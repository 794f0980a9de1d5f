"""Judge page addresses by host and path rules, fetched through their rarest literal token.

A rule such as ``example.net/en/`` is indexed under one of the host labels and
whole path segments that every fitting address must contain: the one that the
fewest pages have.  The tokens of an address fetch its candidate rules, and only
those run their regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm.tasks import read_table

#: Rule and verdict; the longest fitting rule decides, and an address that none fits is allowed.
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
OTHERWISE = "allow"

JUDGED_PAGES_SQL = """
WITH parts AS (
    SELECT page_id, translate(coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '(?s)^.*?://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
judged AS (
    SELECT *, CASE
        WHEN (host = 'example.net' OR host LIKE '%.example.net') AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN (host = 'example.com' OR host LIKE '%.example.com') AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN (host = 'org' OR host LIKE '%.org') AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN (host = 'net' OR host LIKE '%.net') AND path LIKE '/%' THEN 'net/' END AS rule
    FROM parts)
SELECT *, CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict FROM judged
"""


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _tokens(host: Column, path: Column, whole_path: bool) -> Column:
    """Host labels and path segments; of a rule's path, the last segment counts only if a slash closes it."""
    segments = F.split(path, "/")
    if not whole_path:
        segments = F.slice(segments, 1, F.size(segments) - 1)
    label = lambda kind: lambda x: F.concat(F.lit(kind), x)
    return F.array_distinct(F.concat(F.transform(F.split(host, r"\."), label(".")), F.transform(segments, label("/"))))


def _quoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([^A-Za-z0-9/])", r"\\$1")


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    ``rules`` has ``rule``, a host and a path prefix that begins at its first slash,
    and ``verdict``.  A rule fits its host and all subdomains if the path starts
    with its prefix; of the fitting rules the longest wins, and of equally long
    ones the first in order.  Pages that none fits, such as those with a null or
    empty address, get a null rule and the verdict ``otherwise``.  Existing
    columns with these names are replaced; repeated rows are judged alike.
    """
    host, path = address_parts(F.col(url))
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    addresses = pages.select("host", "path").distinct()
    words = addresses.select("host", "path", F.explode(_tokens(F.col("host"), F.col("path"), True)).alias("token"))

    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    rules = rules.select("rule", "verdict").distinct().where(F.contains("rule", F.lit("/"))).withColumn(
        "pattern", F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), _quoted(host), _quoted(path)))
    literals = rules.select("rule", "verdict", "pattern", F.explode(_tokens(host, path, False)).alias("token"))
    wanted = literals.select("token").distinct()
    counts = words.join(wanted, "token").groupBy("token").count()
    index = (literals.join(counts, "token").groupBy("rule", "verdict", "pattern")
             .agg(F.min_by("token", F.struct("count", "token")).alias("token")))

    fits = F.rlike(F.concat("host", "path"), F.col("pattern"))
    best = F.struct((-F.length("rule")).alias("size"), "rule", "verdict")
    judged = words.join(index, "token").where(fits).groupBy("host", "path").agg(F.min(best).alias("best"))
    judged = judged.select("host", "path", "best.rule", "best.verdict")
    return pages.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_addresses(pages, spark.createDataFrame(RULES, "rule string, verdict string")).select(
        "page_id", "host", "path", "rule", "verdict")
