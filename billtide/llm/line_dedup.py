"""Delete later copies of runs of lines that repeat within or across documents.

Every line starts a suffix of its document.  Prefix doubling names the suffixes
by their first 2, 4, 8, ... lines: two names of k lines give the name of 2k.
Suffixes with one name lie together in the suffix array, in an interval whose
longest common prefix has at least that many lines.  Only suffixes that share a
name can share a longer one, so each round goes on with those, until all names are
unique.  The earliest suffix of an interval stays; the others are copies for as
many lines as their deepest interval tells.  Copies that overlap join to
maximal runs, which are deleted.  A passage can also fill a single line, so a line of
many words is a run whatever its neighbours are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.llm.tasks import read_table, stored

MIN_LINES = 2
MIN_WORDS = 50
# So many bytes count as a word where no spaces part the words, as in Chinese or Thai.
WORD_BYTES = 9


def _is_long(line: Column, min_words: int) -> Column:
    """Whether a line has at least ``min_words`` words."""
    spaced = F.replace(line, F.lit("\t"), F.lit(" "))
    letters = F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))
    words = F.size(F.array_remove(F.split(spaced, " "), ""))
    return (letters >= min_words * WORD_BYTES) | ((F.octet_length(line) - letters >= min_words - 1) & (words >= min_words))


def _suffixes(documents: DataFrame, min_lines: int, min_words: int, text: str) -> DataFrame:
    """``suffixes``: position and name of each non-blank line that begins a run of ``min_lines`` such lines, and of each long line.

    ``line`` counts the non-blank lines before it; long lines have none, as they stand alone.
    """
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct(
        at.alias("at"), at.alias("last"), F.xxhash64(F.trim(line, F.lit(" \t\r"))).alias("name"),
        _is_long(line, min_words).alias("long")))
    named = documents.withColumn("suffixes", F.filter(lines, lambda x: x["name"] != F.xxhash64(F.lit(""))))
    numbered = lambda x, k: F.struct(k.alias("line"), x["at"], x["last"], x["name"])
    alone = lambda x: F.struct(F.lit(None).cast("int").alias("line"), x["at"], x["last"], x["name"])
    named = named.withColumns({"long lines": F.transform(F.filter("suffixes", lambda x: x["long"]), alone),
                               "suffixes": F.transform("suffixes", numbered)})
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        later = F.slice("suffixes", F.lit(step + 1), F.greatest(F.size("suffixes") - step, F.lit(0)))
        named = named.withColumn("suffixes", F.filter(
            F.zip_with("suffixes", later, lambda a, b: F.struct(
                a["line"].alias("line"), a["at"].alias("at"), b["last"].alias("last"), F.xxhash64(a["name"], b["name"]).alias("name"))),
            lambda x: x["last"].isNotNull()))
        depth += step
    return named if min_lines == 1 else named.withColumn("suffixes", F.concat("suffixes", "long lines"))


def _shared(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose name another one has too, and whether an earlier one has it (``later``)."""
    place = F.struct("owner", "row key", "at")
    first = (suffixes.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("latest"))
             .where(~F.col("first").eqNullSafe(F.col("latest"))).select("name", "first"))
    return suffixes.join(first, "name").withColumn("later", ~place.eqNullSafe(F.col("first"))).drop("first")


def _copied_runs(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """``row key``, first and last line of every maximal run of lines that are copies of earlier ones."""
    shared, depth = stored(_shared(suffixes).dropDuplicates(["row key", "at", "last"])), min_lines
    copies = shared.where("later")
    while not shared.isEmpty():
        following = shared.select("row key", (F.col("line") - depth).alias("line"), F.col("last").alias("end"), F.col("name").alias("next"))
        longer = shared.join(following, ["row key", "line"]).select(
            "owner", "row key", "line", "at", F.col("end").alias("last"), F.xxhash64("name", "next").alias("name"))
        shared, depth = stored(_shared(longer)), 2 * depth
        copies = copies.unionByName(shared.where("later"))
    line = Window.partitionBy("row key").orderBy("at")
    before = F.max("last").over(line.rowsBetween(Window.unboundedPreceding, -1))
    longest = copies.groupBy("row key", "at").agg(F.max("last").alias("last"))
    begun = longest.withColumn("begins", F.when(F.col("at") <= before, 0).otherwise(1))
    return (begun.withColumn("run", F.sum("begins").over(line)).groupBy("row key", "run")
            .agg(F.min("at").alias("at"), F.max("last").alias("last")).drop("run"))


def delete_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, doc_id: str = "doc_id", text: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without later copies of runs of at least ``min_lines`` lines, and ``n_removed``, the lines deleted from each.

    A single line of at least ``min_words`` words is also a run, as is one with as many times ``WORD_BYTES`` bytes besides spaces.
    Blank lines take no part in runs, and go only from inside a deleted one (never if single lines are runs); lines that differ only in white
    space at their ends are equal.  Earlier means a smaller ``doc_id`` (null first), then an earlier line, so
    the first copy of every line always stays.  Null and empty texts stay as they
    are.  Equal rows count as one document and keep the same lines.  All columns are
    kept; one named ``n_removed`` is replaced.
    """
    key = F.xxhash64(doc_id, text)
    suffixes = (_suffixes(documents.select(F.col(doc_id).alias("owner"), text), min_lines, min_words, text)
                .select("owner", F.xxhash64("owner", text).alias("row key"), F.inline_outer("suffixes")).where("name is not null"))
    copied = _copied_runs(suffixes, min_lines).groupBy("row key").agg(F.collect_list(F.struct("at", "last")).alias("copied lines"))
    covered = F.flatten(F.transform("copied lines", lambda run: F.sequence(run["at"], run["last"])))
    joined = (documents.drop("n_removed").withColumn("row key", key)
              .join(copied.withColumn("copied lines", covered), "row key", "left")
              .withColumn("row lines", F.when(F.col("copied lines").isNotNull(), F.split(text, "\n"))))
    if min_lines == 1:
        joined = joined.withColumn("copied lines", F.filter("copied lines", lambda at: F.trim(F.get("row lines", at), F.lit(" \t\r")) != ""))
    places = F.array_except(F.sequence(F.lit(0), F.size("row lines") - 1), "copied lines")
    left = F.when(F.size(places) > 0, F.transform(places, lambda at: F.get("row lines", at))).otherwise(F.array().cast("array<string>"))
    kept = F.when(F.col("copied lines").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col("copied lines").isNull(), 0).otherwise(F.size("copied lines"))
    return joined.withColumns({text: kept, "n_removed": removed}).select(*documents.drop("n_removed").columns, "n_removed")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs, and how many lines it lost."""
    return delete_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
