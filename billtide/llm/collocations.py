"""Mine phrases whose words occur together much more often than apart.

Every word leads one window: the word and those that follow it, up to the
longest phrase length, cut short where its piece of text ends.  Only these
windows are counted, since a shorter phrase is the beginning of every window
that starts with it: ROLLUP over the windows' word columns sums the counts of
all shorter phrases.

Most windows are rare, and no phrase that is kept can begin with a rare one.  So
windows that occur too seldom lose their last word before the ROLLUP, one length
after the other.  Sums of frequent phrases stay exact, and the ROLLUP gets few rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billtide.llm.tasks import read_table, stored, text_megabytes
from billtide.llm.words import binaries, chunks, words_of

LONGEST = 3
MIN_COUNT = 10
TOP = 2000
COVERED_PCT = 50

PIECE_ENDS = r"[.,;:!?\n-\r]"
NO_LANGUAGE = "und"

CHUNK_BYTES = 4 << 20
BUCKET_MB = 8
HASHED_AT_ONCE = 1 << 15

#: Windows of one language and bucket: phrases joined by newlines, how often each occurs, and how often
#: as the beginning of longer windows that are settled.  Settled rows take no more part in the counting.
WINDOWS = "bucket int, lang string, settled boolean, phrases string, counts binary, longer binary"


def _shorter(phrases: pa.Array, size: int) -> pa.Array:
    """Phrases of ``size`` words without the last one."""
    if size == 1:
        return pa.array([""] * len(phrases), pa.string())
    return pc.list_element(pc.split_pattern(phrases, " ", max_splits=1, reverse=True), 0)


def _sums(phrases: pa.Array, counts: pa.Array, longer: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    sums = (pa.table({"phrase": phrases, "counts": counts, "longer": longer})
            .group_by("phrase", use_threads=False).aggregate([("counts", "sum"), ("longer", "sum")]).combine_chunks())
    return sums["phrase"].combine_chunks(), sums["counts_sum"].to_numpy(), sums["longer_sum"].to_numpy()


def _hashes(phrases: pa.Array) -> np.ndarray:
    """A hash of each phrase, made in slices because hashing takes many times the memory of the text."""
    filled = pc.if_else(pc.equal(phrases, ""), " ", phrases)
    slices = (filled.slice(at, HASHED_AT_ONCE) for at in range(0, max(len(filled), 1), HASHED_AT_ONCE))
    return np.concatenate([words_of(part, np.ones(256, bool)).hash for part in slices])


def _rows(lang: str, phrases: pa.Array, counts: np.ndarray, longer: np.ndarray, buckets: int, settled: bool = False) -> pa.Table:
    """Phrases and their counts, in one row for each bucket."""
    bucket = (_hashes(phrases) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    cuts = np.append(starts, len(order))
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), phrases.take(pa.array(order)))
    n = len(numbers)
    return pa.table({"bucket": pa.array(numbers, pa.int32()), "lang": pa.array([lang] * n, pa.string()), "settled": pa.array([settled] * n, pa.bool_()),
                     "phrases": pc.binary_join(lists, "\n"),
                     "counts": binaries(counts[order].astype(np.int64), cuts), "longer": binaries(longer[order].astype(np.int64), cuts)})


def _leading_windows(texts: pa.Array, longest: int) -> pa.Array:
    """For each word of the texts, the phrase of up to ``longest`` words that it starts within its piece."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(texts.drop_null()), PIECE_ENDS).flatten()
    split = pc.ascii_split_whitespace(pieces)
    words, piece = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    words, piece = words.filter(real), piece.filter(real).to_numpy()
    columns = [words]
    for lead in range(1, min(longest, len(words))):
        inside = np.zeros(len(words), bool)
        inside[:-lead] = piece[lead:] == piece[:-lead]
        following = pa.concat_arrays([words[lead:], pa.nulls(lead, words.type)])
        columns.append(pc.if_else(pa.array(inside), following, None))
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip")


def _counted(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=CHUNK_BYTES):
            for lang in batch.column("lang").unique():
                windows = _leading_windows(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"), longest)
                if len(windows):
                    found = windows.value_counts()
                    counts = found.field("counts").to_numpy()
                    yield from _rows(lang.as_py(), found.field("values"), counts, np.zeros_like(counts), buckets).to_batches()
    return run


def _settle(size: int, min_count: int, buckets: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Settle the windows of ``size`` words that are frequent, and take the last word from the others."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        lang, settled = key[1].as_py(), table.column("settled")
        rows = table.filter(pc.invert(settled)).combine_chunks()
        if not len(rows):
            return table
        numbers = lambda name: pa.array(np.frombuffer(b"".join(rows.column(name).to_pylist()), np.int64))
        phrases = pc.split_pattern(rows.column("phrases").combine_chunks(), "\n").flatten()
        phrases, counts, longer = _sums(phrases, numbers("counts"), numbers("longer"))
        full = pc.add(pc.count_substring(phrases, " "), 1).to_numpy() == size
        full &= pc.not_equal(phrases, "").to_numpy(zero_copy_only=False)
        kept = full & (counts + longer >= min_count)
        own = kept & (counts > 0)
        cut = pc.if_else(pa.array(full), _shorter(phrases, size), phrases)
        left = _sums(cut, pa.array(np.where(kept, 0, counts)), pa.array(np.where(kept, counts + longer, longer)))
        return pa.concat_tables([table.filter(settled), _rows(lang, phrases.filter(pa.array(own)), counts[own], longer[own], buckets, True),
                                 _rows(lang, *left, buckets)])
    return run


def phrase_counts(documents: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``words`` (an array) and ``f`` for every phrase of up to ``longest`` words that occurs ``min_count`` times.

    A row without words has the number of all words of its language.
    """
    documents = documents.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    buckets = int(text_megabytes(documents) * longest / BUCKET_MB) + 1
    windows = documents.mapInArrow(_counted(longest, buckets), WINDOWS)
    for size in range(longest, 0, -1):
        windows = windows.groupBy("bucket", "lang").applyInArrow(_settle(size, min_count, buckets), WINDOWS)
    unpack = lambda batches: (_unpacked(batch) for batch in batches)
    single = windows.mapInArrow(unpack, "lang string, phrase string, n long").withColumn("words", F.split("phrase", " "))
    columns = [f"w{i + 1}" for i in range(longest)]
    # Windows with fewer words are padded, so that a null in the result of ROLLUP always means a sum over that column.
    leads = [F.coalesce(F.get("words", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns)]
    sums = single.select("lang", *leads, "n").rollup("lang", *columns).agg(F.sum("n").alias("f"))
    return (sums.select("lang", F.array_compact(F.array(*columns)).alias("words"), "f")
            .where(F.col("lang").isNotNull() & ~F.array_contains("words", "")))


def _unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
    split = pc.split_pattern(batch.column("phrases"), "\n")
    counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int64)
    return pa.RecordBatch.from_arrays([batch.column("lang").take(pc.list_parent_indices(split)), split.flatten(), pa.array(counts)], ["lang", "phrase", "n"])


def collocations(documents: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP,
                 covered_pct: int = COVERED_PCT, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases of 2 to ``longest`` words don't
    cross pieces.  A phrase that occurs ``a`` times is cut into two parts, which occur ``l`` and ``r`` times, where
    ``score``, a million times a * a / (l * r) rounded down, is lowest.  Phrases that occur fewer than ``min_count`` times are
    left out, and those inside a longer phrase that occurs at least ``covered_pct`` percent as often.  ``n`` is the number of words
    of the language; ``rank`` breaks ties by ``a`` and then by the phrase in byte order.  Null texts count as empty, null
    languages are one language, ``und``, and repeated rows count each time.  Other columns are ignored.
    """
    counts = stored(phrase_counts(documents, longest, min_count, text, lang))
    phrase = lambda words: F.array_join(words, " ")
    parts = counts.where(F.size("words") > 0).select("lang", phrase("words").alias("part"), "f")
    found = counts.where(F.size("words") > 1).withColumnsRenamed({"f": "a"}).withColumn("phrase", phrase("words"))

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", phrase(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
                       phrase(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("rest"))
    cuts = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumns({c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r")})
            .withColumn("score", F.expr("(1000000 * a * a) div (l * r)")))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", *[F.col(c).cast("long").alias(c) for c in ("a", "l", "r")])).alias("best"))

    # A phrase inside a much longer one is also inside one that is longer by a single word and at least as frequent.
    size = F.size("words")
    longer = found.where(size > 2).select("lang", "a", F.explode(F.array(
        phrase(F.slice("words", F.lit(1), size - 1)), phrase(F.slice("words", F.lit(2), size - 1)))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = (scored.select("lang", "phrase", "best.*").join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_pct * F.col("a"))))

    # The best of every share of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
