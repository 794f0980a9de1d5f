"""Language of documents that may mix several, by expectation-maximisation.

For each language, counts of three-byte sequences over all labelled documents give
the likelihood of short stretches of text.  A document is a mixture: EM estimates which share of
it each language has.  Sets of one, two, and up to all languages compete by
penalised likelihood, so that a further language counts only if it explains enough
of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm.quality import remainder
from billtide.llm.tasks import add_columns, read_table
from billtide.llm.words import chunks, ranges, text_bytes

BINS = 1 << 14
STRETCH = 96
ROUNDS = 8
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bin of the three bytes that begin at each byte, A-Z read as a-z, and the texts' offsets."""
    data, offsets = text_bytes(texts)
    lower = np.arange(256, dtype=np.uint32)
    lower[0x41:0x5B] += 32
    lower[:0x41] = 0x20
    data = np.concatenate([lower[data], [0x20, 0x20]]).astype(np.uint32)
    joined = data[:-2] * np.uint32(65599 * 65599 & 0xFFFFFFFF) + data[1:-1] * np.uint32(65599) + data[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(18), offsets


def count_grams(documents: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``bin`` and ``n`` over all documents with a language."""
    def run(batches):
        totals = {}
        for batch in chunks(batches, text):
            bins, offsets = _grams(batch.column(text))
            codes = batch.column(lang).dictionary_encode()
            owner = np.repeat(codes.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
            counts = np.bincount(owner * BINS + bins, minlength=len(codes.dictionary) * BINS).reshape(-1, BINS)
            for name, n in zip(codes.dictionary.to_pylist(), counts):
                totals[name] = totals.get(name, 0) + n
        for name, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])], ["lang", "bin", "n"])

    return (documents.select(lang, text).dropna().mapInArrow(run, "lang string, bin int, n long")
            .groupBy("lang", "bin").agg(F.sum("n").alias("n")))


def train(documents: DataFrame, lang: str = "lang", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Names of the languages, and the log-likelihood of each bin in each language."""
    counts = count_grams(documents, lang, text).toArrow()
    codes = counts.column("lang").combine_chunks().dictionary_encode()
    names = codes.dictionary.to_pylist()
    table = np.full((len(names), BINS), 0.5)
    table[codes.indices.to_numpy(), counts.column("bin").to_numpy()] += counts.column("n").to_numpy()
    order = np.argsort(names)
    return [names[i] for i in order], np.log(table / table.sum(axis=1, keepdims=True))[order].astype(np.float32)


def _mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """EM over the stretches of each text: shares of the allowed languages, and the log-likelihood."""
    sizes = np.diff(first)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(share, sizes, axis=0)
        joint /= joint.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(joint, first[:-1]) / sizes[:, None]
    return share, np.add.reduceat(np.log((likelihood * np.repeat(share, sizes, axis=0)).sum(axis=1) + 1e-300), first[:-1])


def language_shares(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """(texts, languages): the share of each language in each text, zero outside the chosen set."""
    bins, offsets = _grams(texts)
    many = np.maximum(1, -(-np.diff(offsets) // STRETCH))
    first = np.concatenate([[0], np.cumsum(many)])
    start = np.repeat(offsets[:-1], many) + ranges(np.zeros(len(many), np.int64), many) * STRETCH
    likelihood = np.zeros((len(start), len(table)))
    ends = np.append(start[1:], len(bins))
    for k, row in enumerate(table):
        total = np.concatenate([[0], np.cumsum(row[bins], dtype=np.float64)])
        likelihood[:, k] = total[ends] - total[start]
    # Neighbouring sequences overlap, so each adds about a third of its own evidence.
    likelihood = np.exp(np.maximum((likelihood - likelihood.max(axis=1, keepdims=True)) / 3, -60))

    whole = np.ones((len(many), len(table)))
    best, rank = np.full(len(many), -np.inf), np.argsort(np.argsort(-_mixture(likelihood, first, whole)[0], axis=1, kind="stable"), axis=1)
    chosen = np.zeros_like(whole)
    for size in range(1, len(table) + 1):
        # No log-likelihood is above zero, so a set whose penalty alone is worse than the best can't win.
        penalty = size * (1 + np.log(many)) * 1.5
        open_ = best < -penalty
        rows = np.flatnonzero(open_)
        if not len(rows):
            break
        share, fit = _mixture(likelihood[np.repeat(open_, many)], np.concatenate([[0], np.cumsum(many[rows])]), (rank[rows] < size).astype(float))
        penalised = fit - penalty[rows]
        better = penalised > best[rows]
        best[rows[better]], chosen[rows[better]] = penalised[better], share[better]
    return chosen


def identify(documents: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language with the largest share of the whole text, ``score``, that share, and ``shares``.

    ``shares`` maps each language of the chosen set to its share.  A null text, a
    text without a letter, and any text without learned languages are ``und``, with
    score 0 and no shares.  Existing columns with these names are replaced.
    """
    names, table = model
    columns = "lang_pred string, score double, shares map<string, double>"
    unknown = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "shares": F.create_map().cast("map<string, double>")}
    if not names:
        return documents.withColumns(unknown)
    shared = documents.sparkSession.sparkContext.broadcast((names, table))

    def task():
        names, table = shared.value

        def name(batch: pa.RecordBatch) -> list[pa.Array]:
            share = language_shares(batch.column(text), table)
            row, column = np.nonzero(share > 0.005)
            cuts = pa.array(np.searchsorted(row, np.arange(len(share) + 1)).astype(np.int32))
            return [pa.array(names).take(pa.array(share.argmax(axis=1))), pa.array(np.minimum(share.max(axis=1), 1.0)),
                    pa.MapArray.from_arrays(cuts, pa.array(names).take(pa.array(column)), pa.array(share[row, column]))]

        return name

    found = add_columns(documents, columns, task, text)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({c: F.when(lettered, F.col(c)).otherwise(v) for c, v in unknown.items()})


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(documents.where(remainder("doc_id", 3) != 1))
    return identify(documents.drop("lang"), model).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
