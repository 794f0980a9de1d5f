"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words, and only the document has a label.
Every passage is encoded; gated attention, learned together with the rest from
the labels, weighs the passages; and the document is scored by the weighted sum
of their encodings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm.tasks import add_columns, read_table
from billtide.llm.words import words_of

PASSAGE = 64
WORD_BINS = 256
MAX_TRAINING_DOCUMENTS = 6000
KEEP_FROM = 0.3

HIDDEN, GATE = 24, 12


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages begin; a text without words has one empty passage."""
    found = words_of(texts)
    many = np.maximum(1, -(-found.counts // PASSAGE))
    first = np.concatenate([[0], np.cumsum(many)])
    text = np.repeat(np.arange(len(found.counts)), found.counts)
    passage = first[text] + (np.arange(len(text)) - found.first[text]) // PASSAGE
    size = np.maximum(np.bincount(passage, minlength=first[-1]), 1).astype(np.float32)
    mean = lambda values: np.bincount(passage, weights=values, minlength=first[-1]) / size

    length = found.end - found.start
    begins, ends = found.data[found.start], found.data[found.end - 1]
    columns = [np.log1p(size), mean(np.log(length)), mean(np.log(length) ** 2), mean(length <= 3), mean(length >= 12), mean(length >= 30),
               mean((begins >= 0x41) & (begins <= 0x5A)), mean((ends < 0x30) | (ends > 0x39) & (ends < 0x41)), mean((begins >= 0x30) & (begins <= 0x39)),
               mean((length == 1) & (begins < 0x30) | (begins == 0x7C)), mean(begins >= 0x80)]
    for back in (1, 2, 3, 5, 8):
        same = np.zeros(len(text), bool)
        same[back:] = (found.hash[back:] == found.hash[:-back]) & (passage[back:] == passage[:-back])
        columns.append(mean(same))
    bins = np.bincount(passage * WORD_BINS + (found.hash % np.uint64(WORD_BINS)).astype(np.int64), minlength=first[-1] * WORD_BINS)
    words = np.sqrt(bins.reshape(-1, WORD_BINS) / size[:, None])
    return np.concatenate([np.stack(columns, 1), words], axis=1).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated-attention multiple-instance classifier in numpy."""

    def __init__(self, features: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        scaled = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"encode": scaled(features, HIDDEN), "bias": np.zeros(HIDDEN, np.float32), "tanh": scaled(HIDDEN, GATE),
                        "gate": scaled(HIDDEN, GATE), "attend": scaled(GATE), "score": scaled(HIDDEN), "level": np.zeros(1, np.float32)}
        self.mean, self.scale = np.zeros(features, np.float32), np.ones(features, np.float32)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        encoded = np.tanh(x @ w["encode"] + w["bias"])
        left, right = np.tanh(encoded @ w["tanh"]), _sigmoid(encoded @ w["gate"])
        attention = (left * right) @ w["attend"]
        attention = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), sizes))
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        bag = np.add.reduceat(attention[:, None] * encoded, starts)
        return encoded, left, right, attention, bag, _sigmoid(bag @ w["score"] + w["level"])

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, first)[-1].astype(np.float64)

    def _gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(first)
        encoded, left, right, attention, bag, score = self._forward(x, first)
        error = (score - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        through = (to_bag * encoded).sum(axis=1)
        mean = np.repeat(np.add.reduceat(attention * through, first[:-1]), sizes)
        to_attention = attention * (through - mean)
        to_left = to_attention[:, None] * w["attend"] * right * (1 - left ** 2)
        to_right = to_attention[:, None] * w["attend"] * left * right * (1 - right)
        to_encoded = (attention[:, None] * to_bag + to_left @ w["tanh"].T + to_right @ w["gate"].T) * (1 - encoded ** 2)
        return {"encode": x.T @ to_encoded, "bias": to_encoded.sum(axis=0), "tanh": encoded.T @ to_left, "gate": encoded.T @ to_right,
                "attend": (left * right).T @ to_attention, "score": bag.T @ error, "level": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 3e-3, decay: float = 1e-4) -> None:
        """Minimise the logistic loss with Adam."""
        size = sum(map(len, bags))
        mean = sum(bag.sum(axis=0, dtype=np.float64) for bag in bags) / size
        spread = sum(np.square(bag - mean).sum(axis=0) for bag in bags) / size
        self.mean, self.scale = mean.astype(np.float32), (np.sqrt(spread) + 0.05).astype(np.float32)
        rng, step = np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // batch)):
                first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in part])])
                x = (np.concatenate([bags[i] for i in part]) - self.mean) / self.scale
                step += 1
                for k, g in self._gradients(x, first, labels[part]).items():
                    g = g + decay * self.weights[k]
                    slow, fast = moments[k]
                    slow += 0.1 * (g - slow)
                    fast += 0.001 * (g * g - fast)
                    self.weights[k] -= rate * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.999 ** step)) + 1e-8)


def train(documents: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS,
          doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> AttentionModel | None:
    """Fit the classifier on at most ``most`` labelled documents, a random choice by id.

    Rows without an id or a label are left out.  Without labelled documents the
    result is None.  The driver holds the features of the chosen documents once,
    as half-precision numbers.
    """
    chosen = (labels.select(F.col(doc_id).alias("labelled"), F.col(label).cast("float").alias("label")).dropna()
              .dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(most))
    texts = documents.select(F.col(doc_id).alias("labelled"), text).join(F.broadcast(chosen), "labelled")

    def task():
        def encode(batch: pa.RecordBatch) -> list[pa.Array]:
            features, first = passage_features(batch.column(text))
            half = features.astype(np.float16)
            return [pa.array([half[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())]

        return encode

    rows = add_columns(texts, "passages binary", task, text).select("labelled", "label", "passages").toArrow()
    if not rows.num_rows:
        return None
    width = len(passage_features(pa.array([""]))[0][0])
    model = AttentionModel(width)
    passages, order = rows.column("passages"), np.argsort(rows.column("labelled").to_numpy(), kind="stable")
    model.fit([np.frombuffer(passages[i].as_buffer(), np.float16).reshape(-1, width) for i in order.tolist()], rows.column("label").to_numpy()[order])
    return model


def score_documents(documents: DataFrame, model: AttentionModel | None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is good.

    Whole texts count.  Null and empty texts are scored as one empty passage;
    equal texts get equal scores.  Without a model, every score is 0.5.  An
    existing column ``score`` is replaced.
    """
    if model is None:
        return documents.withColumn("score", F.lit(0.5))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task():
        return lambda batch: [pa.array(shared.value.scores(*passage_features(batch.column(text))))]

    return add_columns(documents, "score double", task, text)


def remainder(doc_id: str, divisor: int) -> Column:
    """Deals ids into folds: crc32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of the ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(remainder("doc_id", 5) != 0)
    scored = score_documents(documents, train(documents, labels))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= KEEP_FROM, 1).otherwise(0).alias("predicted"))
