"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept, and each but the
last returns documents with the same columns.  ``run`` writes every stage's
result as Parquet and continues from the files, so a lost executor never
repeats an earlier stage.

Documents have ``doc_id`` and ``text``, and any other columns, which stay as
they are whatever their names; ``n_chars`` follows a changed text.  A null or
empty text is judged, kept and packed like any other.  Rows without an id are
never taken for copies of other documents, and rows that share one stay or go
together.  Empty tables give empty results, and without labels every document
counts as good.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billtide.llm import packing, quality
from billtide.llm.decontamination import find_passages
from billtide.llm.jaccard_join import near_duplicates
from billtide.llm.line_dedup import delete_repeated_lines
from billtide.llm.tasks import read_table, shared_folder


OTHERS = "other columns"


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the rest in one column, out of the way of the columns that operators add."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias(OTHERS))


def _columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` from rows that ``_packed`` made, with new values for those ``changed``."""
    changed = {"text": F.col("text")} | changed
    return [changed.get(c, F.col(OTHERS)[c]).alias(c) for c in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_documents(_packed(docs), model).where(F.col("score") >= quality.KEEP_FROM).select(_columns(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing else was left."""
    left = delete_repeated_lines(_packed(docs)).where("n_removed = 0 or trim(text) != ''")
    if "n_chars" not in docs.columns:
        return left.select(_columns(docs))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(OTHERS)["n_chars"])
    return left.select(_columns(docs, n_chars=length.cast(docs.schema["n_chars"].dataType)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    extra = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = find_passages(_packed(docs), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select(_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of a document, and its place in the training sequences."""
    pieces = packing.cut_pieces(docs, packing.tokenizer_path(packing.VOCABULARY))
    return packing.pack(pieces, packing.packing_groups(docs))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
