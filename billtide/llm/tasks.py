"""Helpers that run array code over the rows of a DataFrame inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billtide.llm.words import chunks


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def add_columns(df: DataFrame, columns: str, task: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
                text: str = "text") -> DataFrame:
    """Add ``columns`` (a DDL list) that ``task`` computes from record batches.

    ``task`` is called once in each Spark task and returns the function that
    maps a batch to one array for each new column.  Batches hold a bounded
    amount of ``text``.  A column of ``df`` named like a new one is replaced.
    """
    added = T.StructType.fromDDL(columns)
    kept = df.drop(*added.names)
    schema = T.StructType(kept.schema.fields + added.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task()
        for batch in chunks(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names)

    return kept.mapInArrow(run, schema)


def text_megabytes(df: DataFrame, text: str = "text") -> float:
    """Size of all texts, to choose how many groups a job deals them into."""
    return (df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0) / 1e6


def stored(df: DataFrame) -> DataFrame:
    """Cut lineage: the rows are written to the checkpoint folder that all executors share."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path that the driver and all executors can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
