"""Preparation of a training corpus: from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
kept, and the folder of the corpus tables. All but the last return documents with the columns
that they had; the last returns the places of their pieces in packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.common import read_table
from paddock.llm.decontamination import drop_contaminated
from paddock.llm.packing import pack, read_vocabulary
from paddock.llm.quality import keep_good_documents
from paddock.llm.similar_sets import keep_one_of_each
from paddock.llm.toxicity import drop_toxic, fitted_model
from paddock.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as toxic under a model fitted to the labelled ones."""
    return drop_toxic(docs, fitted_model(docs, read_table(spark, sf_dir, "labels")))


def with_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the quality rules of texts and domains."""
    return keep_good_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", with_quality),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on ``documents``; what each returns is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = scratch_path(spark, "pipeline")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
