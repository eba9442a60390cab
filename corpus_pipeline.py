"""Build packed training sequences from raw documents, filtering out toxic, low-quality and duplicate documents.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last preserve the
input schema. Null and empty texts pass the toxicity stage and fail the quality rules; duplicate rows are reduced to
one; extra columns pass through regardless of their names; and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.llm import queries
from lapledger.llm.frames import read_table
from lapledger.llm.jaccard_join import drop_near_duplicates
from lapledger.llm.packing import pack_documents
from lapledger.llm.quality import drop_low_quality
from lapledger.llm.toxicity import drop_toxic
from lapledger.runtime.scratch import ScratchFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus directory's labels."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_documents(docs, queries.sequence_format())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet in shared scratch space."""
    scratch = ScratchFolder(spark, "corpus-pipeline")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = scratch.materialize(stage(spark, df, sf_dir), name)
    return df
