"""Prepare the ``documents`` table for training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stablelens.llm import jobs, lines, mixing, near_copies, packing, quality
from stablelens.llm.storage import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, does not reject."""
    labels = jobs.read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    network = quality.train_quality(docs, labels)
    return quality.score_quality(docs, network).where(F.col("score") >= jobs.KEPT_QUALITY).select("doc.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the lines that many sources carry."""
    return lines.drop_boilerplate(docs).select(*[
        "text" if c == "text" else f"doc.`{c}`" for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed_documents(mixing.mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' pieces in training sequences."""
    return packing.pack(docs, jobs.tokenizer_json(), jobs.END_ID)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", distinct_documents),
    ("mixing sources", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the saved result of the one before."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
