"""Prepare a corpus for training: clean it, mix its sources and encode it.

Each stage takes (spark, docs, folder), where docs has the columns of the
documents table and folder holds the labels, and works on all that the stage
before it kept. `run` writes every stage's result to the shared folder and starts
the next one from those files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import near_duplicates, personal_data, sentence_pieces, source_mix, tables, toxicity
from tracefold.sources.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, by a tagger learned from the labelled ones among them."""
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that near-duplicate links hold together.

    Documents without an id are compared too, and come after those with one. Of
    rows with the same id and text one is kept.
    """
    key = tables.free_name(docs, "key")
    keyed = docs.withColumn(key, tables.row_key())
    links = near_duplicates.jaccard_join(keyed.select(F.col(key).alias("doc_id"), "text"))
    first = links.where("doc_id = class_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key, "text"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source less often, or up to three times, to meet the target weights."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return sentence_pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder after all stages."""
    docs = tables.documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
