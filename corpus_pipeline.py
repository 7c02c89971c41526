"""Prepares a document table for training, stage by stage: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, tables), where ``docs`` is what the stage before it kept and
``tables`` the folder of the labels and the benchmark, and returns whole rows of ``docs``; the
last returns the encoded texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import languages, pieces, toxicity
from tidings.llm.decontamination import decontaminate
from tidings.llm.near_duplicates import deduplicate
from tidings.session import new_work_dir

#: A document goes if no language has this mean chance over its words.
LEAST_LANGUAGE = 1 / 3


def _whole(docs: DataFrame) -> DataFrame:
    """Texts with their whole row in place of an id, so that a scored row needs no join to go on."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and those that are in no known language."""
    found = languages.label_words(_whole(docs), languages.train(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE)).select("doc_id.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.score_toxicity(_whole(docs), model).where("predicted = 0").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return deduplicate(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    return decontaminate(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode what is left with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``; each stage's rows are written and read again."""
    docs, work = spark.read.parquet(f"{tables}/documents.parquet"), new_work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
