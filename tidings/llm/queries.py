"""Ready-to-run jobs over a folder of tables: each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm import language_model, languages, toxicity
from tidings.llm import near_duplicates as near_duplicate
from tidings.llm.decontamination import find_leaks
from tidings.llm.fill_in_middle import fill_in_middle, restore
from tidings.llm.licenses import find_licenses
from tidings.llm.pieces import piece_digests
from tidings.llm.resampling import resample
from tidings.llm.secrets import find_secrets, span_text
from tidings.llm.shards import shard_by_bytes
from tidings.llm.syncmers import fingerprint_edits
from tidings.llm.token_counts import count_tokens

#: Tokens that a training sequence holds.
CONTEXT = 2048
SHARDS = 24


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, to size training sequences and budgets."""
    return count_tokens(_table(spark, tables, "documents"), _vocabulary("word_bpe_49k.json"), CONTEXT)


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_edits(_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat benchmark passages, exactly or with words substituted."""
    return find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def license_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Documents and lines that are known licence texts or notices."""
    return find_licenses(_table(spark, tables, "documents"))


def byte_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in contiguous shards of near-equal bytes."""
    return shard_by_bytes(_table(spark, tables, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def piece_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    return piece_digests(_table(spark, tables, "documents"), _vocabulary("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicate.near_duplicates(_table(spark, tables, "documents"))


def _remainder(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that a row belongs to, for held-out checks."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(0))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fifth's labels."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    model = toxicity.train(docs, labels.where(_remainder() != 0))
    return toxicity.score_toxicity(docs, model).select("doc_id", (_remainder() == 0).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document, by a model that never saw the held-out fifth."""
    docs = _table(spark, tables, "documents")
    scored = language_model.score_texts(docs, docs.where(_remainder() != 1))
    return scored.select("doc_id", (_remainder() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, by a model that never saw the held-out fifth's languages."""
    docs = _table(spark, tables, "documents")
    model = languages.train(docs.where(_remainder() != 0))
    return languages.label_words(docs, model).select("doc_id", (_remainder() == 0).alias("held_out"), "lang_pred", "score")


def middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged to train filling in a middle, as digests of the example and of the text restored from it."""
    made = fill_in_middle(_table(spark, tables, "documents"), seed=7)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts of the known shapes, and where each secret stands."""
    found = find_secrets(_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def benchmark_like(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn in favour of those whose words resemble the benchmark's."""
    return resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
