"""A classifier for outage notices that the fixed keywords miss.

The fixed keywords fold only ASCII case and compare white space exactly, so
``Électricity supply``, ``Water  supply`` or a misspelt ``interupted`` slip
through.  This model learns from the store itself: a message is a positive
example when it matches the keywords or its id is in the alert ledger, and a
negative one otherwise.  Text is lower-cased, stripped of accents and has its
white space collapsed; features are hashed word tokens plus hashed character
trigrams (robust to misspellings and spacing), weighted by IDF, and a logistic
regression scores every message.  Training and scoring are Spark ML stages, so
both run distributed; hashing keeps the feature space fixed however large the
vocabulary grows.

Rows are split into training and held-out rows by a hash of the message id,
so the split is stable across runs and partitionings; every row is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import DEFAULT_KEYWORDS, keyword_match
from tidings.operators.filters import distinct_messages, inbound_only, non_empty_text

# Accented Latin letters grouped by the base letter they fold to.
ACCENT_GROUPS = {
    "a": "àáâãäåāăą", "c": "çćč", "d": "ď", "e": "èéêëēėęě", "i": "ìíîïīįı",
    "n": "ñńň", "o": "òóôõöøōő", "u": "ùúûüūůűų", "y": "ýÿ", "z": "źżž",
    "s": "śšş", "t": "ţť", "r": "ŕř", "l": "ľĺł", "g": "ğ",
}
ACCENTED = "".join(ACCENT_GROUPS.values())
UNACCENTED = "".join(base * len(group) for base, group in ACCENT_GROUPS.items())

#: Hashed features for words, and as many for character trigrams.
NUM_FEATURES = 1 << 15


def normalize_text(text: F.Column) -> F.Column:
    """Lower-case, fold accents, collapse white space and trim."""
    folded = F.translate(F.lower(text), ACCENTED, UNACCENTED)
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def training_rows(message: DataFrame, ledger_ids: DataFrame, keywords=DEFAULT_KEYWORDS,
                  holdout_pct: int = 20) -> DataFrame:
    """Distinct inbound messages with text, label, keyword flag and split."""
    msgs = distinct_messages(non_empty_text(inbound_only(message)).select("message_id", "text"))
    alerted = ledger_ids.select("message_id").distinct().withColumn("in_ledger", F.lit(True))
    rows = msgs.join(alerted, "message_id", "left")
    kw = keyword_match(F.col("text"), keywords)
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(100))
    return rows.select(
        "message_id", "text",
        kw.alias("keyword_match"),
        (kw | F.coalesce("in_ledger", F.lit(False))).cast("double").alias("label"),
        F.when(bucket < holdout_pct, "test").otherwise("train").alias("split"),
        normalize_text(F.col("text")).alias("norm"),
    )


def count_features(rows: DataFrame) -> DataFrame:
    """Add ``counts``: how often each hashed word and character trigram occurs in ``norm``."""
    words = RegexTokenizer(inputCol="norm", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    chars = RegexTokenizer(inputCol="norm", outputCol="chars", pattern=".", gaps=False,
                           toLowercase=False)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=NUM_FEATURES)
    tf_chars = HashingTF(inputCol="trigrams", outputCol="tf_chars", numFeatures=NUM_FEATURES)
    assemble = VectorAssembler(inputCols=["tf_words", "tf_chars"], outputCol="counts")
    counted = PipelineModel([words, chars, trigrams, tf_words, tf_chars, assemble]).transform(rows)
    return counted.drop("words", "chars", "trigrams", "tf_words", "tf_chars")


def build_pipeline(reg: float = 0.01, max_iter: int = 25) -> Pipeline:
    idf = IDF(inputCol="counts", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            maxIter=max_iter)
    return Pipeline(stages=[idf, lr])


def _counted(rows: DataFrame) -> DataFrame:
    return rows if "counts" in rows.columns else count_features(rows)


@dataclass
class OutageModel:
    model: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """rows with ``norm`` or ``counts`` -> message_id, score, predicted (and the input columns kept)."""
        scored = self.model.transform(_counted(rows))
        return scored.withColumn("score", _positive(F.col("probability"))) \
            .withColumn("predicted", F.col("prediction") == 1.0) \
            .drop("counts", "features", "rawPrediction", "probability", "prediction")


def _positive(prob: F.Column) -> F.Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(prob)[1]


def train(rows: DataFrame, **pipeline_args) -> OutageModel:
    """Fit the pipeline on the training split of rows with ``norm`` or ``counts``."""
    return OutageModel(build_pipeline(**pipeline_args).fit(_counted(rows.filter(F.col("split") == "train"))))


def outage_text_classifier(message: DataFrame, ledger_ids: DataFrame,
                           keywords=DEFAULT_KEYWORDS, staging: str | None = None) -> DataFrame:
    """Score every distinct inbound message.

    Columns: message_id, split, label, keyword_match, score, predicted, and
    ``beyond_keywords`` (predicted an outage notice although the keywords miss it).
    With ``staging``, the labelled rows and their counted features are written there
    first, so the several passes of fitting and the scoring read a table instead of
    recomputing the joins and cutting the texts again.
    """
    rows = training_rows(message, ledger_ids, keywords)
    if staging is not None:
        count_features(rows).drop("text", "norm").write.parquet(staging)
        rows = message.sparkSession.read.parquet(staging)
    model = train(rows)
    scored = model.score(rows)
    return scored.select(
        "message_id", "split", "label", "keyword_match", "score", "predicted",
        (F.col("predicted") & ~F.col("keyword_match")).alias("beyond_keywords"))


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy, precision and recall on the held-out split."""
    test = scored.filter(F.col("split") == "test")
    pos = F.col("label") == 1.0
    return test.agg(
        F.count("*").alias("n"),
        F.avg((F.col("predicted") == pos).cast("double")).alias("accuracy"),
        (F.sum((F.col("predicted") & pos).cast("double")) /
         F.sum(F.col("predicted").cast("double"))).alias("precision"),
        (F.sum((F.col("predicted") & pos).cast("double")) /
         F.sum(pos.cast("double"))).alias("recall"),
    )
