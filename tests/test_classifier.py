"""The outage classifier: held-out accuracy and notices the keywords miss."""

import os

from pyspark.sql import functions as F

from tidings.ml.outage import held_out_accuracy, outage_text_classifier, normalize_text, training_rows, train


def test_held_out_accuracy(spark, data_root, scratch):
    msg = spark.read.parquet(os.path.join(data_root, "sf0.01", "message.parquet"))
    ledger = spark.read.parquet(os.path.join(data_root, "sf0.01", "ledger.parquet"))
    scored = outage_text_classifier(msg, ledger, staging=os.path.join(scratch, "rows"))
    m = held_out_accuracy(scored).first()
    assert m.n > 1000
    assert m.accuracy > 0.95 and m.recall > 0.8 and m.precision > 0.8
    assert scored.count() == msg.filter("is_from_me = 0 AND text IS NOT NULL AND length(text) > 0") \
        .select("message_id").distinct().count()


def test_catches_spelling_variants(spark, data_root, scratch):
    msg = spark.read.parquet(os.path.join(data_root, "sf0.01", "message.parquet"))
    ledger = spark.read.parquet(os.path.join(data_root, "sf0.01", "ledger.parquet"))
    rows = training_rows(msg, ledger)
    rows.write.parquet(os.path.join(scratch, "rows"))
    model = train(spark.read.parquet(os.path.join(scratch, "rows")))
    # Made-up notices in spellings the fixed keywords do not match, and ordinary chatter.
    probe = spark.createDataFrame([
        (1, "Électricity supply will be off in Sector 14 from 10:00"),
        (2, "ALERT: Water  supply at Elm Park feeder 7. Crews dispatched."),
        (3, "Dear customer, Electricity   supply to Sunrise Colony has been restored."),
        (4, "see you at lunch tomorrow"),
        (5, "happy birthday, call me later"),
    ], "message_id long, text string").withColumn("norm", normalize_text(F.col("text")))
    got = {r.message_id: r.predicted for r in model.score(probe).collect()}
    assert got[1] and got[2] and got[3]
    assert not got[4] and not got[5]


def test_texts_are_cut_once(spark, scratch):
    # Made-up messages: every third one announces an outage.
    texts = ["Electricity supply will be off in ward {}", "see you at lunch {}", "call me {} times later"]
    msg = spark.createDataFrame([(i, 0, texts[i % 3].format(i % 7)) for i in range(300)],
                                "message_id long, is_from_me int, text string")
    ledger = spark.createDataFrame([(1,)], "message_id long")
    scored = outage_text_classifier(msg, ledger, staging=os.path.join(scratch, "rows"))
    assert not {"text", "norm"} & set(spark.read.parquet(os.path.join(scratch, "rows")).columns)
    rows = training_rows(msg, ledger)
    plain = {r.message_id: r.score for r in train(rows).score(rows).collect()}
    got = {r.message_id: r.score for r in scored.collect()}
    assert len(got) == 300 and got.keys() == plain.keys()
    assert all(abs(got[i] - plain[i]) < 1e-3 for i in got)
