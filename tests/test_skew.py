"""Hot keys: one sender with most rows and one message stored thousands of times.

The joins are forced to sort-merge with tiny skew thresholds, so adaptive
execution splits the hot partitions; results must still equal the SQL.
"""

import os
import random

import pytest

from tidings.plans import jobs
from tidings.plans.jobs import RunConfig
from tests_support import compare_with_sql

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    rnd = random.Random(21)
    base = (1711929600 - 978307200) * 10**9
    # Made-up store: handle 1 sends most messages, message 7 is stored 3,000 times.
    texts = ["Power INTERRUPTED in sector %d", "Water supply back %d", "see you %d", "Electricity supply cut %d"]
    msgs = []
    for i in range(20000):
        handle = 1 if rnd.random() < 0.6 else rnd.randint(2, 300)
        msgs.append((i, handle, "SMS", base - rnd.randint(0, 40 * 86400) * 10**9, int(rnd.random() < 0.1),
                     rnd.choice(texts) % (i % 50)))
    msgs += [msgs[7]] * 3000
    handles = [(h, f"+1202555{h:04d}" if h % 3 else f"GRID{h}") for h in range(1, 301)]
    chats = [(c, f"chat{c}") for c in range(1, 400)]
    links = [(i, 1 if i % 2 else rnd.randint(2, 399)) for i in range(0, 20000, 1)]
    ledger = [(i, 1 + i % 50) for i in range(0, 20000, 37)]
    spark.createDataFrame(msgs, "message_id long, handle_id long, service string, date_ns long, is_from_me int, text string") \
        .repartition(8).write.parquet(os.path.join(root, "message.parquet"))
    spark.createDataFrame(handles, "handle_id long, uncanonicalized_id string").write.parquet(os.path.join(root, "handle.parquet"))
    spark.createDataFrame(chats, "chat_id long, chat_identifier string").write.parquet(os.path.join(root, "chat.parquet"))
    spark.createDataFrame(links, "message_id long, chat_id long").write.parquet(os.path.join(root, "chat_message_join.parquet"))
    spark.createDataFrame(ledger, "message_id long, batch_id long").write.parquet(os.path.join(root, "ledger.parquet"))
    return root


@pytest.fixture()
def skew_session(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


WIDE = RunConfig(lookback="30 days")


@pytest.mark.parametrize("name,cfg,params", [
    ("latest_per_sender", WIDE, {"lookback": "30 days", "label": "30 days"}),
    ("distinct_alerts", WIDE, {"lookback": "30 days", "label": "30 days"}),
    ("keyword_search", WIDE, {"lookback": "30 days", "label": "30 days"}),
    ("top_alert_senders", None, {}),
    ("keyword_hits_daily", None, {}),
    ("replay_alerts", None, {}),
    ("validate_messages", None, {}),
    ("resolve_sender", None, {}),
    ("late_arrivals", None, {}),
    ("newest_first", WIDE, {"lookback": "30 days", "label": "30 days"}),
])
def test_hot_keys(skew_session, skewed_tables, name, cfg, params):
    compare_with_sql(skew_session, skewed_tables, name, cfg, tables_list=["message", "handle", "chat",
                                                                      "chat_message_join", "ledger"], **params)
