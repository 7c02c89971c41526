"""Declared schemas of every input and output table."""

from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("handle_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("date_ns", T.LongType()),
    T.StructField("is_from_me", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

HANDLE = T.StructType([
    T.StructField("handle_id", T.LongType()),
    T.StructField("uncanonicalized_id", T.StringType()),
])

CHAT = T.StructType([
    T.StructField("chat_id", T.LongType()),
    T.StructField("chat_identifier", T.StringType()),
])

CHAT_MESSAGE_JOIN = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
])

LEDGER = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

RUN_STEPS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("exit_code", T.IntegerType()),
    T.StructField("output", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

RECEIPT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("detail", T.StringType()),
])

STORE_TABLES = {
    "message": MESSAGE,
    "handle": HANDLE,
    "chat": CHAT,
    "chat_message_join": CHAT_MESSAGE_JOIN,
}


def ddl(schema: T.StructType) -> str:
    """Render a schema as a DDL column list."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
