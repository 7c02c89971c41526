"""Real senders: the addresses and direct chats that belong to one person or company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import normalize_sender
from tidings.operators.components import connected

#: Added to chat ids, so that chats and handles are nodes of one graph and handles come first.
_CHATS = 1 << 62


def sender_identities(store) -> DataFrame:
    """handle_id and sender_id (the least handle_id of the same real sender) of every handle.

    Addresses that alerts display alike are one sender, and so are a handle and the direct chat
    that its messages are in, through any chain.  Handles without an address or such a chat stay
    on their own.  Links to messages, chats or handles that don't exist join nothing.
    """
    handles = store.handle.select(F.col("handle_id").alias("id"), normalize_sender(F.col("uncanonicalized_id")).alias("display"))
    direct = store.chat.where("chat_identifier != '' and chat_identifier not like 'chat%'") \
                       .select((F.col("chat_id") + _CHATS).alias("id"), normalize_sender(F.col("chat_identifier")).alias("display"))
    shown = handles.union(direct).where("display != ''")
    # Everything shown alike is linked to the first of its kind, not to each other.
    first = shown.groupBy("display").agg(F.min("id").alias("first"))
    alike = shown.join(first, "display").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = store.chat_message_join.select("message_id", (F.col("chat_id") + _CHATS).alias("b")).join(direct.select(F.col("id").alias("b")), "b", "left_semi")
    sent = store.message.select("message_id", F.col("handle_id").alias("a")).join(handles.select(F.col("id").alias("a")), "a", "left_semi")
    talks = sent.distinct().join(links, "message_id").select("a", "b").distinct()
    found = connected(alike.union(talks).distinct())
    least = found.groupBy("root").agg(F.min("id").alias("sender_id"))
    known = found.join(least, "root").select(F.col("id").alias("handle_id"), "sender_id")
    return store.handle.select("handle_id").join(known, "handle_id", "left") \
                .select("handle_id", F.coalesce("sender_id", "handle_id").alias("sender_id"))
