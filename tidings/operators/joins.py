"""Sender resolution: messages joined to their chats and handles.

All joins are left equi-joins in the order the store defines them.  No side is
forced into a broadcast: the bridge table grows with the messages, and the chat
and handle tables grow with the senders.  Adaptive execution broadcasts a side
once its runtime size is under the broadcast threshold and otherwise keeps a
sort-merge join, splitting the partitions of a hot sender (the busy utility
handles) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.filters import distinct_messages


def join_chat_links(messages: DataFrame, links: DataFrame) -> DataFrame:
    """Attach each message to every chat it is in; a message in no chat keeps a null chat_id."""
    return messages.join(links.select("message_id", "chat_id"), "message_id", "left")


def join_chats(df: DataFrame, chats: DataFrame) -> DataFrame:
    """Add the linked chat's identifier (null when there is no chat or it is missing)."""
    return df.join(chats.select("chat_id", "chat_identifier"), "chat_id", "left")


def join_handles(df: DataFrame, handles: DataFrame) -> DataFrame:
    """Add the sender's raw address (null for handle 0, a missing handle or a null address)."""
    return df.join(handles.select("handle_id", "uncanonicalized_id"), "handle_id", "left")


def resolve_sender(df: DataFrame) -> DataFrame:
    """``sender`` = the handle's raw address, else the chat identifier, else null.

    An empty address is a value and does not fall back.
    """
    return df.withColumn("sender", F.coalesce("uncanonicalized_id", "chat_identifier"))


def store_rows(messages: DataFrame, store) -> DataFrame:
    """Message-chat rows with their resolved sender.

    ``messages`` is a (usually filtered) slice of ``store.message``.  Copies are
    collapsed first, then each message gets one row per chat link (or one row
    with a null chat), the chat identifier and the handle address.
    """
    keep = [c for c in messages.columns if c != "is_from_me"]
    rows = distinct_messages(messages.select(*keep))
    rows = join_chat_links(rows, store.chat_message_join)
    rows = join_chats(rows, store.chat)
    rows = join_handles(rows, store.handle)
    return resolve_sender(rows)
