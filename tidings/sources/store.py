"""Message store, ledger and run-step readers.

Each table is read with its declared schema.  The physical schema is checked
against the declaration before any data is touched, so a renamed or retyped
column fails the job up front instead of surfacing as a cast error deep inside
an executor.  Nothing is cached: the readers only describe scans, and Catalyst
pushes the later filters and column selections into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings import schemas
from tidings.session import path_exists


class SchemaMismatch(ValueError):
    """A table's columns do not match its declared schema."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in order, failing on a missing or retyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read a Parquet table and validate it against ``declared``.

    Fails with ``FileNotFoundError`` when the path does not exist and with
    ``SchemaMismatch`` when a column is missing or has another type.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name} not found at {path}")
    return check_schema(spark.read.parquet(path), declared, name)


@dataclass(frozen=True)
class MessageStore:
    """The four tables of a message store."""

    message: DataFrame
    handle: DataFrame
    chat: DataFrame
    chat_message_join: DataFrame

    @classmethod
    def from_frames(cls, message: DataFrame, handle: DataFrame, chat: DataFrame,
                    chat_message_join: DataFrame) -> "MessageStore":
        """Wrap frames the caller read (e.g. over JDBC), validating their schemas."""
        return cls(
            check_schema(message, schemas.MESSAGE, "message"),
            check_schema(handle, schemas.HANDLE, "handle"),
            check_schema(chat, schemas.CHAT, "chat"),
            check_schema(chat_message_join, schemas.CHAT_MESSAGE_JOIN, "chat_message_join"),
        )


def scan_messages(spark: SparkSession, location: str) -> MessageStore:
    """Read the message store's four tables from a folder of Parquet tables."""
    frames = {
        name: read_table(spark, table_path(location, name), declared, name)
        for name, declared in schemas.STORE_TABLES.items()
    }
    return MessageStore(**frames)


def read_ledger(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All ledger rows ``(message_id, batch_id)`` found at ``paths``.

    A path that does not exist contributes nothing, so a ledger that was never
    written reads as empty.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = [read_table(spark, p, schemas.LEDGER, "ledger")
              for p in paths if path_exists(spark, p)]
    if not frames:
        return spark.createDataFrame([], schemas.LEDGER)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def scan_ledger(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The set of already-alerted message ids (one row per distinct id)."""
    return read_ledger(spark, paths).select("message_id").distinct()


def scan_run_steps(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``run_steps`` table of a folder with its declared schema."""
    return read_table(spark, table_path(location, "run_steps"), schemas.RUN_STEPS, "run_steps")
