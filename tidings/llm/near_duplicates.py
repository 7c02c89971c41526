"""Near-duplicate documents: SetSketch registers banded to candidates, then verified on full sets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.components import connected
from tidings.llm.rows import counted, remove, without
from tidings.llm.words import mix, shingles, slices, split_words
from tidings.session import materialize, new_work_dir

#: Words of a shingle; a link takes an intersection of at least this share of the union, in hundredths.
SIZE, LINK = 5, 75
#: Registers and those of a band.  Two sets at the limit share a band but for one pair in a million.
REGISTERS, BAND = 144, 4
#: Base of the registers' scale, and the rate of the exponential variables below it.
BASE, RATE = 1.001, 20.0
#: Estimates below this are not verified: more than five standard errors under the limit.
PROMISING = 0.56
#: Longs of a set's bitmap, in which each shingle sets one bit.
LONGS = 16
#: Bytes of registers or shingles that one task compares at a time.
CELL = 8 << 20


def registers(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of each non-empty set: least exponential variables on a logarithmic scale.

    Registers of a union are the larger of its parts' registers, whatever they have in common.
    """
    factors = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((len(first) - 1, REGISTERS), np.uint64)
    for r, factor in enumerate(factors):
        least[:, r] = np.minimum.reduceat(values * factor, first[:-1])
    variable = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(variable) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def likely_similarity(mine: np.ndarray, theirs: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Most likely similarity of pairs of sets of ``n`` and ``m`` elements, from their registers.

    A register is larger on one side with a chance that falls as the sets agree; the estimate
    maximises the likelihood of how many are larger, smaller and equal.
    """
    larger, smaller = (mine > theirs).sum(1), (mine < theirs).sum(1)
    equal = REGISTERS - larger - smaller
    u, v = n / (n + m), m / (n + m)
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        j = (low + high) / 2
        slope = (equal / np.maximum(j, 1e-12) - larger * v / np.maximum(u - v * j, 1e-12)
                 - smaller * u / np.maximum(v - u * j, 1e-12))
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def bitmaps(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, LONGS longs with the bits of its shingles."""
    bits = np.zeros((len(first) - 1, 64 * LONGS), bool)
    bits[np.repeat(np.arange(len(first) - 1), np.diff(first)), values % np.uint64(64 * LONGS)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, first = shingles(split_words(batch.column("text")), SIZE)
        sizes = np.diff(first)
        full = np.flatnonzero(sizes)
        found: list[bytes | None] = [None] * len(sizes)
        keys = np.zeros(len(sizes), np.int64)
        if len(full):
            for i, row in zip(full, registers(values, np.append(first[full], len(values)))):
                found[i] = row.tobytes()
                digest = hashlib.blake2b(values[first[i]:first[i + 1]].tobytes(), digest_size=8).digest()
                keys[i] = int.from_bytes(digest, "little", signed=True)
        bits = pa.ListArray.from_arrays(np.arange(0, LONGS * len(sizes) + 1, LONGS, np.int32), bitmaps(values, first).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(sizes), pa.array(keys, mask=sizes == 0),
             pa.array(found, pa.binary()), bits], ["doc_id", "row", "n", "id", "registers", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, once = np.unique(batch.column("id").to_numpy(), return_index=True)  # repeated rows
        batch = batch.take(pa.array(once))
        values, first = shingles(split_words(batch.column("text")), SIZE)
        rows = [values[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], ["id", "shingles"])


def _places(pairs: pa.Table, held: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the two sides of each pair are among the rows of ``held``."""
    ids = held["id"].to_numpy()
    order = np.argsort(ids)
    return tuple(order[np.searchsorted(ids, pairs[side].to_numpy(), sorter=order)] for side in "ab")


def _promising(pairs: pa.Table, held: pa.Table) -> pa.Table:
    x, y = _places(pairs, held)
    n = held["n"].to_numpy()
    rows = np.frombuffer(b"".join(held["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    like = likely_similarity(rows[x], rows[y], n[x], n[y])
    found = pa.table({"a": pairs["a"], "b": pairs["b"], "bytes": 8 * (n[x] + n[y])})
    return found.filter(pa.array(like >= PROMISING))


def _linked(pairs: pa.Table, held: pa.Table) -> pa.Table:
    sets = [np.frombuffer(row.as_buffer(), np.uint64) for row in held["shingles"]]
    keep = []
    for i, j in zip(*_places(pairs, held)):
        x, y = sets[i], sets[j]
        common = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
        keep.append(100 * common >= LINK * (len(x) + len(y) - common))
    return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _compare(pairs: DataFrame, values: DataFrame, test: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``test`` to pairs (a, b, bytes) and the ``values`` (by id) of their sides.

    Pairs are dealt to cells by their sides' hashes, and a cell is sent each value once for all
    its pairs, not once for each.  There are as many cells as keep one near CELL bytes; a side
    with more pairs than that is spread over several.
    """
    load = pairs.groupBy("b").agg(F.sum("bytes").alias("load")).agg(F.max("load").alias("most"), F.sum("load").alias("all")).first()
    across = 1 + (load["most"] or 0) // CELL
    down = 1 + (load["all"] or 0) // (CELL * across)
    cell = F.pmod(F.xxhash64("b"), F.lit(down)) * across + F.pmod(F.xxhash64("a"), F.lit(across))
    dealt = pairs.withColumn("cell", cell)
    needed = dealt.select(F.explode(F.array("a", "b")).alias("id"), F.col("cell").alias("of")).distinct()
    return dealt.groupBy("cell").cogroup(needed.join(values, "id").groupBy("of")).applyInArrow(test, schema)


def _both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the columns of ``facts`` (by id) for either side."""
    for side in "ab":
        pairs = pairs.join(facts.select(*[F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in facts.columns]), side)
    return pairs


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` from a table in the shared folder, which is smaller than a checkpoint of its rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _row_key() -> Column:
    """Tells different texts under one doc_id, and those without one, apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _possible(bits: bool) -> Column:
    """Whether a pair's sets of ``n`` and ``n_a`` shingles can have enough in common for a link.

    A bit that only one set's bitmap has stands for a shingle that the other lacks.
    """
    lacks = lambda x, y: sum(F.bit_count(F.col(x)[i].bitwiseAND(F.bitwise_not(F.col(y)[i]))) for i in range(LONGS))
    least = LINK * (F.col("n") + F.col("n_a"))
    enough = ((100 + LINK) * F.col("n") >= least) & ((100 + LINK) * F.col("n_a") >= least)
    if bits:
        enough &= (100 + LINK) * (F.col("n") - lacks("bits", "bits_a")) >= least
        enough &= (100 + LINK) * (F.col("n_a") - lacks("bits_a", "bits")) >= least
    return enough


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, row (see ``_row_key``), n_shingles, component_id and kept of every row of ``docs``."""
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row"), "text")
    sketches = _written(texts.mapInArrow(
        _sketch, "doc_id long, row long, n long, id long, registers binary, bits array<long>"), f"{work}/sketches")
    sets = _written(sketches.where("id is not null").groupBy("id").agg(
        *[F.first(c).alias(c) for c in ("n", "registers", "bits")], F.min("row").alias("row"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")), f"{work}/sets")

    def shingles_of(ids: DataFrame) -> DataFrame:
        wanted = counted(sets.join(ids.select("id").distinct(), "id", "left_semi").select("row", "id"))
        return texts.select("row", "text").join(wanted, "row").select("id", "text").mapInArrow(_sets, "id long, shingles binary")

    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("registers"), i * 2 * BAND + 1, F.lit(2 * BAND))))).alias("band")
    shared = sets.select(bands).groupBy("band").count().where("count > 1").select("band")
    members = _written(sets.select("id", bands).join(shared, "band"), f"{work}/shared")
    roots = members.select("id", F.col("id").alias("root")).distinct()
    members = members.join(sets.select("id", "n"), "id").withColumn("root", F.col("id"))
    order = F.xxhash64("id") / 2.0**64 + 0.5
    seen, upto, last = 0, 1, f"{work}/shared"
    while True:
        mixed = members.groupBy("band").agg(F.count("*").alias("size"), F.min(order).alias("first"),
                                            F.min("root").alias("x"), F.max("root").alias("y")) \
                       .where((F.col("x") != F.col("y")) & (F.col("size") > seen)).drop("x", "y")
        members = members.select("band", "id", "n", "root", *["bits"] * (seen > 1)).join(mixed, "band")
        if seen == 1:
            members = members.join(sets.select("id", "bits"), "id")
        members = _written(members, f"{work}/members{upto}")
        if seen:
            remove(spark, last)
        last = f"{work}/members{upto}"
        if members.isEmpty():
            break
        if seen == 1:
            full = _written(shingles_of(members), f"{work}/full")
        place = members.withColumn("place", order)
        before, now = (F.greatest("first", F.lit(count) / F.col("size")) for count in (seen, upto))
        leaders = place.where((F.col("place") <= now) & ((F.col("place") > before) | F.lit(seen == 0))) \
                       .select("band", *[F.col(c).alias(f"{c}_a") for c in ("id", "root", "place", "n", *["bits"] * (seen > 0))])
        later = (F.col("place") > F.col("place_a")) | ((F.col("place") == F.col("place_a")) & (F.col("id") > F.col("id_a")))
        pairs = place.join(leaders, (place["band"] == leaders["band"]) & (F.col("root") != F.col("root_a"))
                           & later & _possible(seen > 0)) \
                     .select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct()
        pairs = _written(pairs.withColumn("bytes", F.lit(4 * REGISTERS).cast("long")), f"{work}/pairs{upto}")
        near = _written(_compare(pairs, sets.select("id", "n", "registers"), _promising, "a long, b long, bytes long"),
                        f"{work}/near{upto}")
        remove(spark, f"{work}/pairs{upto}")
        if seen == 0:
            full = shingles_of(near.select(F.explode(F.array("a", "b")).alias("id")))
        links = _compare(near, full, _linked, "a long, b long")
        edges = _both(links, roots).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()
        merged = connected(edges).select(F.col("id").alias("root"), F.col("root").alias("to"))
        renamed = lambda df: df.join(merged, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to")
        roots, members = materialize(renamed(roots)), renamed(members)
        remove(spark, f"{work}/near{upto}")
        seen, upto = upto, upto * 8
    rooted = sets.select("id", "least").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    groups = rooted.select("id", "root").join(rooted.groupBy("root").agg(F.min("least").alias("least")), "root")
    out = sketches.select("doc_id", "row", "n", "id").join(groups.select("id", "least"), "id", "left")
    component = F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id"))
    kept = F.when(F.col("id").isNull(), True).when(F.col("least.doc_id").isNull(), F.col("row") == F.col("least.row")) \
            .otherwise(F.col("doc_id").eqNullSafe(F.col("least.doc_id")))
    return out.select("doc_id", "row", F.col("n").alias("n_shingles"), component.alias("component_id"), kept.alias("kept"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of shingles.

    Words are split at white space with A-Z lower-cased.  A document's set has its distinct runs
    of five words, or its whole sequence if that is shorter.  Documents are linked if the
    intersection of their sets is at least three quarters of the union.

    Equal sets, told by a 64-bit digest, are reduced to one before anything is compared.  Sets
    that share a band of registers are then compared with the first of their band in a hashed
    order, and linked ones merged; only bands that still hold different components go on, with
    about eight times as many firsts each round, until none is left that has not been compared.
    So a large group of copies costs a comparison each, and no band is cut short.  Pairs whose
    bitmaps show that too few shingles can be common are skipped.

    Returns doc_id, n_shingles, component_id (least doc_id of the group) and kept (whether that
    is the document's own).  Null and texts without words have no shingles and form groups of
    their own.  Repeated rows fall into one group, and different texts under one doc_id are
    compared each for itself.  A group of rows without doc_id has no component_id and keeps one
    of its texts.  An empty table gives no rows.
    """
    return _grouped(docs).drop("row")


def deduplicate(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps: one document of each group.

    Rows that share both doc_id and text count as one document and stay or go together.
    """
    row = F.struct(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["doc_id"].cast("long"), docs["text"]).alias("row"))
    return without(docs, row, _grouped(docs).where("not kept").select(F.struct("doc_id", "row")))
