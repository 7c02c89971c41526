"""Document fingerprints from closed syncmers, in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Letters of a k-mer and of the substrings inside it: for words and short texts, and for long texts without words.
RUN, LONG_RUN = (5, 2), (12, 9)
#: Least anchors that a fingerprint keeps of each kind, and the share kept of more: those with the smallest hashes.
KEPT, SHARE = 64, 64
#: A text of fewer words than the second is also read letter by letter; of fewer than the first, only so.
FEW, SHORT = 16, 64
#: Characters from which such a text is read in long runs, and from which only so.
LONG, VERY_LONG = 256, 1024
#: Bits of an anchor that hold its place, below one bit that tells two texts apart; later places count as the last.
PLACE = 24
#: Places that an anchor may be off the common shift, or this share of the text if that is more.
SLACK, SLACK_SHARE = 16, 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def closed_syncmers(letters: Column, run: tuple[int, int] = RUN) -> Column:
    """Start and hash of the k-mers whose least inner substring lies at an edge.

    Whether a k-mer is chosen depends on its own letters only, so equal passages give equal
    anchors wherever they stand.  ``letters`` is an array; one shorter than a k-mer has none.
    """
    k, width = run
    last = k - width
    places = lambda h, length: F.when(F.size(h) >= length, F.sequence(F.lit(0), F.size(h) - length)) \
                                .otherwise(F.array().cast("array<int>"))
    inner = lambda h: F.struct(h.alias("h"), F.transform(
        places(h, width), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(width)])).alias("inner"))

    def chosen(x: Column) -> Column:
        h, inner = x["h"], x["inner"]
        at_edge = lambda i: (F.least(F.get(inner, i), F.get(inner, i + last))
                             <= F.least(*[F.get(inner, i + j) for j in range(1, last)]))
        return F.transform(F.filter(places(h, k), at_edge), lambda i: F.struct(
            i.alias("start"), F.xxhash64(*[F.get(h, i + j) for j in range(k)]).alias("hash")))

    return _let(F.transform(letters, lambda x: F.xxhash64(x)), lambda h: _let(inner(h), chosen))


def _packed(hashed: Column, place: Column) -> Column:
    """An anchor as one number: 38 bits of its hash, a free bit, and its place."""
    return F.shiftleft(F.shiftrightunsigned(hashed, PLACE + 2), PLACE + 1) + F.least(place, F.lit(2**PLACE - 1))


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE + 1)


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(2**PLACE - 1))


def _different(anchors: Column) -> Column:
    """The first of each run of sorted anchors with the same hash."""
    return F.filter(anchors, lambda x, i: (i == 0) | (_hash(x) != _hash(F.get(anchors, i - 1))))


def _smallest(letters: Column, run: tuple[int, int] = RUN) -> Column:
    packed = F.transform(closed_syncmers(letters, run), lambda a: _packed(a["hash"], a["start"]))
    return _let(_let(F.array_sort(packed), _different),
                lambda a: F.slice(a, F.lit(1), F.greatest(F.lit(KEPT), F.floor(F.size(a) / SHARE).cast("int"))))


def sketch(text: Column) -> Column:
    """The anchors with the smallest hashes, and where each first stands, by words and by characters.

    Their number grows with the text.  Texts between ``FEW`` and ``SHORT`` words are read both
    ways, and those between ``LONG`` and ``VERY_LONG`` characters in short and long runs, so
    texts of like length can always be compared.  A text of fewer characters than a run has
    itself as its one anchor; null counts as empty, which has none.
    """
    none = F.array().cast("array<bigint>")

    def of(text: Column, words: Column) -> Column:
        n = F.length(text)
        tiny = F.when(n > 0, F.array(_packed(F.xxhash64(text), F.lit(0)))).otherwise(none)
        return F.struct(
            F.when(F.size(words) >= FEW, _smallest(words)).otherwise(none).alias("words"),
            F.when((F.size(words) >= SHORT) | (n >= VERY_LONG), none).when(n < RUN[0], tiny)
             .otherwise(_smallest(F.split(text, ""))).alias("letters"),
            F.when((F.size(words) >= SHORT) | (n < LONG), none)
             .otherwise(_smallest(F.split(text, ""), LONG_RUN)).alias("runs"))

    text = F.coalesce(text, F.lit(""))
    return _let(F.struct(text.alias("t"), F.split(F.trim(text), r"\s+").alias("w")), lambda x: of(x["t"], x["w"]))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two sketches have in common and in the same order, 0 to 1.

    Common anchors count if their places differ by about the median shift, so a passage that
    moved as a whole with its text still counts and one that changed places with another does
    not.  Two sketches without anchors are alike.
    """

    def share(x: Column, y: Column) -> Column:
        most = F.greatest(F.lit(KEPT), F.least(F.size(x), F.size(y)))
        slack = F.greatest(F.lit(SLACK), F.array_max(F.transform(x, _place)) / SLACK_SHARE)
        merged = F.array_sort(F.concat(x, F.transform(y, lambda v: v + F.lit(2**PLACE))))

        def shifts(m: Column, last: Column) -> Column:
            """Shift of each anchor of both texts, up to the last hash that both sketches cover."""
            twin = lambda v, i: F.when((_hash(v) == _hash(F.get(m, i + 1))) & (_hash(v) <= last),
                                       _place(v) - _place(F.get(m, i + 1)))
            return F.array_sort(F.array_compact(F.transform(m, twin)))

        def counted(m: Column) -> Column:
            return _let(F.slice(_different(m), F.lit(1), most), lambda least: _let(
                shifts(m, _hash(F.element_at(least, -1))),
                lambda s: F.size(F.filter(s, lambda v: F.abs(v - F.get(s, F.floor(F.size(s) / 2).cast("int"))) <= slack))
                / F.size(least)))

        return _let(merged, counted)

    found = F.when(a == b, 1.0)
    for kind in ("letters", "runs", "words"):
        found = found.when((F.size(a[kind]) > 0) & (F.size(b[kind]) > 0), share(a[kind], b[kind]))
    return found.otherwise(0.0)


def as_text(anchors: Column) -> Column:
    """A sketch as a string of hexadecimal anchors: words, then characters in short and in long runs."""
    return F.concat_ws("/", *[F.array_join(F.transform(anchors[kind], lambda x: F.hex(x)), ".")
                              for kind in ("words", "letters", "runs")])


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Give each row the next row's ``columns`` (as ``next``) by ascending ``doc_id``, the last the first's.

    The ids are cut at sampled quantiles, which are ids of the table.  The row at each cut is
    also sent to the end of the range before it, and the first to the end of the last, so every
    range finds its own successors and no range has all rows.  Rows without id come last.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = docs.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares, 20 * parts).alias("cuts")).first()
    cuts = sorted({found["least"], *found["cuts"]}) if found["least"] is not None else []  # a number a partition
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    own = F.when(F.col("doc_id").isNull(), F.lit(len(cuts))) \
           .otherwise(F.size(F.filter(bounds, lambda c: c <= F.col("doc_id"))))
    at = F.array_position(bounds, F.col("doc_id")).cast("int")
    lent_to = F.when(at == 1, F.lit(len(cuts))).when(at > 1, at - 1)
    rows = docs.select("*", F.posexplode(F.array_compact(F.array(own, lent_to))).alias("lent", "part"))
    order = Window.partitionBy("part").orderBy("lent", F.col("doc_id").asc_nulls_last(), columns[0])
    following = F.lead(F.struct(*columns)).over(order)
    return rows.withColumn("next", following).where("lent = 0").drop("lent", "part")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text, and the same text with its end replaced by the next one's start.

    The last quarter of the characters (rounded down) gives way to as many, or all, of the
    next document, by ascending ``doc_id``; the last document is followed by the first.  The
    likenesses show what a fingerprint still recognises (``near_edited``) and how it sees an
    unrelated text (``near_next``).  A null text counts as empty.  Rows without ``doc_id`` come
    last, of rows with the same id the smaller text first.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("anchors", sketch(F.col("text")))
    paired = with_next(own, ["text", "anchors"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - quarter),
                      F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), quarter))
    paired = paired.select("doc_id", "anchors", F.col("next.anchors").alias("next"),
                           n.cast("long").alias("n_chars"), edited.alias("edited"))
    paired = paired.withColumn("edited_anchors", sketch(F.col("edited")))
    return paired.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"), as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        F.coalesce(likeness(F.col("anchors"), F.col("next")), F.lit(0.0)).alias("near_next"))
