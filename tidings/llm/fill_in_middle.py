"""Fill-in-middle examples: a text is cut at two line ends and its middle is moved to the end.

The line ends of a text are kept as a compressed set of positions in the manner of Roaring
bitmaps: one container for each 65,536 characters, stored as a sorted array, a bitmap or runs,
whichever is smallest.  Cumulative cardinalities lead from "the end of line k" to the container
and to the place inside it, so a text of any length is read once, container by container.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.words import slices

#: Marks before the prefix, the suffix and the middle; a text that holds one stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Positions that a container covers.
SPAN = 1 << 16


class ArrayContainer:
    """Sorted 16-bit positions: 2 bytes each."""

    def __init__(self, at: np.ndarray):
        self.at = at.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.at[rank])


class BitmapContainer:
    """One bit for each position: 8 KB."""

    def __init__(self, at: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[at] = True
        self.octets = np.packbits(bits)

    def select(self, rank: int) -> int:
        total = np.cumsum(np.bitwise_count(self.octets), dtype=np.int64)
        octet = int(np.searchsorted(total, rank, "right"))
        before = int(total[octet - 1]) if octet else 0
        return octet * 8 + int(np.flatnonzero(np.unpackbits(self.octets[octet:octet + 1]))[rank - before])


class RunContainer:
    """First position and cumulative length of each run of neighbours: 8 bytes a run."""

    def __init__(self, at: np.ndarray):
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        self.start = at[first].astype(np.int32)
        self.total = np.append(first[1:], len(at)).astype(np.int32)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.total, rank, "right"))
        return int(self.start[run]) + rank - (int(self.total[run - 1]) if run else 0)


def container(at: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted positions below ``SPAN``."""
    runs = int((np.diff(at) != 1).sum()) + 1
    size = {ArrayContainer: 2 * len(at), BitmapContainer: SPAN // 8, RunContainer: 8 * runs}
    return min(size, key=size.get)(at)


class LineEnds:
    """Positions of the last character of every line of a text; a line ends with its line feed."""

    def __init__(self, text: str):
        self.base, self.containers, counts = [], [], [0]
        for base in range(0, len(text), SPAN):
            letters = np.frombuffer(text[base:base + SPAN].encode("utf-32-le"), np.uint32)
            ends = letters == 10
            if base + len(letters) == len(text):
                ends[-1] = True  # the last line may lack a line feed
            at = np.flatnonzero(ends)
            if len(at):
                self.base.append(base)
                self.containers.append(container(at))
                counts.append(counts[-1] + len(at))
        self.total = np.array(counts)

    def __len__(self) -> int:
        return int(self.total[-1])

    def cut_after(self, lines: int) -> int:
        """The number of characters in the first ``lines`` lines."""
        if not lines:
            return 0
        k = int(np.searchsorted(self.total, lines - 1, "right")) - 1
        return self.base[k] + self.containers[k].select(lines - 1 - int(self.total[k])) + 1


def _arrange(text: str, draws: list[int], rate: int, suffix_first: int) -> tuple:
    ends = LineEnds(text)
    n = len(ends)
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (ends.cut_after(lines) for lines in sorted(draw % (n + 1) for draw in draws[:2]))
    before, after = PREFIX + text[:a], SUFFIX + text[b:]
    form, order = ("spm", after + before) if draws[3] % 100 < suffix_first else ("psm", before + after)
    return n, form, a, b - a, order + MIDDLE + text[a:b]


def fill_in_middle(docs: DataFrame, seed: int, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange ``rate`` % of the texts, ``suffix_first`` % of these with the suffix first.

    Both cuts fall on line ends (or the text's own ends) and, like the form, follow from ``seed``
    and the doc_id alone.  Returns doc_id, n (lines), form (``psm``, ``spm`` or ``plain``),
    prefix_chars, middle_chars and output.

    A null text counts as empty.  Empty texts, and those that hold a mark, stay ``plain`` with
    null lengths.  Rows without doc_id share one draw; repeated rows are treated alike; an empty
    table gives no rows.  Other columns of ``docs`` are ignored.
    """
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [_arrange(text, draws, rate, suffix_first)
                    for text, draws in zip(batch.column("text").to_pylist(), batch.column("draws").to_pylist())]
            made = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    def after(mark: str) -> Column:
        # Up to the next mark; no text between marks holds one.
        rest = F.substring_index(output, mark, -1)
        for other in (PREFIX, SUFFIX, MIDDLE):
            rest = F.substring_index(rest, other, 1)
        return rest
    return F.when(form == "plain", output).otherwise(F.concat(after(PREFIX), after(MIDDLE), after(SUFFIX)))
