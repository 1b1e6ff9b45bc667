"""Remove bytes that repeat earlier text, by a distributed run-length index of contexts.

A string of LENGTH bytes that occurs twice has, in both places, the same smallest
SEED-gram at the same distance: its anchor.  An anchor's context, all strings of LENGTH
bytes around it, takes the part of a sorted suffix: equal contexts form a run, of which
only the first text position is kept.  Later members of a run are repeated as a whole.
Where contexts share their core but differ outside, matches end inside them, and they
are divided into narrower contexts, down to single strings.  Contexts are compared
within each batch of texts before they are shuffled, so that a passage shared by many
documents sends at most one member for each batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.runtime import by_size, written
from kestrel.llm.words import BASE, BASE_INVERSE, mix, powers
from kestrel.sources.tables import read_table

LENGTH, SEED = 100, 20
REACH = LENGTH - SEED          # strings around an anchor start up to so many bytes before it
WIDTHS = (REACH + 1, 9, 1)     # strings in a context, from anchors down to single strings
UNIT = "row long, at int, core long, context long, later boolean"
PIECE, MARGIN = 4_000_000, 2 * LENGTH


class Hashes:
    """Hashes of any substrings of a buffer."""

    def __init__(self, buffer: np.ndarray):
        self.inverse = powers(BASE_INVERSE, len(buffer) + 1)
        values = mix(np.arange(1, 257, dtype=np.uint64))
        self.sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
        np.cumsum(values[buffer] * powers(BASE, len(buffer) + 1)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def pieces(texts: list[bytes]):
    """(text number, offset, first start, end of starts, bytes): long texts in overlapping pieces."""
    for i, text in enumerate(texts):
        last = len(text) - LENGTH + 1
        for a in range(0, last, PIECE):
            low = max(0, a - MARGIN)
            yield i, low, a, min(last, a + PIECE), text[low:a + PIECE + MARGIN + LENGTH]


def joined(group: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces' bytes in one buffer and where each begins."""
    return np.frombuffer(b"".join(p[4] for p in group), dtype=np.uint8), np.cumsum([0, *(len(p[4]) for p in group)])


def contexts(hashes: Hashes, starts: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the core that all ``width`` strings from each start share, and of all their bytes.

    The context ends where its text does, at ``low`` and ``high`` of the buffer.
    """
    begin, end = np.maximum(starts, low), np.minimum(starts + width - 1 + LENGTH, high)
    cut = (begin - starts) * 1000 + end - starts
    return hashes.of(starts + width - 1, starts + LENGTH), mix(hashes.of(begin, end) + cut.astype(np.uint64))


def as_units(row: np.ndarray, at: np.ndarray, core: np.ndarray, context: np.ndarray) -> pd.DataFrame:
    """UNIT rows; those that repeat a context of an earlier one here are already known as later.

    They need no further comparison and get cores of their own, which spread them over all tasks.
    """
    order = np.lexsort((at, row, context))
    row, at, core, context = row[order], at[order], core[order], context[order]
    later = np.append(False, (context[1:] == context[:-1]) & ((row[1:] != row[:-1]) | (at[1:] != at[:-1])))[:len(at)]
    own = mix(mix(row[later].astype(np.uint64)) + at[later].astype(np.uint64))
    core[later] = context[later] = own
    return pd.DataFrame({"row": row, "at": at, "core": core.view(np.int64), "context": context.view(np.int64), "later": later})


def find_anchors(group: list[tuple], lengths: list[int], rows: np.ndarray) -> pd.DataFrame:
    """The contexts (UNIT) around the anchors of all strings of the pieces of texts numbered ``rows``."""
    buffer, first = joined(group)
    hashes = Hashes(buffer)
    at = np.arange(len(buffer) - SEED + 1)
    # The smallest seed of each string, the leftmost of equal ones: position in the low bits.
    low = np.uint64((1 << 26) - 1)
    least = (hashes.of(at, at + SEED) & ~low) | at.astype(np.uint64)
    width = 1
    while width * 2 <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    out = []
    for (text, offset, a, b, _), start in zip(group, first):
        anchor = np.unique((least[start + a - offset:start + b - offset] & low).astype(np.int64))
        out.append((np.full(len(anchor), text), np.full(len(anchor), start - offset), anchor - REACH))
    text, shift, starts = (np.concatenate(x) for x in zip(*out))
    core, context = contexts(hashes, starts, shift, shift + np.asarray(lengths)[text], REACH + 1)
    return as_units(rows[text], starts - shift, core, context)


def anchor_contexts(docs: DataFrame) -> DataFrame:
    """The widest contexts (UNIT) of ``docs`` (row, data)."""
    def run(batches):
        for frame in batches:
            texts = frame["data"].tolist()
            lengths = [len(t) for t in texts]
            for group in by_size(pieces(texts), lambda p: len(p[4]), PIECE):
                yield find_anchors(group, lengths, frame["row"].to_numpy())

    return docs.mapInPandas(run, UNIT)


def narrower_contexts(docs: DataFrame, wide: int, width: int) -> DataFrame:
    """Contexts (UNIT) of ``width`` strings that divide those of ``wide`` at ``places`` of ``docs`` (row, data, places)."""
    def of_text(text: bytes, places) -> list[tuple]:
        at = np.unique(np.asarray(places, dtype=np.int64)[:, None] + np.arange(0, wide, width))
        at = at[(at + width > 0) & (at + LENGTH <= len(text))]
        found = []
        for a in range(0, len(text), PIECE):
            own = at[(np.maximum(at, 0) >= a) & (at < a + PIECE)]
            low = max(0, a - MARGIN)
            hashes = Hashes(np.frombuffer(text[low:a + PIECE + MARGIN], dtype=np.uint8))
            found.append((own, *contexts(hashes, own - low, 0, len(text) - low, width)))
        return found

    def run(batches):
        for frame in batches:
            rows = zip(frame["row"], frame["data"], frame["places"])
            for group in by_size(rows, lambda r: len(r[1]), PIECE):
                found = [(row, *part) for row, text, places in group for part in of_text(text, places)]
                at, core, context = (np.concatenate([f[i] for f in found]) for i in (1, 2, 3))
                yield as_units(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), at, core, context)

    return docs.mapInPandas(run, UNIT)


def compare(units: DataFrame) -> DataFrame:
    """(row, at, later): ``units`` that repeat an earlier context, or share their core with another one.

    One shuffle by core serves both questions, since equal contexts have equal cores.
    """
    run, core = Window.partitionBy("core", "context").orderBy("row", "at"), Window.partitionBy("core")
    return (units.repartition("core").sortWithinPartitions("core", "context", "row", "at")
            .withColumn("later", F.col("later") | (F.rank().over(run) > 1))
            .withColumn("split", F.min("context").over(core) != F.max("context").over(core))
            .where("later or split").select("row", "at", "later"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(row, low, high): byte ranges of ``docs`` (row, data) made of earlier strings."""
    units, ranges = anchor_contexts(docs), None
    for width, narrower in zip(WIDTHS, (*WIDTHS[1:], None)):
        members = written(compare(units), "runs")
        found = members.where("later").select("row", F.greatest("at", F.lit(0)).alias("low"), (F.col("at") + (width - 1 + LENGTH)).alias("high"))
        ranges = found if ranges is None else ranges.union(found)
        if narrower:
            places = members.where("not later").groupBy("row").agg(F.collect_list("at").alias("places"))
            units = narrower_contexts(docs.join(places, "row").select("row", "data", "places"), width, narrower)
    return ranges


def cut_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, data, ranges) without the bytes in their ranges: what is kept and how much went."""
    def run(batches):
        for frame in batches:
            rows = []
            for doc_id, text, ranges in zip(frame["doc_id"], frame["data"], frame["ranges"]):
                kept, at, spans, end = [], 0, 0, -1
                for r in sorted((r["low"], min(r["high"], len(text))) for r in (ranges if ranges is not None else ())):
                    if r[0] > end:
                        spans += 1
                        kept.append(text[at:r[0]])
                    end = at = max(end, r[1])
                kept = b"".join([*kept, text[at:]])
                rows.append((doc_id, len(text), len(text) - len(kept), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.withColumn("doc_id", F.col("doc_id").cast("string"))   # pandas would round long numbers beside a null
    return (rows.mapInPandas(run, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def in_order(data: DataFrame) -> DataFrame:
    """``data`` (doc_id, data) with ``row``, a different number for each row, ascending with doc_id.

    It is the doc_id itself where that will do.  Otherwise rows are sorted, null ids first and
    rows of one id by their texts' hashes, and written down with their numbers.
    """
    unusable = data.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unusable.isEmpty():
        return data.withColumn("row", F.col("doc_id").cast("long"))
    order = [F.col("doc_id"), F.xxhash64("data")]
    return written(data.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "documents")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of ``docs`` (doc_id, text), texts as UTF-8.

    A byte goes if a string of LENGTH bytes over it also starts earlier: in a smaller
    doc_id, or earlier in the same document.  Strings never cross documents and are
    judged on the input.  Null texts are empty.  Rows with a null id come before all
    others; rows that share an id are documents of their own, in the order of a text hash.
    """
    data = in_order(docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data")))
    ranges = repeated_ranges(data.select("row", "data")).groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return cut_ranges(data.join(ranges, "row", "left").select("doc_id", "data", "ranges"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of the rest."""
    return remove_repeats(read_table(spark, root, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
