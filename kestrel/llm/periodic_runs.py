"""Periodic runs: stretches of a text whose words repeat back to back.

A run has a smallest period q: words q apart are equal all along it.  If it is at least
two periods long, one of the text's words 0, q, 2q, ... lies in its first period, so
these grid points, for every q, find all runs.  From each one the run is measured by the
longest common extensions of the words there and q further on, forwards and backwards.

Extensions come from a difference cover: of every EVERY positions only those in COVER
are sampled, and any two positions reach two samples after the same few steps.  These
steps are compared word by word; beyond them the answer is a range minimum over the
common prefixes of the sorted samples.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.runtime import by_size

EVERY, COVER = 31, (1, 5, 11, 24, 25, 27)   # every difference modulo 31 occurs between two of these
LEAST_WORDS = 12
GRID_POINTS, BATCH_BYTES = 2_000_000, 2_000_000


def steps_to_samples() -> np.ndarray:
    """For two positions modulo EVERY, the fewest steps after which both are in COVER."""
    sampled = np.isin(np.arange(EVERY), COVER)
    steps = np.arange(EVERY)
    place = (np.arange(EVERY)[:, None] + steps) % EVERY
    return np.argmax(sampled[place][:, None, :] & sampled[place][None, :, :], axis=2)


STEPS = steps_to_samples()


class Extensions:
    """Longest common extensions of positions in ``words``, whose last word occurs only there."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.tables: list[np.ndarray] | None = None

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from each ``i`` on equal those from ``j`` on (i != j)."""
        equal = np.zeros(len(i), dtype=np.int64)
        steps = STEPS[i % EVERY, j % EVERY]
        open_, sampled = np.arange(len(i)), []
        for k in range(EVERY):
            at_samples = steps[open_] == k
            sampled.append(open_[at_samples])
            open_ = open_[~at_samples]
            open_ = open_[self.words[i[open_] + k] == self.words[j[open_] + k]]
            equal[open_] = k + 1
            if not len(open_):
                break
        rest = np.concatenate(sampled)
        if len(rest):
            equal[rest] += self.common_prefixes(i[rest] + equal[rest], j[rest] + equal[rest])
        return equal

    def common_prefixes(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common prefixes of the suffixes from sampled positions, as range minima."""
        if self.tables is None:
            self.sort_samples()
        a, b = self.rank[self.sample_of(i)], self.rank[self.sample_of(j)]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(i), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.tables[k][low[own]], self.tables[k][high[own] - (1 << int(k))])
        return out

    def sample_of(self, position: np.ndarray) -> np.ndarray:
        return self.base[position % EVERY] + position // EVERY

    def sort_samples(self) -> None:
        """Rank the sampled suffixes and prepare range minima of their common prefixes.

        Samples EVERY positions apart are neighbours, so ranks by the first words double
        their reach in each step; only suffixes still tied are sorted again.
        """
        at = [np.arange(r, len(self.words), EVERY) for r in COVER]
        self.base = np.zeros(EVERY, dtype=np.int64)
        self.base[list(COVER)] = np.cumsum([0, *map(len, at)])[:-1]
        at = np.concatenate(at)
        words = np.concatenate([self.words, np.full(EVERY + 1, -1)])
        rank, tied = np.zeros(len(at), dtype=np.int64), np.arange(len(at))
        for k in range(0, EVERY, 2):
            tied = split_ties(rank, tied, (words[at[tied] + k] << 32) + words[at[tied] + k + 1])
        ranks = [rank]
        while len(tied):
            rank = rank.copy()
            tied = split_ties(rank, tied, ranks[-1][tied + (1 << len(ranks) - 1)])
            ranks.append(rank)
        order = np.empty(len(at), dtype=np.int64)
        order[rank] = np.arange(len(at))
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(at) - 1, 0), dtype=np.int64)
        for k in reversed(range(len(ranks))):
            step = (ranks[k][a] == ranks[k][b]) * (1 << k)
            a, b, common = a + step, b + step, common + step * EVERY
        a, b, open_ = at[a], at[b], np.arange(len(common))
        while len(open_):
            open_ = open_[words[a[open_]] == words[b[open_]]]
            for x in (a, b, common):
                x[open_] += 1
        self.rank, self.tables = rank, [common]
        while 2 << len(self.tables) - 1 <= len(common):
            last, half = self.tables[-1], 1 << len(self.tables) - 1
            self.tables.append(np.minimum(last[:-half], last[half:]))


def split_ties(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order the members of ``tied``, whole groups of equal rank, by ``key``; return those still tied."""
    if not len(tied):
        return tied
    by_key = np.lexsort((key, rank[tied]))
    tied, key = tied[by_key], key[by_key]
    old, place = rank[tied], np.arange(len(tied))
    group = np.concatenate([[True], old[1:] != old[:-1]])
    fresh = group | np.concatenate([[True], key[1:] != key[:-1]])
    rank[tied] = old + np.maximum.accumulate(place * fresh) - np.maximum.accumulate(place * group)
    return tied[~(fresh & np.append(fresh[1:], True))]


def grid(first: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and periods of texts that begin at ``first`` and have ``n`` words, some at a time."""
    periods = np.where(n >= LEAST_WORDS, n // 2, 0)
    text = np.repeat(np.arange(len(n)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (n[text] - 1) // period
    total = np.cumsum(points)
    a = 0
    while a < len(text):
        b = max(a + 1, int(np.searchsorted(total, total[a] + GRID_POINTS)))
        own = points[a:b]
        q = np.repeat(period[a:b], own)
        k = np.arange(len(q)) - np.repeat(np.cumsum(own) - own, own)
        yield np.repeat(first[text[a:b]], own) + k * q, q
        a = b


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts given as arrays of word numbers: text, start, length and period, in this order.

    Runs have at least two periods and LEAST_WORDS words.
    """
    n = np.array([len(t) for t in texts], dtype=np.int64)
    end_mark = max((int(t.max()) for t in texts if len(t)), default=0) + 1
    words = np.concatenate([[end_mark], *(part for i, t in enumerate(texts) for part in (t, [end_mark + i + 1]))]).astype(np.int64)
    first = np.cumsum(n + 1) - n
    forwards, backwards, found = Extensions(words), Extensions(words[::-1].copy()), []
    for point, q in grid(first, n):
        same = words[point] == words[point + q]
        point, q = point[same], q[same]
        after = forwards.of(point, point + q)
        before = backwards.of(len(words) - point, len(words) - point - q)
        whole = after + before + q >= np.maximum(2 * q, LEAST_WORDS)
        found.append(np.stack([point - before, after + before + q, q])[:, whole])
    start, length, period = np.concatenate([np.zeros((3, 0), dtype=np.int64), *found], axis=1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch is also found by multiples of its period.
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[:len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    text = np.searchsorted(first, start[order], side="right") - 1
    return text, start[order] - first[text], length[order], period[order]


def collapse(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """For each text its runs, and its words without the repeated periods, joined by spaces."""
    number = defaultdict(count().__next__)
    words = [t.split() for t in texts]
    coded = [np.fromiter(map(number.__getitem__, w), dtype=np.int64, count=len(w)) for w in words]
    text, start, length, period = find_runs(coded)
    first = np.cumsum([0, *map(len, words)])
    covered = np.zeros(first[-1] + 1, dtype=np.int64)
    np.add.at(covered, first[text] + start + period, 1)
    np.add.at(covered, first[text] + start + length, -1)
    kept = np.cumsum(covered) == 0
    left = [b" ".join(w if kept[a:b].all() else compress(w, kept[a:b])) for w, a, b in zip(words, first[:-1], first[1:])]
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(left, pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of each row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period, in words, of every stretch of at least
    LEAST_WORDS words and two periods that no neighbouring word extends; ``collapsed``
    keeps only the first period of each.  Words are separated by ASCII white space.  Null,
    empty and blank texts have no runs and collapse to "".  Rows are judged one by one, so
    repeated and null ids come back as given; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            for group in by_size(range(len(texts)), lambda i: len(texts[i]) + 100, BATCH_BYTES):
                runs, collapsed = collapse([texts[i] for i in group])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(group[0], len(group)), runs, collapsed],
                                                 ["doc_id", "runs", "collapsed"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def longest_run(runs: str) -> Column:
    """The run of greatest length, of equal ones the first and then that of the smallest period."""
    ranked = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return F.when(ranked.isNotNull(), F.struct((-ranked.start).alias("start"), ranked.length.alias("length"), (-ranked.period).alias("period")))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its number of runs, the longest one, and checksums of runs and collapsed text."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return (collapse_runs(docs).withColumn("top", longest_run("runs"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
