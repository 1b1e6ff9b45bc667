"""Benchmark decontamination by question templates.

Numbers, names and units become typed placeholders, so a benchmark item keeps its
template when its parameters are changed.  Documents that share windows of five
template words with an item are joined by window hash.  A match counts only if the
slots agree: where the item repeats a value, the document must repeat its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.runtime import by_size, written
from kestrel.llm.words import WHITE, split_words
from kestrel.sources.tables import read_table

PUNCTUATION = b".,;:!?\"'()[]{}<>*_`~"
ENDS = b".!?:\n"
UNITS = ("km m cm mm mi miles mile meters metres meter metre feet foot ft inches inch kg g mg lb lbs pounds pound grams gram tons "
         "seconds second minutes minute hours hour days day weeks week months month years year percent % dollars dollar cents cent "
         "euros euro usd eur liters litres liter litre ml gallons gallon degrees degree mph kmh watts volts").split()
# Words that often begin a sentence; any other capitalised word may be a name.
OPENERS = ("a about after all also although an and another any are as assume at because before both but by calculate can compute consider "
           "could did do does during each estimate every explain few find first for from give given has have he her here his how however i if "
           "in is it its let many more most my no not now of on once one only or other our she should show since so solve some suppose that "
           "the their then there these they this those to today two under until was we were what when where which while who whose why with "
           "would write yes yet you your "
           "aber alle als am an auf aus bei beim berechne bestimme da dann das dem den der des die dies diese dieser dieses ein eine einem einen "
           "einer er es finde für gegeben ich ihr ihre im in ist jede jeder jedes man mit nach nun ob sein seine sie sind so und unter von vor "
           "wann warum was welche welcher welches wenn wer wie wieviel wir wo zu zum zur zwei "
           "après au aux avec avant calcule calculez ce ces cet cette chaque combien comme dans de depuis des deux donc du elle elles en est et "
           "il ils je la le les leur lorsque mais nous on ou où par pendant pour pourquoi quand que quel quelle quelles quels qui sa sachant "
           "se ses si son sous sur trouve trouvez un une vous "
           "ahora al antes aunque cada calcula calcule como con cuando cuál cuáles cuánta cuántas cuánto cuántos del desde después donde dos "
           "durante el ella ellas ellos en entre es esta estas este esto estos halla hay la las lo los más no para pero por porque qué quién se "
           "según si sin sobre su sus tras un una unas unos y ya").split()
NUMBER, NAME, UNIT = 1, 2, 3
CHUNK = 250_000
FILTER_BITS = 26
WINDOW = "position long, window long, template long, slots array<long>"


def canonical(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes without regard to case, each word's kind of slot (0 for none) and each text's first word.

    A word with a digit first (after an opening sign) is a number; the word after a
    number is a unit if listed; any other word with a capital first is a name, wherever it
    stands, unless it is a common opener of sentences or most letters of its sentence or
    line are capitals.
    """
    words = split_words([t.casefold().encode("utf-8", "replace") for t in texts], PUNCTUATION)
    kind = np.zeros(len(words.start), dtype=np.uint64)
    if not len(kind):
        return words.hashes, kind, words.first
    joined = "\n".join([*texts, ""]).replace("\u0130", "I")   # the only letter that lower() makes longer
    codes, lower = (np.frombuffer(t.encode("utf-32-le", "replace"), dtype=np.uint32) for t in (joined, joined.lower()))
    white = np.zeros(256, dtype=bool)
    white[list(WHITE)] = True
    edge = np.flatnonzero(np.diff(white[np.minimum(codes, 255)], prepend=True, append=True))
    start, end = edge[0::2], edge[1::2]
    signed = np.isin(codes[start], list(b"$-+(#\"'")) & (end - start > 1)
    lead = start + signed
    number = (codes[lead] >= 48) & (codes[lead] <= 57)
    opens = np.append(True, np.isin(codes[end[:-1] - 1], list(ENDS)) | (codes[start[1:] - 1] == 10))
    heads = words.first[:-1][np.diff(words.first) > 0]
    opens[heads] = True
    upper = codes != lower
    letter = (lower >= 97) & (lower <= 122) | (lower >= 0xC0)
    capitals, letters = (np.add.reduceat(x, start[opens], dtype=np.int64) for x in (upper, letter))
    shouted = (2 * capitals > letters)[np.cumsum(opens) - 1]
    after_number = np.append(False, number[:-1])
    after_number[heads] = False
    units, openers = (split_words([w.encode() for w in listed], PUNCTUATION).hashes for listed in (UNITS, OPENERS))
    capital = np.flatnonzero(upper[lead] & ~shouted)
    kind[capital[~np.isin(words.hashes[capital], openers)]] = NAME
    kind[after_number & np.isin(words.hashes, units)] = UNIT
    kind[number] = NUMBER
    return words.hashes, kind, words.first


def windows(texts: list[str], size: int, only: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Text numbers, positions, names, hashes and slots of windows of ``size`` template words.

    A shorter text is one window.  As capitals may differ between copies, a window with
    names is given a second time with the names as plain words; its own name, the third
    array, is the same both times.  A window in which most words are slots says too
    little as a template: it is given with its plain words alone, also for numbers and
    units if most words are such.  With a bitmap, only windows in it are given; without,
    windows that are mostly slots are given only for texts that have no other.
    """
    hashes, kind, first = canonical(texts)
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), n)
    position = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    length = np.minimum(counts, size)[text]
    places = [np.where(k < length, first[text] + position + k, len(kind)) for k in range(size)]
    kind, word = np.append(kind, np.uint64(0)), np.append(hashes | np.uint64(1 << 63), np.uint64(0))

    def mostly(slot):
        return 2 * sum(slot[at].astype(np.int64) for at in places) > length

    def folded(template):
        h = length.astype(np.uint64)
        for at in places:
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + template[at]
        return h

    slots = kind > 0, (kind > 0) & (kind != NAME), np.zeros(len(kind), dtype=bool)
    telling, form = ~mostly(slots[0]), np.where(mostly(slots[1]), 2, 1)
    full, unnamed, plain = (folded(np.where(s, kind, word)) for s in slots)
    plain = np.where(form == 1, unnamed, plain)
    name = np.where(telling, full, plain)
    keep = telling | (np.bincount(text, telling, len(texts)) == 0)[text] if only is None else np.ones(len(text), dtype=bool)
    out = []
    for h, given, of in ((full, telling, np.zeros(len(text), np.int64)), (plain, ~telling | (plain != full), form)):
        at = np.flatnonzero(keep & given)
        if only is not None:
            bit = h[at] >> np.uint64(64 - FILTER_BITS)
            at = at[only[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0]
        words = np.stack([p[at] for p in places], axis=1)
        values = np.where(np.stack(slots)[of[at][:, None], words], word[words] | np.uint64(1), np.uint64(0))
        out.append((text[at], position[at], name[at], h[at], values))
    return tuple(np.concatenate(x) for x in zip(*out))


def window_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of 2 ** FILTER_BITS bits, of that size for any benchmark, of its window hashes."""
    def mark(batches):
        bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
        for frame in batches:
            at = frame["template"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        used = np.flatnonzero(bits)
        yield pd.DataFrame({"at": used, "bits": bits[used].astype(np.int64)})

    rows = hashes.mapInPandas(mark, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    bits[rows["at"]] = rows["bits"]
    return bits


def template_windows(table: DataFrame, key: str, size: int, only: np.ndarray | None = None) -> DataFrame:
    """(key, position, window, template, slots) of each text's windows, or only of those in the bitmap."""
    def cut(batches):
        for frame in batches:
            texts = frame["text"].fillna("").tolist()
            for group in by_size(range(len(texts)), lambda i: len(texts[i]), CHUNK):
                text, position, name, template, slots = windows([texts[i] for i in group], size, only)
                if len(text):
                    yield pd.DataFrame({key: frame[key].to_numpy()[group][text], "position": position, "window": name.view(np.int64),
                                        "template": template.view(np.int64), "slots": list(slots.view(np.int64))})

    return table.where(F.col(key).isNotNull()).select(key, "text").mapInPandas(cut, f"{key} long, {WINDOW}")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, min_share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share): documents holding at least ``min_share`` of an item's windows.

    Matches that lie at the same distance in both texts belong to one occurrence.
    Within it, a slot value of the item must always meet the same value of the
    document; windows of values that do not are left out.  An item whose windows are
    all mostly slots is found by its plain words.  Rows with a null id match nothing.
    """
    items = written(template_windows(benchmark, "item_id", size).dropDuplicates(["item_id", "position", "template"]), "benchmark")
    wanted = items.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))
    found = template_windows(docs, "doc_id", size, window_filter(items.select("template"))).drop("window")
    hits = written(found.withColumnsRenamed({"position": "at", "slots": "values"}).join(items, "template").select(
        "doc_id", "item_id", "window", (F.col("at") - F.col("position")).alias("shift"), F.arrays_zip("slots", "values").alias("pairs")), "leaks")
    occurrence = ["doc_id", "item_id", "shift"]
    pairs = hits.select(*occurrence, F.explode("pairs").alias("pair")).where("pair.slots != 0").select(*occurrence, "pair.*")
    clash = (pairs.groupBy(*occurrence, "slots").agg(F.min("values").alias("least"), F.max("values").alias("most"))
             .where("least != most").groupBy(*occurrence).agg(F.collect_set("slots").alias("clashing")))
    agreeing = hits.join(clash, occurrence, "left").where(
        F.col("clashing").isNull() | ~F.arrays_overlap("clashing", F.col("pairs.slots")))
    return (agreeing.groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("n")).join(wanted, "item_id")
            .where(F.col("n") >= F.col("windows") * min_share).select("doc_id", "item_id", (F.col("n") / F.col("windows")).alias("share")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(find_leaks(docs, benchmark, **options).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
