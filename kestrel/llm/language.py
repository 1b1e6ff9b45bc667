"""Language identification with interpolated Kneser-Ney character models.

One model per language gives every character a probability after the three
before it.  The n-grams lie in sorted arrays of 64-bit hashes, shared by all
languages, with one column of weights per language.  A text gets the language
whose model needs the fewest nats per character (length-normalised cross-entropy).
Texts that even their best language finds far more surprising than its own
calibration texts are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.runtime import by_size, limit_batches, process_state, written
from kestrel.llm.words import BASE, MIX
from kestrel.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
# Code points that stand for "before the text" and for every run of non-letters.
BEFORE, BREAK = 1, 32
CHUNK = 1_000_000
BATCH = 250_000   # characters of shorter texts that are taken together; it bounds a worker's memory
RESULT = "lang_pred string, score double, entropy double, n_letters long, accepted boolean"


def letter_codes() -> np.ndarray:
    """For every code point: its lower-case letter, or BREAK where it is no letter."""
    state = process_state("languages")
    if "letters" not in state:
        table = np.full(0x110000, BREAK, dtype=np.uint32)
        for c in range(0x110000):
            s = chr(c)
            if s.isalpha():
                low = s.lower()
                table[c] = ord(low) if len(low) == 1 else c
        table[0] = BEFORE
        state["letters"] = table
    return state["letters"]


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points behind ORDER - 1 BEFORE marks each, and where each text starts."""
    mark = "\0" * (ORDER - 1)
    joined = "".join(mark + t.replace("\0", " ") for t in texts)
    codes = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != BREAK) | (codes[:-1] != BREAK)
    first = np.cumsum([0, *(len(t) + ORDER - 1 for t in texts)])
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], kept_before[first]


def gram_hash(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of character columns, oldest character first."""
    out = np.full(len(columns[0]) if columns else 1, len(columns), dtype=np.uint64)
    for c in columns:
        out = out * np.uint64(BASE) + c
    out ^= out >> np.uint64(32)
    return out * np.uint64(MIX[0])


class SortedHashes:
    """A sorted array of hashes with the first position of every leading bit pattern."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(2 ** 64 - 1))
        bits = max(8, int(len(keys)).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``wanted`` and whether each is there."""
        at = self.first[wanted >> self.shift]
        behind = np.flatnonzero(self.keys[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < wanted[behind]]
        found = self.keys[at] == wanted
        return np.minimum(at, len(self.keys) - 2), found


@dataclass
class CharacterModels:
    """Interpolated Kneser-Ney models of several languages over the same hash arrays."""

    languages: list[str]
    grams: list[tuple[SortedHashes, np.ndarray]]      # by order: hashes, discounted shares [gram, language]
    contexts: list[tuple[SortedHashes, np.ndarray]]   # by order: hashes, back-off weights [context, language]
    floor: float                                    # probability of a character never seen
    whole: tuple[SortedHashes, np.ndarray] | None = None   # longest grams: hashes, log-probabilities
    limits: np.ndarray | None = None                # calibration: mean entropy, spread, spread per letter, limit

    def probability(self, columns: list[np.ndarray]) -> np.ndarray:
        p = np.full((len(columns[0]), len(self.languages)), self.floor)
        for k in range(1, ORDER + 1):
            keys, share = self.grams[k - 1]
            at, there = keys.find(gram_hash(columns[ORDER - k:]))
            ctx_keys, weight = self.contexts[k - 1]
            ctx, known = ctx_keys.find(np.repeat(gram_hash(columns[ORDER - k:-1]), 1 if k > 1 else len(p)))
            p = share[at] * there[:, None] + np.where(known[:, None], weight[ctx], 1.0) * p
        return p

    def log_probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        keys, logs = self.whole
        at, there = keys.find(gram_hash(columns))
        out = logs[at]
        if not there.all():
            out[~there] = np.log(self.probability([c[~there] for c in columns]))
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and its number of letters."""
        codes, first = letters(texts)
        columns = [codes[i:len(codes) - ORDER + 1 + i] for i in range(ORDER)]
        scored = columns[-1] != BEFORE
        logs = self.log_probabilities([c[scored] for c in columns])
        # A text's ORDER - 1 marks are not scored, nor do the columns reach the first ones.
        start = first - (ORDER - 1) * np.arange(len(first))
        n = np.diff(start)
        sums = np.zeros((len(texts), logs.shape[1]))
        if n.any():
            sums[n > 0] = np.add.reduceat(logs, start[:-1][n > 0], axis=0, dtype=np.float64)
        n_letters = np.diff(np.concatenate([[0], np.cumsum(codes > BREAK)])[first])
        return -sums / np.maximum(n, 1)[:, None], n_letters

    def text_entropy(self, text: str) -> tuple[np.ndarray, int]:
        """As entropies(), for one text of any length, CHUNK characters at a time."""
        parts = [self.entropies([text[i:i + CHUNK]]) for i in range(0, len(text), CHUNK)]
        n = np.array([p[1][0] for p in parts])
        return np.average([p[0][0] for p in parts], axis=0, weights=np.maximum(n, 1)), int(n.sum())

    def surprise(self, entropy, n_letters, language):
        """How many spreads of its language's calibration texts a text lies above their mean."""
        mean, spread, per_letter = self.limits[:3, language]
        return (entropy - mean) / np.sqrt(spread ** 2 + per_letter ** 2 / np.maximum(n_letters, 1))

    def identify(self, texts: list[str]) -> pd.DataFrame:
        rows, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        for part in by_size(range(len(texts)), lambda i: len(texts[i]), BATCH):
            if len(texts[part[0]]) > CHUNK:
                rows[part[0]], counts[part[0]] = self.text_entropy(texts[part[0]])
            else:
                rows[part], counts[part] = self.entropies([texts[i] for i in part])
        best = rows.argmin(axis=1)
        entropy = rows[np.arange(len(texts)), best]
        # The other languages' likelihoods for a text of at most 50 such characters.
        odds = np.exp(-(rows - entropy[:, None]) * np.minimum(counts, 50)[:, None]).sum(axis=1)
        known = counts > 0
        accepted = known if self.limits is None else known & (self.surprise(entropy, counts, best) <= self.limits[3, best])
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array(self.languages, dtype=object)[best], UNKNOWN),
            "score": np.where(known, 1 / odds, 0.0), "entropy": np.where(known, entropy, np.nan),
            "n_letters": counts, "accepted": accepted})


def estimate(counts: pd.DataFrame) -> CharacterModels:
    """Kneser-Ney models from the counts of the longest n-grams (lang, gram, n).

    The longest n-grams keep their counts; a shorter one counts the different
    characters seen before it.  Each order has one discount per language.
    """
    languages = sorted(counts["lang"].unique())
    lang = np.searchsorted(languages, counts["lang"].to_numpy())
    chars = np.array([list(g.ljust(ORDER)) for g in counts["gram"]])
    table = pd.DataFrame({f"c{i}": np.frombuffer("".join(chars[:, i]).encode("utf-32-le"), dtype=np.uint32)
                          for i in range(ORDER)}).assign(lang=lang, n=counts["n"].to_numpy(dtype=float))
    grams, contexts = [None] * ORDER, [None] * ORDER
    longest = None
    for k in range(ORDER, 0, -1):
        names = [f"c{i}" for i in range(ORDER - k, ORDER)]
        once, twice = (table["n"] == 1).groupby(table["lang"]).sum(), (table["n"] == 2).groupby(table["lang"]).sum()
        discount = ((once + 0.5) / (once + 2 * twice + 1)).clip(0.1, 0.95).reindex(range(len(languages)), fill_value=0.5)
        d = discount.to_numpy()[table["lang"]]
        key = gram_hash([table[c].to_numpy() for c in names])
        ctx = np.broadcast_to(gram_hash([table[c].to_numpy() for c in names[:-1]]), len(table))
        by_ctx = pd.DataFrame({"ctx": ctx, "lang": table["lang"], "n": table["n"], "d": np.minimum(d, table["n"])})
        totals = by_ctx.groupby(["ctx", "lang"])[["n", "d"]].transform("sum")
        sides = []
        for hashes, value, unseen in ((key, (table["n"] - by_ctx["d"]) / totals["n"], 0.0), (ctx, totals["d"] / totals["n"], 1.0)):
            keys, row = np.unique(hashes, return_inverse=True)
            weights = np.full((len(keys), len(languages)), unseen, dtype=np.float32)
            weights[row, table["lang"]] = value
            sides.append((SortedHashes(keys), weights))
        grams[k - 1], contexts[k - 1] = sides
        if k == ORDER:
            longest = table[names].drop_duplicates()
        table = table.groupby([*names[1:], "lang"], as_index=False).size().rename(columns={"size": "n"}) if k > 1 else table
    seen = len(grams[0][1])
    models = CharacterModels(list(languages), grams, contexts, 1.0 / (seen + 1000))
    columns = [longest[f"c{i}"].to_numpy() for i in range(ORDER)]
    keys = gram_hash(columns)
    order = np.argsort(keys)
    models.whole = SortedHashes(keys[order]), np.log(models.probability(columns))[order].astype(np.float32)
    return models


def training_sample(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """At most ``texts_per_language`` texts of each language, chosen by a hash of their id.

    A cheap count first tells what share of each language is needed, so only
    about as many texts as wanted are shuffled.
    """
    # Written first, so that Spark knows how few they are and need not shuffle all texts.
    counts = written(labelled.groupBy("lang").agg((1.5 * texts_per_language / F.count("*")).alias("_share")), "languages")
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    order = Window.partitionBy("lang").orderBy("_draw", "doc_id", F.xxhash64("text"))
    return (labelled.withColumn("_draw", draw).join(counts, "lang").where(F.col("_draw") <= F.col("_share"))
            .select("lang", "text", "_draw", "doc_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= texts_per_language).select("lang", "text", "rank"))


def count_grams(batches):
    """Counts of the longest character n-grams of a stream of (lang, text) frames."""
    for frame in batches:
        for lang, texts in frame.groupby("lang")["text"]:
            for text in texts:
                codes, _ = letters([text])
                windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
                grams, n = np.unique(windows[windows[:, -1] != BEFORE], axis=0, return_counts=True)
                joined = np.ascontiguousarray(grams).astype("<u4").tobytes().decode("utf-32-le", "replace")
                yield pd.DataFrame({"lang": lang, "gram": [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)], "n": n})


def identify_texts(models: CharacterModels):
    """A column function from text to the RESULT fields."""
    @F.pandas_udf(RESULT)
    def identify(text: pd.Series) -> pd.DataFrame:
        return models.identify(text.fillna("").tolist())

    return identify


def train(docs: DataFrame, texts_per_language: int = 400, longest_text: int = 20_000) -> CharacterModels | None:
    """Fit and calibrate models on the labelled rows of ``docs`` (doc_id, text, lang).

    Uses at most ``texts_per_language`` texts of each language, and of a longer one
    ``longest_text`` characters from its first letter on, so the model's size has a bound
    per language and every labelled one gets a model; four in five texts give
    the counts, the others the limits.  A text is rejected beyond three times the
    largest surprise seen in calibration (8 spreads at least), so mixed texts pass.  None without any
    labelled text that has a letter.
    """
    limit_batches(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                          & F.col("text").rlike(r"\p{L}"))
    beginning = F.substring(F.regexp_replace("text", r"^\P{L}+", ""), 1, longest_text)
    text = F.when(F.length("text") <= longest_text, F.col("text")).otherwise(beginning).alias("text")
    sample = training_sample(labelled.select("doc_id", "lang", text), texts_per_language)
    sample = sample.persist()
    counts = (sample.where("rank % 5 != 0").select("lang", "text").mapInPandas(count_grams, "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        sample.unpersist()
        return None
    models = estimate(counts.sort_values(["lang", "gram"]))
    scored = (sample.where("rank % 5 = 0").select("lang", identify_texts(models)("text").alias("r"))
              .where("lang = r.lang_pred").select("lang", "r.entropy", "r.n_letters").toPandas())
    sample.unpersist()
    models.limits = np.tile([[3.0], [0.5], [5.0], [8.0]], len(models.languages))
    for lang, rows in scored.groupby("lang"):
        if len(rows) >= 10:
            i = models.languages.index(lang)
            models.limits[:3, i] = rows["entropy"].mean(), max(rows["entropy"].std(), 0.05), 3.0
            models.limits[3, i] = max(8.0, 3 * models.surprise(rows["entropy"], rows["n_letters"], i).max())
    return models


def identify_languages(docs: DataFrame, models: CharacterModels | None) -> DataFrame:
    """``docs`` with a struct column ``language`` (RESULT fields) predicted from ``text`` alone.

    A null text or one without letters is ``und`` with score 0 and not accepted.
    Very long texts are scored in chunks.  Without models every text is ``und``.
    """
    if models is None:
        unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("entropy"),
                           F.lit(0).cast("long").alias("n_letters"), F.lit(False).alias("accepted"))
        return docs.withColumn("language", unknown)
    return docs.withColumn("language", identify_texts(models)("text"))


def held_out() -> F.Column:
    """Whether a document is kept from training: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    models = train(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), models)
            .select("doc_id", "held_out", "language.*"))
