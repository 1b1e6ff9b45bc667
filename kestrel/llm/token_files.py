"""Token files with directly addressable codes.

A file holds the token ids of many documents so that any single id can be read
without decoding a block.  Ids are split into bytes, lowest first.  Level 0 has the
lowest byte of every id and a bitmap of those that go on; level 1 has the next byte
of just these, and so on.  A rank directory counts the set bits before every 512th,
so the position in the next level is one directory entry plus a few bits.

Layout, little-endian: magic, then the parts, then a footer of part offsets, the
footer's length and the magic again.  Parts: for each level the bytes, the bitmap and
the ranks; then the documents' ids, a bitmap of null ids, and their first tokens.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from operator import attrgetter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.runtime import by_size, limit_batches, open_for_reading, open_for_writing, process_state, shared_folder, task_for_each
from kestrel.llm.words import mix, ranges
from kestrel.sources.tables import read_table

MAGIC = b"KDAC0001"
RANK_EVERY = 512
SIGN, LETTER, DIGIT, WHITE = 1, 2, 3, 4
# Byte-level vocabularies spell a byte as its own Latin-1 character if that is visible, else as the next from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: chr(byte) for byte in VISIBLE} | {byte: chr(0x100 + i) for i, byte in enumerate(sorted({*range(0x100)} - VISIBLE))}
LETTER_BYTES = {ord(letter): byte for byte, letter in BYTE_LETTERS.items()}
TOKEN_ID = attrgetter("id")
MANIFEST = "path string, part int, number int, n_docs long, n_tokens long, before long"


def bit_ranks(bits: np.ndarray) -> np.ndarray:
    """Set bits before every RANK_EVERY-th position."""
    sums = np.add.reduceat(bits, np.arange(0, len(bits), RANK_EVERY), dtype=np.int64) if len(bits) else np.zeros(0, np.int64)
    return np.concatenate([[0], np.cumsum(sums)])[:-1] if len(bits) else sums


def write_token_file(out, ids: np.ndarray, doc_ids: list, starts: np.ndarray) -> None:
    """Write the ids of documents that begin at ``starts``; ``doc_ids`` may hold nulls."""
    parts, rest = {}, ids.astype(np.uint32)
    level = 0
    while level == 0 or len(rest):
        more = rest > 0xFF
        parts |= {f"bytes{level}": rest.astype(np.uint8), f"more{level}": np.packbits(more, bitorder="little"),
                  f"ranks{level}": bit_ranks(more)}
        rest, level = rest[more] >> np.uint32(8), level + 1
    null = np.array([d is None for d in doc_ids], dtype=bool)
    parts |= {"doc_ids": np.array([d or 0 for d in doc_ids], dtype=np.int64), "null_ids": np.packbits(null, bitorder="little"),
              "starts": starts.astype(np.int64)}
    out.write(MAGIC)
    at, where = len(MAGIC), {}
    for name, values in parts.items():
        where[name] = [at, len(values), values.dtype.str]
        out.write(values.tobytes())
        at += values.nbytes
    footer = json.dumps({"n_tokens": len(ids), "n_docs": len(doc_ids), "levels": level, "parts": where}).encode()
    out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)


class TokenFile:
    """Random access to a token file; reads only what a question needs."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.seek(0, 2)
        tail = self._bytes(size - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or cut short")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(self._bytes(size - 16 - length, length))
        self.parts, self.levels = footer["parts"], footer["levels"]
        self.n_tokens, self.n_docs = footer["n_tokens"], footer["n_docs"]

    def _bytes(self, at: int, n: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(n)

    def part(self, name: str, first: int = 0, count: int | None = None) -> np.ndarray:
        at, length, kind = self.parts[name]
        width = np.dtype(kind).itemsize
        count = length - first if count is None else count
        return np.frombuffer(self._bytes(at + first * width, count * width), dtype=kind)

    def token(self, i: int) -> int:
        """The i-th id of the file, from one byte per level and the ranks."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value = 0
        for level in range(self.levels):
            value |= int(self.part(f"bytes{level}", i, 1)[0]) << (8 * level)
            block = i // RANK_EVERY
            first = block * RANK_EVERY // 8
            bits = np.unpackbits(self.part(f"more{level}", first, i // 8 + 1 - first), bitorder="little")
            inside = i - block * RANK_EVERY
            if not bits[inside]:
                break
            i = int(self.part(f"ranks{level}", block, 1)[0]) + int(bits[:inside].sum())
        return value

    def tokens(self) -> np.ndarray:
        """All ids at once."""
        out = np.zeros(0, dtype=np.uint32)
        for level in reversed(range(self.levels)):
            values = self.part(f"bytes{level}").astype(np.uint32)
            more = np.unpackbits(self.part(f"more{level}"), count=len(values), bitorder="little").astype(bool)
            values[more] |= out << np.uint32(8)
            out = values
        return out

    def documents(self) -> pd.DataFrame:
        """doc_id (null where it was) and the first and last token of each document."""
        starts = self.part("starts")
        null = np.unpackbits(self.part("null_ids"), count=self.n_docs, bitorder="little").astype(bool)
        ids = pd.array(self.part("doc_ids"), dtype="Int64")
        ids[null] = pd.NA
        return pd.DataFrame({"doc_id": ids, "first": starts, "end": np.append(starts[1:], self.n_tokens)})


class CachingTokenizer:
    """Encodes texts with a byte-level BPE tokenizer, each different piece of text once.

    Such a tokenizer first cuts a text into runs of letters, digits, other signs or white
    space and encodes each for itself.  ``cut`` does the same for many texts at once, where
    all Unicode versions agree on what is a letter; texts with other characters are encoded whole.
    Pieces are known by hash.  The ids of a batch must spell its texts, so a clash of hashes
    cannot pass.  About ``most_pieces`` are kept; then all are forgotten, and common ones soon learnt again.
    """

    def __init__(self, file: str, most_pieces: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True   # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.kinds = character_kinds()
        self.most_pieces = most_pieces
        names = {number: name for name, number in self.tokenizer.get_vocab().items()}
        spelt = [names.get(number, "").translate(LETTER_BYTES).encode("latin-1", "replace") for number in range(max(names) + 1)]
        self.spelling, self.spelling_stops = np.frombuffer(b"".join(spelt), dtype=np.uint8), np.cumsum([0, *map(len, spelt)])
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)   # hashes ascend
        self.first, self.last = np.zeros((2, 0), dtype=np.int64)                            # of each hash, in ids

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Keep the ids of ``pieces`` under their ascending ``hashes``, none of which is known."""
        # The model takes a letter for each byte; 0xFF is in no UTF-8 text.
        spelt = b"\xFF".join([piece.encode() for piece in pieces]).decode("latin-1").translate(BYTE_LETTERS).split(BYTE_LETTERS[0xFF])
        ids, stops = array("I"), [len(self.ids)]
        for piece in spelt:
            ids.extend(map(TOKEN_ID, self.model.tokenize(piece)))
            stops.append(len(self.ids) + len(ids))
        at = np.searchsorted(self.known, hashes)
        self.known, self.first, self.last = (np.insert(old, at, new) for old, new in (
            (self.known, hashes), (self.first, stops[:-1]), (self.last, stops[1:])))
        self.ids = np.append(self.ids, np.frombuffer(ids, dtype=np.uint32))

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def cut(self, codes: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Where pieces begin in characters of these codes and kinds; each of kind 0 stands alone.

        A space belongs to the word after it, other white space before a word is parted from
        what precedes it, and an English ending such as 's is a piece if no space or sign precedes it.
        """
        begins = np.append(True, kind[1:] != kind[:-1]) | (kind == 0)
        last = np.flatnonzero((kind[:-1] == WHITE) & (kind[1:] != WHITE) & (kind[1:] != 0))
        begins[last] = True
        begins[last + 1] = codes[last] != ord(" ")
        quote = np.flatnonzero((codes[:-1] == ord("'")) & begins[:-1])
        one, two = codes[quote + 1], codes[np.minimum(quote + 2, len(codes) - 1)]
        size = np.isin(one, list(b"stmd")) + 2 * (np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        quote, size = quote[size > 0], size[size > 0]
        begins[quote + 1] = False
        begins[quote + 1 + size] = True
        return np.flatnonzero(begins)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        joined = "\uFFFF".join([*texts, ""])   # a character of kind 0 ends each text
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        kind = self.kinds[np.minimum(codes, 0xFFFF)]
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        others = np.setdiff1d(np.flatnonzero(kind == 0), ends, assume_unique=True)
        if len(others):
            apart = set(np.searchsorted(ends, others).tolist())
            rest = self.encode(["" if i in apart else text for i, text in enumerate(texts)])
            return [self.encode_whole(text) if i in apart else ids for i, (text, ids) in enumerate(zip(texts, rest))]
        start = self.cut(codes, kind)
        size = np.diff(start, append=len(codes))
        place = np.arange(len(codes), dtype=np.int32) - np.repeat(start.astype(np.int32), size)
        hashes = np.add.reduceat((codes + np.uint64(1)) * mix(np.arange(1, size.max() + 1, dtype=np.uint64))[place], start)
        different, at, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.most_pieces:
            self.forget()
        new = np.flatnonzero(~np.isin(different, self.known, assume_unique=True))
        if len(new):
            self.learn(different[new], [joined[a:a + n] for a, n in zip(start[at[new]].tolist(), size[at[new]].tolist())])
        where = np.searchsorted(self.known, different)[piece]
        first, last = self.first[where], self.last[where]
        parted = np.searchsorted(start, ends)
        last[parted] = first[parted]   # what ends a text has no ids
        ids = self.ids[ranges(first, last)]
        spelt = self.spelling[ranges(self.spelling_stops[ids], self.spelling_stops[ids + 1])]
        if spelt.tobytes() != "".join(texts).encode():
            return [self.encode_whole(text) for text in texts]
        return np.split(ids, np.cumsum(last - first)[parted])[:-1]


def character_kinds() -> np.ndarray:
    """Kind of each character up to U+FFFF; 0 where Unicode versions may differ.

    Others are Latin, Greek, Cyrillic, general punctuation, currencies, kana, Chinese and Hangul.
    """
    same = r"[\x00-\u036F\u03A3-\u0527\u2000-\u2064\u20A0-\u20AC\u3000-\u3096\u30A0-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]"
    every, kinds = "".join(map(chr, range(0x10000))), np.zeros(0x10000, dtype=np.uint8)
    for kind, pattern in ((SIGN, ""), (LETTER, r"(?<=\p{L})"), (DIGIT, r"(?<=\p{N})"), (WHITE, r"(?<=\s)")):
        kinds[[ord(c) for c in regex.findall(same + pattern, every)]] = kind
    return kinds


def tokenizer_of_process(file: str) -> CachingTokenizer:
    known = process_state("tokenizer")
    if file not in known:
        known[file] = CachingTokenizer(file)
    return known[file]


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, tokens_per_file: int = 1_000_000) -> DataFrame:
    """Write token files of ``docs`` (doc_id, text) in ascending doc_id order; return their manifest.

    Null ids come first, a null text is empty, rows with the same id follow each other.
    Each document ends with ``end_id``.  A range partition makes one or more files of about
    ``tokens_per_file`` ids.  A repeated task writes under new names, and only files in
    the manifest, which Spark commits once per task, count.
    """
    def write(batches):
        from pyspark import TaskContext

        tokenizer, part = tokenizer_of_process(tokenizer_file), TaskContext.get().partitionId()
        ids, names, number, before = [], [], 0, 0

        def finish():
            path = f"{folder}/tokens-{part:06d}-{number:05d}-{uuid.uuid4().hex[:8]}.dac"
            lengths = np.array([len(i) for i in ids], dtype=np.int64)
            with open_for_writing(path) as out:
                write_token_file(out, np.concatenate(ids), names, np.cumsum(lengths) - lengths)
            return pd.DataFrame({"path": [path], "part": part, "number": number, "n_docs": len(ids),
                                 "n_tokens": int(lengths.sum()), "before": before})

        size = 0
        for frame in batches:
            rows = zip(frame["doc_id"], frame["text"].fillna(""))
            for group in by_size(rows, lambda r: len(r[1]), 1_000_000):
                for (name, _), tokens in zip(group, tokenizer.encode([text for _, text in group])):
                    ids.append(np.append(tokens, np.uint32(end_id)))
                    names.append(None if name is None else int(name))
                    size += len(ids[-1])
                    if size >= tokens_per_file:
                        yield finish()
                        ids, names, number, before, size = [], [], number + 1, before + size, 0
        if ids:
            yield finish()

    spark = docs.sparkSession
    limit_batches(spark)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.col("doc_id").cast("string"), "text")   # pandas would round long numbers beside a null
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Each document of the files in a manifest: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it in all files.
    """
    totals = manifest.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    base = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    files = manifest.join(base, "part").select("path", (F.col("base") + F.col("before")).alias("start"))

    def read(batches):
        for frame in batches:
            for path, start in zip(frame["path"], frame["start"]):
                with open_for_reading(path) as stream:
                    file = TokenFile(stream)
                    rows, data = file.documents(), memoryview(file.tokens().astype("<u4").tobytes())
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"], "start": rows["first"] + start, "n_tokens": rows["end"] - rows["first"],
                    "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(rows["first"], rows["end"])]})

    return task_for_each(files, "path").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to token files and describe them as read back."""
    return read_tokens(write_tokens(read_table(spark, root, "documents"), tokenizer_path(), 2, shared_folder(spark, "tokens")))
