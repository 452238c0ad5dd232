"""Packing tokenized documents into training sequences by bin completion.

How well lengths pack depends only on how many pieces of each length there
are, and there are at most ``size`` lengths. So the lengths are counted in
one distributed pass, the plan is made for the counts, and each piece finds
its place from its length and its rank among the pieces of that length.

The plan fills sequences around the longest piece left. Its completions are
searched by branch and bound: longest pieces first, so that fillings which
others dominate come last, with the best-fit filling as the first incumbent
and cutting off every branch that can't waste less than the incumbent. The
filling found is used as often as the counts allow, which uses up at least
one length, so the plan has at most one entry per length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidings.llm.common import batch_function, checkpointed, per_process, table

END = 0
#: Words whose ids a worker process keeps, about 200 bytes each.
KEPT_WORDS = 1_500_000


def byte_characters() -> dict[int, int]:
    """The characters that byte-level vocabularies write for the bytes 0 to 255: visible ones for themselves, then from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {b: b if b in visible else 256 + others.index(b) for b in range(256)}


class WordIds:
    """Token ids, as bytes, of text between white space, for a byte-level tokenizer that
    drops white space and lower-cases: such text never shares a token with its neighbours.

    A word is cut into parts by the tokenizer's own pattern, and only parts not met before are merged into tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}
        self.characters = byte_characters()
        self.parts = regex.compile(json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def raw(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def part(self, part: bytes) -> bytes:
        ids = self.known.get(part)
        if ids is None:
            ids = self.known[part] = array("I", [t.id for t in self.merge(part.decode("latin-1").translate(self.characters))]).tobytes()
        return ids

    def learn(self, words: set[bytes]) -> None:
        """Encode all of ``words`` that aren't known yet."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        for w in words.difference(self.known):
            if w.isalpha():  # ASCII letters: one part
                self.part(w)
            elif "\u03a3" in (text := w.decode()) or not is_normalized("NFC", text):  # a capital sigma's lower case depends on its place
                self.known[w] = self.raw(text)
            else:
                self.known[w] = b"".join([self.part(x.encode()) for x in self.parts(text.lower())])

    def encode(self, texts: list[str]) -> list[bytes]:
        # The name of a special token is matched before lower-casing.
        words = [None if "<|" in t else t.encode().lower().split() for t in texts]
        self.learn(set().union(*filter(None, words)))
        return [self.raw(t) if w is None else b"".join(map(self.known.__getitem__, w)) for t, w in zip(texts, words)]


def fill(room: int, counts: dict[int, int]) -> list[tuple[int, int]]:
    """(length, times) that leave as little of ``room`` empty as ``counts`` allow, longer ones first."""
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    after = np.concatenate([np.cumsum([x * counts[x] for x in lengths][::-1])[::-1], [0]]).tolist()
    best: list = [room + 1, []]
    dead: set[tuple[int, int]] = set()

    def search(at: int, left: int, taken: list[tuple[int, int]]) -> None:
        if left < best[0]:
            best[:] = [left, list(taken)]
        while at < len(lengths) and lengths[at] > left:
            at += 1
        if not best[0] or at == len(lengths) or left - after[at] >= best[0] or (at, left) in dead:
            return
        dead.add((at, left))
        x = lengths[at]
        for times in range(min(counts[x], left // x), -1, -1):
            search(at + 1, left - times * x, [*taken, (x, times)] if times else taken)
            if not best[0]:
                return

    search(0, room, [])
    return best[1]


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Rows (length, first rank, times in a sequence, first sequence, offset), sorted."""
    counts, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while counts[longest]:
            counts[longest] -= 1
            chosen = dict(fill(size - longest, counts))
            counts[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            repeats, offset = min(counts[x] // times for x, times in chosen.items()), 0
            for x, times in chosen.items():
                rows.append((x, used[x], times, sequence, offset))
                used[x] += repeats * times
                counts[x] -= repeats * times
                offset += x * times
            sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """The place of every piece of every document in sequences of ``size`` tokens.

    A document is the ids of its text and one id 0; only longer documents are
    cut, into pieces of ``size``. Columns: the id, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset``. A null text is
    empty and takes one token. Rows without an id or with the same one are
    packed each for itself. An empty table gives no pieces.
    ``tokenizer``: a file that every executor can read, of a tokenizer that
    lower-cases and drops white space.
    """

    def encoded(texts: pd.Series) -> pd.DataFrame:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids = per_process("word_ids_" + re.sub(r"\W", "_", tokenizer), lambda: WordIds(tokenizer))
        lengths, crcs = [], []
        for i in range(0, len(texts), 256):
            for coded in ids.encode([t or "" for t in texts[i : i + 256]]):
                data = coded + b"\0\0\0\0"
                lengths.append(len(data) // 4)
                crcs.append([zlib.crc32(data[k : k + 4 * size]) for k in range(0, len(data), 4 * size)])
        return pd.DataFrame({"n": lengths, "crcs": crcs})

    tokens = docs.select(F.col(id_column).alias("id"), batch_function(encoded, "n long, crcs array<long>")(F.col("text")).alias("t"))
    pieces = checkpointed(
        tokens.select("id", "t.n", F.posexplode("t.crcs").alias("piece", "ids_crc32")).select(
            "id", "piece", (F.col("piece").cast("long") * size).alias("start"),
            F.least(F.lit(size).cast("long"), F.col("n") - F.col("piece").cast("long") * size).alias("length"), "ids_crc32",
        )
    ).withColumn("part", F.spark_partition_id())
    # The rank of a piece among those of its length: the stored partitions before its own, then its place there.
    per_part = checkpointed(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = {r[0]: r[1] for r in per_part.groupBy("length").agg(F.sum("n")).collect()}  # at most ``size`` rows
    slots = plan(counts, size)
    before = per_part.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    ranked = pieces.withColumn("at", F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))).join(before, ["length", "part"])

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys = slots[:, 0] << 48 | slots[:, 1]
        row = slots[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * length.to_numpy()})

    placed = ranked.withColumn("to", batch_function(place, "sequence_id long, offset long")("length", (F.col("before") + F.col("at") - 1).cast("long")))
    return placed.select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "to.sequence_id", "to.offset")


def word_tokenizer() -> str:
    """The tokenizer ``word_bpe_49k.json`` in the folder that the environment's ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), word_tokenizer())
