"""Removal of long repeated passages by a distributed, prefix-aware suffix sort.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
elsewhere. Instead of all suffixes, only anchored ones are sorted: of the
first ``SPREAD`` places of each string the one with the smallest hash of the
bytes there is its anchor. Equal strings have their anchor at the same place,
so comparing what surrounds equal anchors finds every repeated string. Anchors
are about a fiftieth of all places, and those whose next bytes occur nowhere
else are set aside before anything is exchanged.

Each task sorts the suffixes at its anchors, followed by the bytes before them
in reverse, merges equal ones, and sends them front-coded: what a suffix shares
with the one before it is sent as a length. The runs for a range of hashes are
merged by a loser tree that keeps these lengths and never compares a known
common prefix again. The lengths of the merged order then say which strings
around the anchors are equal.

One task merges all suffixes with the same first ``CORE`` bytes. If these bytes
occur more than ``PER_GROUP`` times, the strings around them are counted by
their 64-bit hashes instead, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidings.llm.common import ROW, batch_function, checkpointed, keeps_columns, map_frames, numbered, table

LENGTH = 200
SPREAD = 100
#: Every string with a given anchor holds this many bytes from there on.
CORE = LENGTH - SPREAD + 1
#: An anchored suffix and the bytes before it, in reverse.
WIDTH = LENGTH + SPREAD - 1
RUN = 100_000
PER_GROUP = 20_000


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors, and the least and most bytes that their strings hold before them."""
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3
    places = windows + SPREAD - 1
    eight = np.ndarray((places + 8,), "<u8", data, 0, (1,))
    mixed = eight[:places] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    least = mixed >> np.uint64(32) << np.uint64(32) | np.arange(places, dtype=np.uint64)  # of equal ones the first
    width = 1
    while 2 * width <= SPREAD:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < SPREAD:
        least = np.minimum(least[: width - SPREAD], least[SPREAD - width :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    last = np.concatenate([first[1:], [windows]]) - 1
    return at[first], at[first] - last, at[first] - first


def _cores(data: bytes, places: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(data[p : p + CORE]) for p in places.tolist()), np.uint64, len(places)).view(np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode()


def _list_cores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for i in range(0, len(frame), 500):
            some = frame[i : i + 500]
            found = [_cores(d, anchors(d)[0]) for d in map(_bytes, some["text"])]
            yield pd.DataFrame({ROW: np.repeat(some[ROW].to_numpy(), [len(x) for x in found]), "core": np.concatenate(found)})


def _surroundings(frame: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The anchors of each text whose core is among its ``_cores``, and the bytes around them."""
    around = np.concatenate([np.arange(LENGTH), -np.arange(1, SPREAD)]) + SPREAD
    for row, text, cores in zip(frame[ROW], frame["text"], frame["_cores"]):
        data = _bytes(text)
        place, least, most = anchors(data)
        core = _cores(data, place)
        wanted = np.isin(core, np.asarray(cores))
        place, least, most, core = (x[wanted] for x in (place, least, most, core))
        padded = np.frombuffer(bytes(SPREAD) + data + bytes(LENGTH), np.uint8)
        strings = padded[place[:, None] + around]
        # What decides the answer: the bytes around, and which strings have this anchor.
        whole = np.concatenate([strings, least[:, None].astype(np.uint8), most[:, None].astype(np.uint8)], axis=1)
        key = np.fromiter((xxhash.xxh64_intdigest(x, 1) for x in whole), np.uint64, len(whole)).view(np.int64)
        yield pd.DataFrame({"key": key, ROW: row, "place": place, "core": core, "least": least, "most": most}), strings


def _occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for i in range(0, len(frame), 500):
            yield pd.concat([x for x, _ in _surroundings(frame[i : i + 500])])[["key", ROW, "place"]]


def _common_strings(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Hash and ``start`` of each string whose anchor has a core among the ``_common`` ones."""
    for row, text, cores in zip(frame[ROW], frame["text"], frame["_common"]):
        if len(cores):
            data = _bytes(text)
            place, least, most = anchors(data)
            wanted = np.isin(_cores(data, place), np.asarray(cores))
            around = zip(place[wanted].tolist(), least[wanted].tolist(), most[wanted].tolist())
            starts = np.array([i for p, low, high in around for i in range(p - high, p - low + 1)], np.int64)
            string = np.fromiter((xxhash.xxh64_intdigest(data[i : i + LENGTH], 2) for i in starts.tolist()), np.uint64, len(starts))
            yield pd.DataFrame({"string": string.view(np.int64), ROW: row, "start": starts})


def _count_strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for i in range(0, len(frame), 500):
            if found := [x["string"].to_numpy() for x in _common_strings(frame[i : i + 500])]:
                string, times = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"string": string, "times": times})


def _list_strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield from _common_strings(frame)


def common_lengths(sorted_strings: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before it."""
    differ = sorted_strings[1:] != sorted_strings[:-1]
    lengths = np.where(differ.any(axis=1), differ.argmax(axis=1), sorted_strings.shape[1])
    return np.concatenate([[0], lengths]).astype(np.int64)[: len(sorted_strings)]


def _order(strings: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(), kind="stable")


def _sorted_runs(groups: int):
    def run(facts: pd.DataFrame, strings: np.ndarray) -> Iterator[pd.DataFrame]:
        facts["times"] = facts.groupby("key")["key"].transform("size")
        first = ~facts["key"].duplicated().to_numpy()
        facts, strings = facts[first], strings[first]
        group = facts["core"].to_numpy() % groups
        for g in np.unique(group):
            own, some = facts[group == g], strings[group == g]
            order = _order(some)
            own, some = own.iloc[order], some[order]
            shared = common_lengths(some)
            rest = some[np.arange(WIDTH) >= shared[:, None]]
            coded = own[["key", "times", "least", "most"]].to_numpy(np.int64)
            yield pd.DataFrame({"group": [int(g)], "shared": [shared.astype("<i2").tobytes()], "rest": [zstandard.compress(rest.tobytes())], "facts": [coded.tobytes()]})

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in frames:
            for part in _surroundings(frame):
                held.append(part)
                n += len(part[0])
                if n >= RUN:
                    yield from run(pd.concat([x for x, _ in held], ignore_index=True), np.concatenate([x for _, x in held]))
                    held, n = [], 0
        if n:
            yield from run(pd.concat([x for x, _ in held], ignore_index=True), np.concatenate([x for _, x in held]))

    return work


def _decoded(shared: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run, each with the length it shares with the one before."""
    string, at, rest = b"", 0, zstandard.decompress(rest)
    for n in np.frombuffer(shared, "<i2").tolist():
        string = string[:n] + rest[at : at + WIDTH - n]
        at += WIDTH - n
        yield string, n


class LoserTree:
    """Merges sorted runs of strings of one length.

    Each string waiting in the tree knows how much it shares with the last one
    that left. The one that shares more is smaller; only if both share as much
    are bytes compared, from there on.
    """

    def __init__(self, runs: list[Iterator[tuple[bytes, int]]]):
        self.runs = runs
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        self.heads: list[bytes | None] = [None] * self.size
        self.shared = [0] * self.size
        for i in range(len(runs)):
            self._advance(i)
        self.losers = [0] * self.size
        self.winner = self._play_all(1)

    def _advance(self, run: int) -> None:
        self.heads[run], self.shared[run] = next(self.runs[run], (None, -1)) if run < len(self.runs) else (None, -1)

    def _play_all(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        winner, self.losers[node] = self._play(self._play_all(2 * node), self._play_all(2 * node + 1))
        return winner

    def _play(self, a: int, b: int) -> tuple[int, int]:
        x, y, known = self.heads[a], self.heads[b], self.shared[a]
        if known != self.shared[b] or x is None or y is None:
            return (a, b) if y is None or x is not None and known > self.shared[b] else (b, a)
        differ = int.from_bytes(x[known:]) ^ int.from_bytes(y[known:])
        length = len(x) - (differ.bit_length() + 7) // 8
        a, b = (a, b) if x[length:] <= y[length:] else (b, a)
        self.shared[b] = length
        return a, b

    def __iter__(self) -> Iterator[tuple[int, bytes, int]]:
        """The run, the string, and the length it shares with the one before."""
        while (string := self.heads[self.winner]) is not None:
            run = self.winner
            yield run, string, self.shared[run]
            self._advance(run)
            node = (run + self.size) // 2
            while node:
                run, self.losers[node] = self._play(run, self.losers[node])
                node //= 2
            self.winner = run


def repeated_around(strings: np.ndarray, shared: np.ndarray, times: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each sorted anchor and number of bytes before it, whether the string that starts there occurs again."""
    n = len(strings)
    before = strings[:, LENGTH:]
    order = _order(before)
    shared_before = common_lengths(before[order])
    repeated = np.zeros((n, SPREAD + 1), bool)
    left = np.empty(n, np.int64)
    for d in range(SPREAD):
        here = np.flatnonzero((least <= d) & (d <= most))
        if len(here):
            left[order] = np.cumsum(shared_before < d)
            _, at = np.unique(np.cumsum(shared < LENGTH - d)[here] * (n + 1) + left[here], return_inverse=True)
            repeated[here, d] = np.bincount(at, times[here])[at] > 1
    return repeated


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    facts = [np.frombuffer(f, np.int64).reshape(-1, 4) for f in group["facts"]]
    tree = LoserTree([_decoded(s, r) for s, r in zip(group["shared"], group["rest"])])
    strings, runs, shared = bytearray(), [], []
    for run, string, length in tree:
        strings += string
        runs.append(run)
        shared.append(length)
    runs = np.array(runs)
    merged = np.empty((len(runs), 4), np.int64)
    for i, f in enumerate(facts):
        merged[runs == i] = f
    key, times, least, most = merged.T
    repeated = repeated_around(np.frombuffer(bytes(strings), np.uint8).reshape(-1, WIDTH), np.array(shared), times, least, most)
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    at, fewest = np.nonzero(edges == 1)
    out = pd.DataFrame({"key": key[at], "fewest": fewest, "most": np.nonzero(edges == -1)[1] - 1})
    return out.drop_duplicates()


def repeated_passages(rows: DataFrame) -> DataFrame:
    """``_row`` and ``_spans`` (start << 32 | end, in bytes) of each numbered text with repeated strings. ``rows`` is a stored table."""
    cores = map_frames(rows.select(ROW, "text"), _list_cores, f"{ROW} long, core long")
    shared = checkpointed(cores.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"))
    common = F.col("n") > PER_GROUP
    rare, has_common = shared.agg(F.sum(F.when(~common, F.col("n"))), F.max(common)).first()
    groups = max(1, math.ceil((rare or 0) / PER_GROUP))
    chosen = [F.collect_set(F.when(c, F.col("core"))).alias(name) for c, name in ((~common, "_cores"), (common, "_common"))]
    hits = cores.join(shared, "core").groupBy(ROW).agg(*chosen)
    wanted = rows.join(hits, ROW)  # all columns, so that a caller's join of ``rows`` can use the same exchange
    runs = map_frames(wanted, _sorted_runs(groups), "group int, shared binary, rest binary, facts binary")
    answers = runs.groupBy("group").applyInPandas(_merge, "key long, fewest int, most int").distinct()
    found = map_frames(wanted, _occurrences, f"key long, {ROW} long, place long").join(answers, "key")
    start, end = F.col("place") - F.col("most"), F.col("place") - F.col("fewest") + LENGTH
    spans = found.select(ROW, start.alias("start"), end.alias("end"))
    if has_common:
        repeated = map_frames(wanted, _count_strings, "string long, times long").groupBy("string").agg(F.sum("times").alias("times")).where("times > 1")
        places = map_frames(wanted, _list_strings, f"string long, {ROW} long, start long").join(repeated.select("string"), "string")
        spans = spans.union(places.select(ROW, "start", F.col("start") + LENGTH))
    return spans.groupBy(ROW).agg(F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias("_spans"))


def _covered(size: int, spans: np.ndarray | None) -> np.ndarray:
    edges = np.zeros(size + 1, np.int64)
    if spans is not None:
        spans = np.asarray(spans, np.int64)
        np.add.at(edges, spans >> 32, 1)
        np.add.at(edges, spans & 0xFFFFFFFF, -1)
    return np.cumsum(edges)[:size] > 0


def _left(text: str | None, spans: np.ndarray | None) -> tuple[bytes, np.ndarray]:
    """The bytes that stay, and which of the text's go."""
    data = _bytes(text)
    gone = _covered(len(data), spans)
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), gone


@keeps_columns
def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (a stored table) with texts that lack their repeated passages.

    All rows and columns stay. A character cut in two goes whole. A text that
    repeats entirely becomes empty; a null text stays null.
    """
    rows = numbered(docs)

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else _left(t, s)[0].decode(errors="ignore") for t, s in zip(texts, spans)], dtype=object)

    joined = rows.join(repeated_passages(rows), ROW, "left").withColumn("_text", batch_function(cut, "string")("text", "_spans"))
    return joined.select(*[F.col("_text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document what its repeated passages amount to, and the hash of the bytes that stay."""
    rows = numbered(table(spark, folder, "documents").select("doc_id", "text"))

    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            kept, gone = _left(text, found)
            out.append((len(gone), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    result: Column = batch_function(digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")("text", "_spans")
    return rows.join(repeated_passages(rows), ROW, "left").withColumn("d", result).select("doc_id", "d.*")
