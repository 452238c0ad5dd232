"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions, one for each of its leading bits. Each
decision has a tree of contexts: the last byte, the last two, up to ``depth``.
A node estimates its decision with the Krichevsky-Trofimov rule, and is mixed
with its longer contexts by how well either would have coded the training
text, which weights all depths at once without choosing one. A context that
training never met uses the next shorter one.

Text is lower-cased (A-Z), its words are joined by single spaces, and a line
break ends it, so a score is the probability of exactly the tokens that the
unigram baseline scores too.

Nothing that grows with the corpus is broadcast. Documents are dealt into
blocks of bounded size; a block lists its distinct byte sequences and words
once, they are counted over all blocks, and each block gets back the values
of its own. Only the nodes of contexts up to one byte (at most 65,791) pass
through the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidings.llm.common import checkpointed, table
from tidings.llm.toxicity import remainder
from tidings.session import ship_by_value

#: Text bytes in a block, about; longer documents make larger ones.
BLOCK_BYTES = 16_000_000
#: Text bytes worked on at once; each takes about 100 bytes of memory meanwhile.
CHUNK_BYTES = 1_000_000
#: Sequences or words that are stored in one row.
PACKED = 20_000
WORD, SEQUENCE, END = 0, 1, b"\n"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of some texts at a time, with the number of texts before them."""
    some, start, size = [], 0, 0
    for i, text in enumerate(texts):
        some.append(_words(text))
        size += len(text or "")
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield start, some
            some, start, size = [], i + 1, 0


def _sequences(texts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``depth`` bytes before it as one number, and where each text's begin."""
    data = b"".join(x for words in texts for x in (END * depth, b" ".join(words), END))
    sizes = np.array([sum(map(len, w)) + max(0, len(w) - 1) + 1 + depth for w in texts])
    raw = np.frombuffer(data, np.uint8)
    keys = np.zeros(len(raw) - depth, np.int64)
    for i in range(depth + 1):
        keys = keys << 8 | raw[i : len(raw) - depth + i]
    inside = np.ones(len(raw), bool)
    begins = np.cumsum(sizes) - sizes
    for i in range(depth):
        inside[begins + i] = False
    return keys[inside[depth:]], np.cumsum(sizes - depth) - (sizes - depth)


def _add(counts: tuple[np.ndarray, np.ndarray], keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    found, times = np.unique(keys, return_counts=True)
    all_, at = np.unique(np.concatenate([counts[0], found]), return_inverse=True)
    return all_, np.bincount(at, np.concatenate([counts[1], times * n]), len(all_))


def _listed(depth: int):
    def work(block: pd.DataFrame) -> pd.DataFrame:
        words: Counter = Counter()
        sequences = (np.zeros(0, np.int64), np.zeros(0))
        for trains, docs in block.groupby("trains"):
            for _, texts in _chunks(docs["text"].tolist()):
                sequences = _add(sequences, _sequences(texts, depth)[0], int(trains))
                if trains:
                    for t in texts:
                        words.update(t)
                else:
                    words.update(dict.fromkeys((w for t in texts for w in t), 0))
        keys = np.concatenate([_hashes(words), sequences[0]])
        n = np.concatenate([np.fromiter(words.values(), np.int64, len(words)), sequences[1].astype(np.int64)])
        parts = [(kind, i, min(i + PACKED, end)) for kind, start, end in ((WORD, 0, len(words)), (SEQUENCE, len(words), len(keys))) for i in range(start, end, PACKED)]
        return pd.DataFrame({
            "block": block["block"].iloc[0], "kind": [kind for kind, _, _ in parts],
            "keys": [keys[a:b] for _, a, b in parts], "ns": [n[a:b] for _, a, b in parts],
        })

    return work


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for positive ``x``, by Stirling's series at ``x + 6``."""
    shifted = x + 6
    below = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3) - below


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of so many zeros and ones in any order."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def mixed(keys: np.ndarray, counts: np.ndarray, depth: int, least: int) -> Iterator[tuple]:
    """For each leading bit of the sequences ``keys`` (distinct, sorted): the probability
    of that bit, mixed over contexts of ``least`` to ``depth`` bytes, whether any was
    met, and the shortest contexts' nodes, zeros, ones and ln of their weighted probability."""
    for j in range(8):
        p = np.full(len(keys), 0.5)
        met = np.zeros(len(keys), bool)
        below = None  # nodes one byte longer, and ln of their weighted probability
        for d in range(depth, least - 1, -1):
            short = keys & ((1 << 8 * (d + 1)) - 1)
            nodes, at = np.unique(short >> (8 - j), return_inverse=True)
            bit = keys >> (7 - j) & 1
            ones = np.bincount(at, counts * bit, len(nodes))
            zeros = np.bincount(at, counts, len(nodes)) - ones
            own, total = estimate(zeros, ones), zeros + ones
            here = (np.where(bit == 1, ones[at], zeros[at]) + 0.5) / (total[at] + 1)
            if below is None:
                weighted, p = own, here
            else:
                parents = np.searchsorted(nodes, below[0] & ((1 << (8 * d + j)) - 1))
                longer = np.bincount(parents, below[1], len(nodes))
                weighted = np.logaddexp(own, longer) - math.log(2)
                odds = np.exp(np.clip(own - longer, -700, 700))[at]
                p = np.where(met, (odds * here + p) / (odds + 1), here)
            met = total[at] > 0
            below = (nodes, weighted)
        yield p, met, nodes, zeros, ones, weighted


def _short_nodes(depth: int, least: int):
    """The nodes of the shortest contexts kept together, named by those one byte shorter."""

    def work(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        parts = []
        for j, (_, _, nodes, zeros, ones, weighted) in enumerate(mixed(group["key"].to_numpy(), group["n"].to_numpy(), depth, least)):
            shorter = nodes & ((1 << (8 * (least - 1) + j)) - 1)
            parts.append(pd.DataFrame({"j": j, "node": shorter, "zeros": zeros, "ones": ones, "longer": weighted}))
        return pd.concat(parts).groupby(["j", "node"], as_index=False).sum()

    return work


def _upper_levels(nodes: pd.DataFrame, top: int) -> dict[tuple[int, int], pd.DataFrame]:
    """By context length (``top`` to 0) and bit: each node's chance of a one, its odds against longer contexts and its uses."""
    levels = {}
    for j, level in nodes.groupby("j"):
        for d in range(top, -1, -1):
            own = estimate(level["zeros"].to_numpy(), level["ones"].to_numpy())
            total = level["zeros"] + level["ones"]
            levels[d, j] = pd.DataFrame({"one": (level["ones"] + 0.5) / (total + 1), "odds": np.exp(np.clip(own - level["longer"], -700, 700)), "total": total}).set_index(level["node"].to_numpy())
            level = level.assign(longer=np.logaddexp(own, level["longer"]) - math.log(2), node=level["node"] & ((1 << (8 * max(0, d - 1) + j)) - 1))
            level = level.groupby("node", as_index=False)[["zeros", "ones", "longer"]].sum()
    return levels


def _sequence_scores(depth: int, least: int, upper: dict[tuple[int, int], pd.DataFrame]):
    def work(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        keys, score = group["key"].to_numpy(), np.zeros(len(group))
        for j, (p, met, *_) in enumerate(mixed(keys, group["n"].to_numpy(), depth, least)):
            for d in range(least - 1, -1, -1):
                level = upper[d, j].reindex((keys & ((1 << 8 * (d + 1)) - 1)) >> (8 - j))
                here = np.where(keys >> (7 - j) & 1 == 1, level["one"], 1 - level["one"])
                odds = level["odds"].to_numpy()
                p, met = np.where(met, (odds * here + p) / (odds + 1), here), level["total"].to_numpy() > 0
            score += np.log10(p)
        return pd.DataFrame({"kind": SEQUENCE, "key": keys, "value": score})

    return work


class Values:
    """Looks up many numbers at once: in a slot table first, the few that share a slot by bisection."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(4, len(keys).bit_length() + 2))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self.slot(self.keys)] = np.arange(len(keys))

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self.slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.searchsorted(self.keys, keys[missed])
        return self.values[at]


def _scored(depth: int, end_count: int, tokens: int, distinct: int):
    base = tokens + 0.1 * (distinct + 1)

    def work(docs: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        of = [values[values["kind"] == kind] for kind in (WORD, SEQUENCE)]
        counts, scores = (Values(x["key"].to_numpy(), x["value"].to_numpy()) if len(x) else None for x in of)
        out = []
        for start, texts in _chunks(docs["text"].tolist()):
            names = set().union(*texts)
            known = dict(zip(names, counts[_hashes(names)].tolist() if names else []))
            sizes = np.array([len(t) for t in texts])
            c = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), float, sizes.sum())
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (np.log10((c + 0.1) / base), c > 0)]
            logs, knowns = (x[ends[1:]] - x[ends[:-1]] for x in sums)
            keys, begins = _sequences(texts, depth)
            out.append(pd.DataFrame({
                "n_tokens": sizes + 1, "n_known": knowns.astype(int) + int(end_count > 0),
                "base_score": logs + math.log10((end_count + 0.1) / base), "score": np.add.reduceat(scores[keys], begins),
                "n_bytes": np.diff([*begins, len(keys)]),
            }, index=range(start, start + len(texts))))
        return pd.concat([docs[["doc_id", "trains"]].reset_index(drop=True), pd.concat(out)], axis=1)

    return work


def score_texts(docs: DataFrame, trains: Column, depth: int = 5) -> DataFrame:
    """The log10 probability of every text of ``docs`` (``doc_id``, ``text``) under a model of those where ``trains`` holds.

    Columns: ``doc_id``, ``trains``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens in training texts), ``train_tokens``, ``base_score``
    (a smoothed unigram model), ``score``, and ``bits_per_byte``, the code
    length that the score means. A null text is empty: an end alone. Repeated
    rows are scored each for itself. ``depth``: bytes of context, 2 to 6.
    """
    ship_by_value(_listed)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    dealt = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    listed = checkpointed(dealt.groupBy("block").applyInPandas(_listed(depth), "block int, kind int, keys array<long>, ns array<int>"))
    counted = checkpointed(listed.select("kind", F.explode(F.arrays_zip("keys", "ns")).alias("x")).groupBy("kind", F.col("x.keys").alias("key")).agg(F.sum("x.ns").alias("n")))
    words, distinct = counted.where(f"kind = {WORD}").agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    ends = dealt.where("trains").count()
    tokens, least = (words or 0) + ends, 2
    together = counted.where(f"kind = {SEQUENCE}").groupBy(F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * least) - 1)))
    nodes = together.applyInPandas(_short_nodes(depth, least), "j int, node long, zeros double, ones double, longer double")
    sums = nodes.groupBy("j", "node").agg(*[F.sum(x).alias(x) for x in ("zeros", "ones", "longer")]).toArrow().to_pandas()
    scores = together.applyInPandas(_sequence_scores(depth, least, _upper_levels(sums, least - 1)), "kind int, key long, value double")
    values = counted.where(f"kind = {WORD}").select("kind", "key", F.col("n").cast("double").alias("value")).union(scores)
    sent = listed.select("block", "kind", F.explode("keys").alias("key")).join(values, ["kind", "key"]).groupBy("block")
    scored = dealt.groupBy("block").cogroup(sent).applyInPandas(
        _scored(depth, ends, tokens, (distinct or 0) + (ends > 0)),
        "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double, n_bytes long",
    )
    return scored.select("doc_id", "trains", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; those with remainder 0 of 10 are held out of training."""
    scored = score_texts(table(spark, folder, "documents"), remainder(10) != 0)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
