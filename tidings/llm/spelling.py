"""Grouping the spelling variants of words by dense prefix-suffix tiling.

Two words differ by one inserted, deleted or replaced character exactly if
their common prefix and common suffix together reach the longer length less
one. Words are written as rows of a padded matrix of code points, and the
matrices of two blocks are compared whole, one character position at a time.

Only blocks that can hold such pairs meet. One edit leaves the first or the
second half of the shorter word as it was, so words are dealt to tiles by the
half they would share: as the shorter or equal word, and as the longer one. A
half that very many words share is cut into blocks, each pair of which is a
tile of its own, so that no tile exceeds a fixed size. A tile reports how many
near words each of its words has and the most frequent one, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidings.llm.common import checkpointed, map_frames

#: Runs of letters, from A to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Words that share a half and are compared in one tile, about.
BLOCK = 512
#: Rows of small tiles that are compared at once.
AT_ONCE = 256

TILE = ["length", "second", "half", "i", "j"]


def word_runs(docs: DataFrame, text: str = "text", name: str = "word", least: int = 1) -> DataFrame:
    """A row of ``docs``' other columns for every unbroken run of at least ``least`` letters, A-Z lower-cased, in ``name``."""
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    found = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, name)], F.explode(runs).alias(name))
    return found.withColumn(name, F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, one column per word and padded with 0, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=1))
    points = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
    if points.max(initial=0) < 256:
        points = points.astype(np.uint8)  # a quarter of the memory to go through
    return np.ascontiguousarray(points.reshape(-1, width).T), lengths


def common_prefix(points: np.ndarray) -> np.ndarray:
    """How many leading characters each two words share, padding included."""
    n = points.shape[1]
    shared = np.zeros((n, n), np.uint8 if len(points) < 256 else np.uint32)
    same = np.ones((n, n), bool)
    for row in points:
        same &= row[:, None] == row
        if not same.any():
            break
        shared += same
    return shared


def near_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the distinct ``words`` are one edit apart, and the lengths of their common prefixes."""
    points, lengths = code_points(words)
    prefix = common_prefix(points)
    suffix = common_prefix(code_points([w[::-1] for w in words])[0])
    longer = np.maximum(lengths[:, None], lengths)
    close = (np.abs(lengths[:, None] - lengths) <= 1) & (prefix.astype(np.int64) + suffix >= longer - 1)
    np.fill_diagonal(close, False)
    return close, prefix


def _compared(tiles: pd.DataFrame) -> pd.DataFrame:
    """For each row its number of near words in its own tile, and the most frequent one."""
    rows = tiles.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    close, prefix = near_words(rows["word"].tolist())
    tile, part = rows["tile"].to_numpy(), rows["part"].to_numpy()
    own, length = rows["own"].to_numpy(), rows["length"].to_numpy()
    close &= (tile[:, None] == tile) & (own[:, None] | own)
    apart = (rows["i"] != rows["j"]).to_numpy()
    close &= ~apart[:, None] | (part[:, None] != part)
    # Pairs that share the first half are counted there and not again by their second.
    close &= ~(rows["second"].to_numpy()[:, None] & (prefix >= (length // 2)[:, None]))
    n_near = close.sum(axis=1)
    best = close.argmax(axis=1)
    out = pd.DataFrame({"word": rows["word"], "n_near": n_near, "near_n": rows["n"].to_numpy()[best], "near": rows["word"].to_numpy()[best]})
    return out[n_near > 0]


def _tiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares the rows of each tile; rows come sorted by tile, and a tile may span frames."""
    left = None
    for frame in frames:
        rows = frame if left is None else pd.concat([left, frame], ignore_index=True)
        if not len(rows):
            continue
        new = np.zeros(len(rows), bool)
        for c in TILE:
            values = rows[c].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        rows["tile"] = np.cumsum(new)
        starts = np.flatnonzero(new)
        at = 0
        while len(starts) and at < starts[-1]:
            fits = starts[(starts > at) & (starts <= at + AT_ONCE)]
            end = fits[-1] if len(fits) else starts[starts > at][0]
            yield _compared(rows.iloc[at:end])
            at = end
        left = rows.iloc[at:].drop(columns="tile")
    if left is not None and len(left):
        yield _compared(left.assign(tile=0))


def nearest_spellings(words: DataFrame) -> DataFrame:
    """Of every word that has near ones: ``n_near``, and ``near`` with the largest ``near_n`` (ties: the smallest).

    ``words`` is a stored table of distinct ``word`` with their counts ``n``.
    """
    size = F.length("word")

    def shared(length: Column, second: bool) -> Column:
        half = F.floor(length / 2).cast("int")
        start, count = (size - (length - half) + 1, length - half) if second else (F.lit(1), half)
        return F.struct(length.alias("length"), F.lit(second).alias("second"), F.col("word").substr(start, count).alias("half"), (length == size).alias("own"))

    places = F.array(*[shared(length, second) for length in (size, size - 1) for second in (False, True)])
    dealt = words.select("word", F.col("n"), F.explode(places).alias("at")).select("word", "n", "at.*").where("length > 0")
    key = TILE[:3]
    crowded = dealt.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    parted = dealt.join(crowded, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    parted = parted.withColumn("part", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    met = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiled = met.select("word", "n", *key, "own", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    ordered = tiled.repartition(*TILE).sortWithinPartitions(*TILE)
    found = map_frames(ordered, _tiles, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``, the end of the chain of ``form``s that starts at each ``word``.

    Each round doubles the distance looked ahead, so few rounds follow any chain.
    """
    ahead = checkpointed(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            break
        ahead = checkpointed(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(words: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The distinct words of ``words`` (one row per occurrence) with the more usual spelling that each is a variant of.

    Words count if they have ``least_length`` characters and occur
    ``least_count`` times. ``n`` is a word's count and ``n_near`` how many
    others are one edit away. Its ``form`` is the most frequent of those (ties:
    the first in code-point order) if that occurs ``ratio`` times as often, and
    ``form_n`` is the form's count; both are null otherwise. ``root`` is where
    the forms of forms end, or the word itself. Null words don't count, and an
    empty table gives an empty result. ``ratio`` must exceed 1.
    """
    found = words.select(F.col(f"`{word}`").alias("word")).where(F.length("word") >= least_length)
    counted = checkpointed(found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    usual = F.col("near_n") >= ratio * F.col("n")
    formed = checkpointed(counted.join(nearest_spellings(counted), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")
    ))
    return with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
