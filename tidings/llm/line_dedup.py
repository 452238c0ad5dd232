"""Removal of repeated and nearly repeated lines, by MinHash over character shingles.

A line's shingles are its runs of 12 characters, one from each character on.
Its signature has six bands of three min-hashes each. Two lines with a Jaccard similarity of 0.8
share a band with a probability of 98.6 %.

Equal lines count once. Lines that share a band are not all paired: they are
sorted by the bands that come next, so that lines with more in common lie
together, and each is compared exactly with the few lines after it. The sorting
is spread by ranges, however many lines share a band, and the number of
comparisons grows with the number of lines. In each of the six bands the order
is another, so lines that one order parts meet in others. Most similar lines are
next to each other; those further apart are compared only if no other links join
them yet.

Where a band has more lines than that and they are still in several groups, lines
of different groups are compared wherever they lie, unless a bound shows that they
can't be similar. So the groups are exactly those of all similar lines that share
a band. A distributed union-find gives the components of the links, and each keeps
its first line in table order.

Lines are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidings.llm.common import ROW, checkpointed, connected_components, keeps_columns, map_frames, numbered, table

SHINGLE = 12
BANDS, PER_BAND = 6, 3
#: How many of the lines that follow in a band's order a line is compared with at first.
AHEAD = 8
#: In bands with up to so many lines outside their largest group, these are compared with all others.
CROWD = 1000
#: Lines whose shingles are hashed together, few enough for a processor's cache.
TOGETHER = 200
#: 64-bit words that a line's shingles are folded into.
WORDS = 16
#: Up to so many lines to look for, 8 bytes each, their hashes are broadcast.
FEW_LINES = 1_000_000


def shingles(line: Column) -> Column:
    """The distinct 32-bit hashes of a line's shingles; a shorter line is one shingle."""
    width = 4 * SHINGLE  # in UTF-32 each character has four bytes, so none is searched for

    def hashes(coded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(coded) - width + 1, F.lit(1)), F.lit(4))
        return F.transform(starts, lambda i: F.hash(F.substring(coded, i, F.lit(width))))

    return F.array_distinct(F.get(F.transform(F.array(F.encode(line, "UTF-32")), hashes), F.lit(0)))


def _lines(rows: DataFrame, *more: str) -> DataFrame:
    """``_row``, ``at`` (from 0), ``line`` and its hash ``id`` for every line that isn't blank."""
    lines = rows.select(ROW, F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(r"\S"))
    return lines.select(ROW, "at", F.xxhash64("line").alias("id"), *more)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint32(bits) | x >> np.uint32(32 - bits)


def _murmur(characters: list[np.ndarray]) -> np.ndarray:
    """Spark's ``hash`` of many equally long strings in UTF-32, given their first characters, their second ones and so on."""
    h = np.full(len(characters[0]), 42, np.uint32)
    for k in characters:
        h = _turned(h ^ k, 13) * np.uint32(5) + np.uint32(0xE6546B64)
    h ^= np.uint32(4 * len(characters))
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return h ^ h >> np.uint32(16)


def min_hashes(lines: list[str]) -> np.ndarray:
    """For each line (none empty) its min-hashes: the shingle hashes nearest to fixed points, by exclusive or."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    begins = np.cumsum(sizes) - sizes
    coded = np.frombuffer("".join(lines).encode("utf-32-be"), np.uint32)
    coded = _turned(coded * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
    points = [np.int32(i * 2**32 // (BANDS * PER_BAND) - 2**31 + 12345) for i in range(BANDS * PER_BAND)]
    out = np.empty((len(lines), len(points)), np.int32)
    for n in np.unique(sizes[sizes < SHINGLE]):  # a short line is one shingle
        which = np.flatnonzero(sizes == n)
        out[which] = _murmur([coded[begins[which] + j] for j in range(n)]).view(np.int32)[:, None] ^ np.array(points)
    long = np.flatnonzero(sizes >= SHINGLE)
    if len(long):
        starts = len(coded) - SHINGLE + 1
        hashes = np.append(_murmur([coded[j : j + starts] for j in range(SHINGLE)]).view(np.int32), np.int32(0))
        # Every other range is a line's; those between start in one line and end in the next.
        ranges = np.stack([begins[long], begins[long] + sizes[long] - SHINGLE + 1], axis=1).ravel()
        for i, point in enumerate(points):
            out[long, i] = np.minimum.reduceat(hashes ^ point, ranges)[::2]
    return out


def _signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        lines = frame["line"].tolist()
        hashes = [min_hashes(lines[i : i + TOGETHER]) for i in range(0, len(lines), TOGETHER)]
        if hashes:
            signed = pd.DataFrame(np.concatenate(hashes), columns=[f"m{i}" for i in range(BANDS * PER_BAND)])
            yield pd.concat([frame[[ROW, "id"]].reset_index(drop=True), signed], axis=1)


def line_kinds(rows: DataFrame) -> DataFrame:
    """Each different line once: its hash ``id``, how often (``n``) and where ``first`` it occurs, and its band keys ``k0`` to ``k5``."""
    schema = ", ".join([f"{ROW} long, id long", *[f"m{i} int" for i in range(BANDS * PER_BAND)]])
    signed = map_frames(_lines(rows, "line").select(ROW, "id", "line"), _signed, schema)
    keys = [F.xxhash64(F.lit(i), *[f"m{i * PER_BAND + j}" for j in range(PER_BAND)]).alias(f"k{i}") for i in range(BANDS)]
    # Equal lines have equal keys.
    return signed.select(ROW, "id", *keys).groupBy("id").agg(F.count("*").alias("n"), F.min(ROW).alias("first"), *[F.min(f"k{i}").alias(f"k{i}") for i in range(BANDS)])


def _neighbours(members: DataFrame, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of lines that share a band and lie near each other in its order, and at which least ``step``.

    Bands without ``next`` stay together, others may be spread over several tasks.
    """
    order = ["key", "next", "after", "id"]
    chunks = members.repartitionByRange(*order[:3], F.when(F.col("next").isNotNull(), F.col("id"))).withColumn("chunk", F.spark_partition_id())
    along = Window.partitionBy("chunk").orderBy(*order)
    line = F.struct("key", "id", "size")
    seen = chunks.select(line.alias("l"), F.array(*[F.lead(line, i).over(along) for i in range(1, AHEAD + 1)]).alias("ahead"))
    met = seen.select("l.*", F.posexplode("ahead").alias("step", "o")).withColumn("step", F.col("step") + 1)
    close = F.least("size", "o.size") >= least * F.greatest("size", "o.size")
    pairs = met.where((F.col("o.key") == F.col("key")) & close).select(F.least("id", "o.id").alias("a"), F.greatest("id", "o.id").alias("b"), "step")
    return pairs.groupBy("a", "b").agg(F.min("step").alias("step"))


def _folded(lines: DataFrame) -> DataFrame:
    """``id``, ``size`` and the shingles of each line folded by exclusive or into the bits of ``w0``, ``w1``, ..."""
    word, bit = F.col("shingle").bitwiseAND(WORDS - 1), F.expr("shiftleft(1L, shiftrightunsigned(shingle, 8) & 63)")
    folds = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(WORDS)]
    return lines.select("id", "size", F.explode(shingles(F.col("line"))).alias("shingle")).groupBy("id", "size").agg(*folds)


def _may_match(least: float) -> Column:
    """Whether the folded lines ``a`` and ``b`` can be similar: they differ in at least as many shingles as bits."""
    differ = sum((F.bit_count(F.col(f"a.w{i}").bitwiseXOR(F.col(f"b.w{i}"))) for i in range(1, WORDS)), F.bit_count(F.col("a.w0").bitwiseXOR(F.col("b.w0"))))
    return differ <= (F.col("a.size") + F.col("b.size")) * ((1 - least) / (1 + least)) + 1e-6


def _likely(pairs: DataFrame, folded: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose lines can be similar, found without their texts."""
    a, b = folded.alias("a"), folded.alias("b")
    met = pairs.alias("p").join(a, F.col("p.a") == F.col("a.id")).join(b, (F.col("p.b") == F.col("b.id")) & _may_match(least))
    return met.select("p.*")


def _alike(pairs: DataFrame, lines: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose lines have a Jaccard similarity of ``least``."""
    met = pairs.join(lines.toDF("a", "x", "m"), "a").join(lines.toDF("b", "y", "n"), "b")
    both = F.size(F.array_intersect(shingles(F.col("x")), shingles(F.col("y"))))
    counted = checkpointed(met.select("a", "b", both.alias("both"), (F.col("m") + F.col("n")).alias("total")))
    return counted.where(F.col("both") >= least * (F.col("total") - F.col("both"))).select("a", "b")


def _rarest(lines: DataFrame, least: float) -> DataFrame:
    """``id`` and ``shingle``: the rarest shingles of each line, one of which it shares with any similar line.

    A line with ``size`` shingles shares ``least * size`` or more with a similar one. So, in any
    common order of the shingles, the two have one of their first ``size - least * size + 1`` in common.
    """
    held = checkpointed(lines.select("id", "size", F.explode(shingles(F.col("line"))).alias("shingle")))
    counted = held.join(held.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    ranked = counted.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("s"))
    first = (F.col("size") - F.ceil(least * F.col("size") - 1e-6) + 1).cast("int")
    return ranked.select("id", F.explode(F.slice("s", 1, first)).alias("s")).where("s.n > 1").select("id", "s.shingle")


def _apart(members: DataFrame, groups: DataFrame, lines: DataFrame, folded: DataFrame, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) of lines of different groups that share a band with ``next``, among them all similar ones.

    Lines outside a band's largest group meet all others, so lines of one large group aren't paired.
    The others are dealt into parts of about ``CROWD`` lines, each of which may go to another task.
    Where more than ``CROWD`` lines are outside, only those meet that share one of their rarest shingles.
    """
    parted = members.where("next is not null").select("id", "key").join(groups.toDF("id", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    sizes = parted.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key")
    bands = sizes.agg(F.sum("n").alias("n"), F.max(F.struct("n", "part")).alias("most")).select("key", "n", (F.col("n") - F.col("most.n")).alias("others"), F.col("most.part").alias("main"))
    left = checkpointed(parted.join(bands.where("others > 0"), "key"))
    few, crowds = left.where(F.col("others") <= CROWD), left.where(F.col("others") > CROWD)
    parts = F.ceil(F.col("n") / CROWD)
    dealt = few.select("id", "key", "part", "main", F.pmod(F.xxhash64("id"), parts).alias("place"))
    outside = few.where("part != main").select("id", "key", "part", "main", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("place"))
    rare = crowds.join(_rarest(lines.join(crowds.select("id").distinct(), "id"), least), "id").select("id", "key", "part", F.col("shingle").cast("long").alias("place"))
    largest = rare.groupBy("key", "place", "part").agg(F.count("*").alias("n")).groupBy("key", "place").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    rare = checkpointed(rare.join(largest, ["key", "place"]).select(*dealt.columns))
    row = F.struct("id", "part", "size", *[f"w{i}" for i in range(WORDS)])
    a = outside.union(rare.where("part != main")).join(folded, "id").select("key", "place", "main", row.alias("a"))
    b = dealt.union(rare).join(folded, "id").select("key", "place", row.alias("b"))
    once = (F.col("b.part") == F.col("main")) | (F.col("a.part") < F.col("b.part"))
    pairs = a.join(b, ["key", "place"]).where((F.col("a.part") != F.col("b.part")) & once & _may_match(least))
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _groups(members: DataFrame, lines: DataFrame, least: float) -> DataFrame:
    """The components of similar lines among the ``members`` of bands."""
    folded = checkpointed(_folded(lines))
    pairs = checkpointed(_likely(_neighbours(members, least), folded, least))
    groups = connected_components(_alike(pairs.where("step = 1").select("a", "b"), lines, least))

    def group(node: str) -> DataFrame:
        return groups.toDF(node, f"{node}_group")

    labelled = pairs.where("step > 1").join(group("a"), "a", "left").join(group("b"), "b", "left")
    apart = labelled.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")
    groups = connected_components(groups.toDF("a", "b").union(_alike(apart, lines, least)))
    further = _alike(_apart(members, groups, lines, folded, least), lines, least)
    return groups if further.isEmpty() else connected_components(groups.toDF("a", "b").union(further))


def repeated_lines(rows: DataFrame, least: float = 0.8) -> DataFrame:
    """``_row`` and ``_removed``, the sorted numbers (from 0) of its lines that go; rows that keep all have none.

    ``rows`` is a stored table with numbered rows. Blank lines always stay.
    """
    keys = [f"k{i}" for i in range(BANDS)]
    kinds = checkpointed(line_kinds(rows))
    following = [F.struct(*[F.col(keys[(i + j) % BANDS]).alias(c) for j, c in enumerate(("key", "next", "after"))]) for i in range(BANDS)]
    bands = kinds.select("id", F.explode(F.array(*following)).alias("k")).select("id", "k.*")
    shared = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # In a band of few lines each is compared with all others, so their order doesn't matter.
    places = [F.when(F.col("n") > AHEAD + 1, F.col(c)).alias(c) for c in ("next", "after")]
    members = checkpointed(bands.join(shared, "key").select("id", "key", *places))
    wanted = checkpointed(members.select("id").distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= FEW_LINES else wanted
    texts = _lines(rows, "line").join(wanted, "id").groupBy("id").agg(F.first("line").alias("line"))
    texts = checkpointed(texts.select("id", "line", F.size(shingles(F.col("line"))).alias("size")))
    groups = _groups(members.join(texts.select("id", "size"), "id"), texts, least)
    again = kinds.select("id", "n", "first").join(groups.withColumnRenamed("node", "id"), "id", "left")
    # A group's smallest line isn't among the nodes that hang on it.
    tops = groups.select(F.col("component").alias("id")).distinct().withColumn("top", F.lit(True))
    again = again.join(tops, "id", "left").where("n > 1 or component is not null or top").select("id", "first", F.coalesce("component", "id").alias("group"))
    keepers = again.groupBy("group").agg(F.min("first").alias("keeper"))
    known = again.join(keepers, "group").select("id", "group", "keeper")
    found = _lines(rows).join(known, "id").groupBy(ROW, "group", "keeper").agg(F.collect_list("at").alias("ats"))
    gone = F.when(F.col(ROW) == F.col("keeper"), F.array_remove("ats", F.array_min("ats"))).otherwise(F.col("ats"))
    return found.select(ROW, gone.alias("gone")).groupBy(ROW).agg(F.array_sort(F.flatten(F.collect_list("gone"))).alias("_removed")).where(F.size("_removed") > 0)


@keeps_columns
def without_repeated_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` (a stored table) with each group of similar lines reduced to its first one.

    All rows and columns stay; a text whose lines all go becomes empty, a null
    text stays null.
    """
    rows = numbered(docs)
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    joined = rows.join(repeated_lines(rows, least), ROW, "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of its lines, and which of them repeat a line kept elsewhere."""
    rows = numbered(table(spark, folder, "documents").select("doc_id", "text"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    removed = F.coalesce("_removed", F.array().cast("array<int>"))
    joined = rows.select(ROW, "doc_id", n_lines.alias("n_lines")).join(repeated_lines(rows), ROW, "left")
    return joined.select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))
