"""Each operator against a plain version of its rule, on texts and vectors made up for the test."""

import hashlib
import os
import random
import time
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from tidings.llm import context_tree, embedding_groups, line_dedup, nearest_vectors, passage_dedup, sequence_packing, simhash_groups, toxicity, url_reputation
from tidings.llm.common import checkpointed

SCHEMA = "doc_id long, text string, removed string, id long"  # the last two clash with names used inside


def words(rng, n):
    return " ".join("".join(rng.choice("aeiourstlnm") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [words(rng, rng.randint(5, 120)) for _ in range(40)]
    passage = words(rng, 70)
    made += [f"{words(rng, 9)} {passage} {words(rng, 12)}" for _ in range(5)] + [passage, made[0], made[0], made[1] + " é"]
    return [*made, None, "", "  ", "one", "é" * 300, "ab" * 400, "line\n" + made[2] + "\nline\n\n" + words(rng, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "one", None, None)]
    return checkpointed(spark.createDataFrame(rows, SCHEMA))


def test_passages(docs, texts):
    data = [(t or "").encode() for t in texts] + [b"one"]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    expected = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append(np.frombuffer(d, np.uint8)[~gone].tobytes().decode(errors="ignore"))
    got = passage_dedup.without_repeated_passages(docs)
    assert got.columns == docs.columns
    assert sorted(r.text or "" for r in got.collect()) == sorted(expected)


def test_no_task_merges_all_surroundings_of_a_common_passage(spark, monkeypatch):
    rng = random.Random(8)
    passage = words(rng, 60)[:230]
    made = [f"{words(rng, 40)} {passage} {words(rng, 40)}" for _ in range(300)] + [words(rng, 90)] * 2
    docs = checkpointed(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    expected = sorted(passage_dedup.without_repeated_passages(docs).collect())
    merge = passage_dedup._merge

    def small_merge(group):
        assert sum(map(len, group["facts"])) // 32 <= 200
        return merge(group)

    monkeypatch.setattr(passage_dedup, "_merge", small_merge)
    monkeypatch.setattr(passage_dedup, "PER_GROUP", 100)
    assert sorted(passage_dedup.without_repeated_passages(docs).collect()) == expected
    assert not any(passage in r.text for r in expected) and expected[-1].text == ""


def test_simhash_groups(docs, texts):
    def plain(text):
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.group_near_duplicates(docs).collect() if r.doc_id is not None}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert simhash_groups.drop_near_duplicates(docs).count() == len(set(group))


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_fingerprint_links_reach_all_close_pairs(spark, radius):
    rng = random.Random(radius)
    starts = [rng.getrandbits(64) for _ in range(20)]
    made = sorted({x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for x in starts for _ in range(12)})
    near = {(a, b) for a, b in combinations(made, 2) if (a ^ b).bit_count() <= radius}
    signed = {x - (x >> 63 << 64): x for x in made}
    links = simhash_groups.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "f long"), "f", radius).collect()
    found = {tuple(sorted((signed[r.a], signed[r.b]))) for r in links}
    assert found <= near

    def groups(pairs):
        of = {x: x for x in made}
        for a, b in pairs:
            low, high = sorted((of[a], of[b]))
            of = {x: low if g == high else g for x, g in of.items()}
        return of

    assert groups(found) == groups(near)


def test_stages_keep_columns_named_like_their_own(spark, texts):
    names = ["_row", "_removed", "_spans", "_text", "_toxicity", "_1"]
    rows = [(i, t, *[f"{c} {i}" for c in names]) for i, t in enumerate(texts)]
    docs = checkpointed(spark.createDataFrame(rows, ["doc_id", "text", *names]))
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    for stage in (line_dedup.without_repeated_lines, simhash_groups.drop_near_duplicates, passage_dedup.without_repeated_passages, lambda d: toxicity.drop_toxic(d, labels)):
        result = stage(docs)
        kept = result.collect()
        assert result.columns == docs.columns and kept
        assert all(r[c] == f"{c} {r.doc_id}" for r in kept for c in names)


def test_masks_cover_every_pair():
    masks = simhash_groups.covering_masks(2)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a, b in combinations(range(64), 2))


def test_lines(docs, texts):
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    lines = [line for r in got.collect() for line in (r.text or "").split("\n") if line.strip()]
    assert len(lines) == len(set(lines))
    assert {"one", "line"} <= set(lines)


def kept_lines(spark, lines):
    docs = checkpointed(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id long, text string").coalesce(1))
    return [r.text for r in line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()]


def test_lines_that_differ_in_their_last_character(spark):
    made = ["alpha bravo delta eagle fancy glide honey ivory joker knife lemon mango", "q" + "".join(map(str, range(100, 140))), "去年港口的貨運量比前年增加了百分之五而且今年還會再增加一些。"]
    assert kept_lines(spark, [x for line in made for x in (line, line[:-1] + "x", line[:-1])]) == [x for line in made for x in (line, "", "")]


def jaccard(a, b):
    a, b = ({x[i : i + 12] for i in range(max(1, len(x) - 11))} for x in (a, b))
    return len(a & b) / len(a | b)


def test_lines_linked_by_a_line_between_them(spark):
    """Made-up families in which each line resembles the next one only; whichever leads, one line is left."""
    rng, chains = random.Random(3), []
    for _ in range(60):
        start, end = (words(rng, 12)[:28].ljust(28, "z") for _ in range(2))
        body = words(rng, 60)[:200]
        chains.append([start + body, body, body + end])
        assert jaccard(*chains[-1][:2]) >= 0.8 <= jaccard(*chains[-1][1:]) and jaccard(*chains[-1][::2]) < 0.8
    kept = kept_lines(spark, [line for chain in chains for line in chain])
    assert sum(map(bool, kept)) <= 63  # about 1 link in 50 has no common band


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = sequence_packing.word_tokenizer()
    encode = Tokenizer.from_file(path).encode
    rows = sequence_packing.pack_documents(docs, path, size=256).collect()
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(k // 256, k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())) for k in range(0, len(ids), 256)]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.05 * -(-sum(r.length for r in rows) // 256)


def test_context_tree(docs, texts):
    rows = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("doc_id") < 30, depth=3).collect()}
    assert len(rows) == len(texts) + 1 and all(r.score < 0 for r in rows.values())
    assert rows[0].bits_per_byte < rows[30].bits_per_byte < 4  # the second holds words that the model never met


def test_long_blocks_take_little_memory():
    """Made-up texts of 6 MB: what is held beside them doesn't grow with the block."""
    rng = random.Random(5)
    block = pd.DataFrame({"block": 0, "doc_id": range(600), "trains": True, "text": [" ".join(rng.choices(["harbour", "quay", "tide", "pilot"], k=1700)) for _ in range(600)]})
    tracemalloc.start()
    listed = context_tree._listed(5)(block)
    counted = pd.DataFrame({"kind": np.repeat(listed["kind"], listed["keys"].map(len)), "key": np.concatenate(listed["keys"].tolist()), "value": 1.0})
    scored = context_tree._scored(5, 600, 1_020_600, 5)(block, counted)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scored) == 600 and peak < 60e6


def test_stored_steps_leave_no_shuffle_files(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    before = files()
    stored = checkpointed(spark.range(1000).repartition(7, "id"))
    for _ in range(50):  # they are removed in the background
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before and stored.count() == 1000


def test_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    keys = np.sort(np.concatenate([97 << 16 | 98 << 8 | np.arange(256), 97 << 16 | 99 << 8 | np.arange(256)]))
    counts = rng.integers(0, 3, 512) * rng.integers(0, 2, 512)
    p = np.prod([x[0] for x in context_tree.mixed(keys, counts, 2, 1)], axis=0)
    assert np.allclose([p[:256].sum(), p[256:].sum()], 1)


def test_nearest_and_similar_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 32))
    x[100:130] = x[0] + 0.05 * rng.normal(size=(30, 32))
    x[200:210] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 32), (602, [float("nan")] * 32), (603, [None] * 32)]
    vectors = checkpointed(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    found = {(r.query_id, r.vec_id) for r in nearest_vectors.nearest(vectors, F.col("vec_id") % 20 == 0).collect()}
    np.fill_diagonal(cosine, -2)
    wanted = {(q, int(i)) for q in range(0, 600, 20) for i in np.lexsort((np.arange(600), -cosine[q].round(12)))[:5]}
    assert len(found & wanted) >= 0.9 * len(wanted)
    links = {r.vec_id: r.n_links for r in embedding_groups.group_similar_vectors(vectors).collect()}
    assert np.mean([links[i] == (cosine[i] >= 0.95).sum() for i in range(600)]) >= 0.9
    assert not any(links[i] for i in range(600, 604))


def test_toxicity(spark):
    rng = random.Random(8)
    plain = words(rng, 200).split()

    def text():
        return " ".join(rng.choices(plain, k=20))

    bad = [f"{text()} {rng.choice(('zqidiot', 'xqscum', 'zqscum'))} {text()}" for _ in range(200)]
    good = [f"{text()} {text()}" for _ in range(600)]
    docs = checkpointed(spark.createDataFrame(list(enumerate([*bad, *good, None, ""])), "doc_id long, text string"))
    labels = docs.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("toxic"))
    models = toxicity.learn(docs.where("doc_id % 2 = 0"), labels)
    rows = [r for r in toxicity.with_score(docs, models).collect() if r.doc_id % 2]
    toxic, others = ([r.score for r in rows if (r.doc_id < 200) == t] for t in (True, False))
    assert np.mean([a > b for a in toxic for b in others]) > 0.9
    assert toxicity.drop_toxic(docs.where("false"), labels).count() == 0


def test_toxicity_of_few_short_texts(spark):
    """Ten made-up texts of two words, none of which follows three others."""
    docs = checkpointed(spark.createDataFrame([(i, f"w{i} v{i}" if i < 8 else "same pair") for i in range(10)], "doc_id long, text string"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = [r.score for r in toxicity.with_score(docs, toxicity.learn(docs, labels)).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)


def test_url_verdicts(spark):
    urls = ["http://A.Example.org/es/1", "http://example.org/en/12?x", "https://b.org/", "http://c.com/fr/", "http://c.com/de/x#y", "http://myorg/", "http://b.org", None, "nothing"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(5, 1)], "page_id long, good int")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_reputation.judge_pages(pages, outcomes).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("example.org", "/en/12", "example.org/en/1"), 2: ("b.org", "/", "org/"),
        3: ("c.com", "/fr/", "com/fr/"), 4: ("c.com", "/de/x", "com/de/"), 5: ("myorg", "/", None), 6: ("b.org", "", None), 7: ("", "", None), 8: ("", "", None),
    }


def test_empty_table(spark):
    none = checkpointed(spark.createDataFrame([], SCHEMA))
    for work in (passage_dedup.without_repeated_passages, line_dedup.without_repeated_lines, simhash_groups.drop_near_duplicates):
        assert work(none).count() == 0
    assert sequence_packing.pack_documents(none, sequence_packing.word_tokenizer()).count() == 0
    assert context_tree.score_texts(none, F.lit(True)).count() == 0
    assert hashlib.sha256(b"").hexdigest() == hashlib.sha256(passage_dedup._left(None, None)[0]).hexdigest()


def test_similar_lines_against_all_pairs(spark):
    """Made-up families of lines with a few changed characters, next to lines that share a template but aren't similar."""
    rng = random.Random(9)
    made = []
    for _ in range(60):
        line = words(rng, 30)
        for _ in range(rng.randint(1, 6)):
            made.append(line)
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice("xyz") + line[at + 1 :]
    made += ["the port authority of the northern district has announced today that " + words(rng, 14) for _ in range(300)]
    made = list(dict.fromkeys(made))
    group = list(range(len(made)))
    for a, b in combinations(range(len(made)), 2):
        if jaccard(made[a], made[b]) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    repeats = {i for i, g in enumerate(group) if g != i}
    removed = {i for i, line in enumerate(kept_lines(spark, made)) if not line}
    assert removed <= repeats and len(removed) >= 0.97 * len(repeats) and len(repeats) > 80


def test_min_hashes_are_those_of_all_shingles(spark):
    lines = ["a", "short line", "twelve chars", "thirteen char", "Überfahrt über die Förde 🚢 um acht", "x" * 50, "the harbour master counts the boats", "é🚢"]
    found = spark.createDataFrame(list(enumerate(lines)), "i int, line string").select("i", line_dedup.shingles(F.col("line")).alias("s")).collect()
    shingles = {r.i: r.s for r in found}
    count = line_dedup.BANDS * line_dedup.PER_BAND
    points = [i * 2**32 // count - 2**31 + 12345 for i in range(count)]
    assert line_dedup.min_hashes(lines).tolist() == [[min(x ^ p for x in shingles[i]) for p in points] for i in range(len(lines))]
    assert line_dedup.min_hashes(lines[:2]).tolist() == line_dedup.min_hashes(lines).tolist()[:2]


def test_comparisons_grow_with_the_lines(spark):
    """Lines that share a band but are unlike each other: ten times the lines give about ten times the pairs."""
    def pairs(n):
        members = spark.range(n).select("id", F.lit(100).alias("size"), F.lit(1).cast("long").alias("key"), F.xxhash64("id").alias("next"), F.xxhash64("id").alias("after"))
        return line_dedup._neighbours(members, 0.8).count()

    assert pairs(20_000) <= 11 * pairs(2_000) <= 11 * 8 * 2_000


@pytest.mark.parametrize("crowd", [1000, 50])
def test_similar_lines_far_apart_in_a_crowded_band(spark, monkeypatch, crowd):
    """Made-up lines in one band, whose order says nothing: each meets its only similar line wherever that lies."""
    monkeypatch.setattr(line_dedup, "CROWD", crowd, raising=False)
    rng = random.Random(11)
    made = [f"the port authority of the district has announced {words(rng, 20)}" for _ in range(150)]
    made += [line[:-3] + "xyz" for line in made]
    lines = spark.createDataFrame(list(enumerate(made)), "id long, line string")
    lines = checkpointed(lines.withColumn("size", F.size(line_dedup.shingles(F.col("line")))))
    members = lines.select("id", "size", F.lit(1).cast("long").alias("key"), F.xxhash64("id").alias("next"), F.xxhash64("id").alias("after"))
    assert {tuple(r) for r in line_dedup._groups(members, lines, 0.8).collect()} == {(i + 150, i) for i in range(150)}


def test_copies_unlike_each_other_are_told_apart_without_their_texts(spark, monkeypatch):
    """Made-up copies of one line in one band: lightly changed ones are similar, heavily changed ones only to their twins."""
    monkeypatch.setattr(line_dedup, "CROWD", 50)
    rng = random.Random(5)
    line = words(rng, 80).split(" ")

    def copy(changes):
        at = set(rng.sample(range(80), changes))
        return " ".join(words(rng, 1) if i in at else w for i, w in enumerate(line))

    made = [copy(2) for _ in range(120)]
    for _ in range(20):
        heavy = copy(14)
        made += [heavy, heavy[:-3] + "xyz"]
    group = list(range(len(made)))
    for a, b in combinations(range(len(made)), 2):
        if jaccard(made[a], made[b]) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    compared, alike = [], line_dedup._alike

    def counted(pairs, lines, least):
        pairs = checkpointed(pairs)
        compared.append(pairs.count())
        return alike(pairs, lines, least)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    lines = spark.createDataFrame(list(enumerate(made)), "id long, line string")
    lines = checkpointed(lines.withColumn("size", F.size(line_dedup.shingles(F.col("line")))))
    members = lines.select("id", "size", F.lit(1).cast("long").alias("key"), F.xxhash64("id").alias("next"), F.xxhash64("id").alias("after"))
    assert {tuple(r) for r in line_dedup._groups(members, lines, 0.8).collect()} == {(i, g) for i, g in enumerate(group) if g != i}
    assert sum(compared) <= 20 * len(made)
