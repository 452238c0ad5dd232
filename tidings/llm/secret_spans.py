"""Finding secrets in texts: known shapes, and random strings by token efficiency.

A vocabulary of byte pairs merges what people write into long tokens, several
characters each. Random strings hold few known pairs, so they take nearly a
token for every character or two. Strings without spaces that fall below a
ratio of characters per token are reported, unless they are digests, UUIDs or
plain numbers, which look random but are no secrets. Assigned passwords,
access keys and long hexadecimal strings are found by their shape, whatever
their ratio.
"""

from __future__ import annotations

import base64
import os
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidings.llm.common import batch_function, per_process, table

#: The kinds of spans, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "random"]

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Where all but assignments lie: unbroken runs of the characters that keys and their encodings use.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal; UUIDs; numbers, dates and phone numbers.
KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)",
    re.IGNORECASE,
)
#: Random letters and digits reach 1.6 characters a token, prose of any language more than 2.
LEAST_RATIO = 1.75

#: How the vocabulary splits text before merging pairs.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoding(vocabulary: str):
    def load():
        import tiktoken

        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    return per_process("encoding_" + re.sub(r"\W", "_", vocabulary), load)


def spans_of(text: str | None, encoding, least_ratio: float = LEAST_RATIO) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets in ``text``, in order; offsets count code points."""
    if not text:
        return []
    found, lowered = [], text.lower()
    if any(word in lowered for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    assigned = found[:]
    for run in RUN.finditer(text):
        start, end = run.span()
        shaped = [(m.start(), kind, m.end()) for kind, shape in ((1, ACCESS_KEY), (2, HEX)) for m in shape.finditer(text, start, end)]
        found += shaped
        covered = any(a <= start and end <= b for a, _, b in assigned + shaped)
        if not covered and not KNOWN.fullmatch(run[0]) and end - start < least_ratio * len(encoding.encode_ordinary(run[0])):
            found.append((start, 3, end))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def find_secrets(df: DataFrame, vocabulary: str, text: str = "text", name: str = "secrets", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``df`` with the secrets of ``text`` in ``name``: an array of ``kind``, ``start`` and ``end``.

    A null or empty text has none; an empty table gives an empty result.
    ``vocabulary`` is the path of a file of tiktoken ranks that all workers can read.
    """

    def find(texts: pd.Series) -> pd.Series:
        encoding = _encoding(vocabulary)
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t, encoding, least_ratio)] for t in texts], dtype=object)

    return df.withColumn(name, batch_function(find, "array<struct<kind: string, start: int, end: int>>")(F.col(f"`{text}`")))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each known shape, a digest of those spans, and all spans."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    shaped = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(shaped).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
