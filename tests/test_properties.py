"""Properties checked on generated inputs (Hypothesis), a batch per Spark job."""

import json
import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

import brute_force as B
from tidings.functions.envelope import is_single_object
from tidings.functions.text import tokens
from tidings.operators.articles import explode_articles
from tidings.operators.replies import reply_facts
from tidings.operators.sentiment import score_linear

SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**12, 10**12),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=12),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(st.text(max_size=6), inner, max_size=4)),
    max_leaves=12,
)
objects = st.dictionaries(st.text(max_size=6), values, max_size=5)
spaces = st.text(alphabet=" \t\r\n", max_size=3)
junk = st.sampled_from(["", "", "", " x", "{}", ",0]", "],[{}", '"}"', " 1}", "}", "]", "{", "\"", "nul"])


@st.composite
def bodies(draw):
    obj = draw(objects)
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 2])), ensure_ascii=draw(st.booleans()))
    if draw(st.integers(0, 5)) == 0:
        text = text[: draw(st.integers(0, len(text)))]
    return draw(spaces) + text + draw(spaces) + draw(junk)


@SETTINGS
@given(st.lists(bodies(), min_size=20, max_size=40))
def test_single_object_matches_strict_json(spark, batch):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(batch)], "i int, body string")
    got = {r.i: r.ok for r in df.select("i", is_single_object("body").alias("ok")).collect()}
    for i, b in enumerate(batch):
        assert got[i] == (B.parse_object(b) is not None), b


ALPHABET = "abcXYZ019 _-'’.,;:!?()\"/\\\t\néÉüÜßøÆçñ€½²😀"


@SETTINGS
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=20, max_size=40))
def test_tokens_match_letters_and_digits(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.toks for r in df.select("i", tokens("t").alias("toks")).collect()}
    pattern = re.compile(r"[^\W_]+")
    for i, t in enumerate(texts):
        assert got[i] == pattern.findall(t.lower()), t


words = st.sampled_from(["good", "bad", "Harbour", "port", "talks", "x", "1", "Été", "zürich"])


@SETTINGS
@given(st.lists(st.lists(words, max_size=6).map(" ".join), min_size=10, max_size=30), st.integers(1, 9))
def test_scores_ignore_case_and_partitioning(spark, titles, parts):
    weights = spark.createDataFrame([("good", 700), ("bad", -800), ("harbour", 100), ("été", -50)], "token string, weight int")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i long, title string")
    base = {tuple(r) for r in score_linear(df, "title", weights, keep_margin=True).collect()}
    upper = df.withColumn("title", F.upper("title")).repartition(parts)
    shouted = {(r.i, r.z, r.title_sentiment, r.title_sentiment_grade)
               for r in score_linear(upper, "title", weights, keep_margin=True).collect()}
    assert {(i, z, s, g) for i, _, z, s, g in base} == shouted
    assert len(base) == len(titles)


@SETTINGS
@given(st.lists(st.lists(st.one_of(objects, st.integers()), max_size=6), min_size=5, max_size=15))
def test_exploded_rows_equal_array_sizes(spark, arrays):
    rows = [(i, "F", "T", None, 1, "u", 200, None, None, json.dumps({"status": "ok", "articles": a}))
            for i, a in enumerate(arrays)]
    df = spark.createDataFrame(
        rows, "reply_id long, feed string, topic string, date date, page int, request_url string, "
              "http_status int, link_next string, received_at timestamp, body string")
    exploded = explode_articles(reply_facts(df))
    assert exploded.count() == sum(len(a) for a in arrays)
    objects_seen = exploded.where("is_object").count()
    assert objects_seen == sum(isinstance(x, dict) for a in arrays for x in a)
