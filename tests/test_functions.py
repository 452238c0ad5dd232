"""Column functions on small hand-made rows, including awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from tidings.functions import envelope as E
from tidings.functions.text import form_encode, is_blank, is_searchable_topic, tokens, topic_terms
from tidings.functions.times import parse_calendar_date, parse_instant, utc_day


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_single_object(spark):
    cases = {
        '{"status":"ok","articles":[]}': True,
        '  \n{\n  "status": "ok"\n}\r\n ': True,
        '{"a":"}{ \\" ]"}': True,
        '{"status":"ok"} x': False,
        '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False,
        '{"a":1}],[{}': False,
        '{"a":1},0]': False,
        '{"a":1} "x}"': False,
        '{"a":1} 1}': False,
        '{"status":"ok","articles":[{"title":"cut': False,
        '[{"a":1}]': False,
        '"text"': False,
        "<html><body>502</body></html>": False,
        "": False,
        None: False,
    }
    df = one_col(spark, list(cases)).select("x", E.is_single_object("x").alias("ok"))
    assert {r.x: r.ok for r in df.collect()} == cases


def test_typed_fields(spark):
    body = '{"status":"ok","totalResults":3,"articles":[{"title":"A","author":7,"source":{"id":null,"name":"N"}},5]}'
    bad = '{"status":1,"totalResults":1.5,"articles":{}}'
    df = one_col(spark, [body, bad]).select(
        E.string_field(E.parse_body("x"), "$.status").alias("s"),
        E.integer_field(E.parse_body("x"), "$.totalResults").alias("t"),
        F.size(E.array_field(E.parse_body("x"), "$.articles")).alias("n"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0] == ("ok", 3, 2)
    assert got[1][:2] == (None, None)
    arts = one_col(spark, [body]).select(F.posexplode(E.array_field(E.parse_body("x"), "$.articles")))
    rows = arts.select(
        "pos", E.is_object("col").alias("o"), E.json_text("col", "$.author").alias("a"),
        E.json_text("col", "$.source.id").alias("i"), E.json_text("col", "$.source.name").alias("n"),
    ).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [(0, True, "7", None, "N"), (1, False, None, None, None)]


def test_tokens_and_topics(spark):
    df = one_col(spark, ["Harbour's PORT, Harbourmaster; Été à Zürich 2024", None]).select(tokens("x").alias("t"))
    assert df.collect()[0].t == ["harbour", "s", "port", "harbourmaster", "été", "à", "zürich", "2024"]
    topics = ["harbour OR port", " Harbour OR Port ", "ferry AND strike", "union OR", "C++ OR x", "a OR  b", None, "solo"]
    out = one_col(spark, topics).select("x", is_searchable_topic("x").alias("s"), topic_terms("x").alias("t")).collect()
    got = {r.x: (r.s, r.t) for r in out}
    assert got["harbour OR port"] == (True, ["harbour", "port"])
    assert got[" Harbour OR Port "] == (True, ["harbour", "port"])
    assert got["ferry AND strike"][0] is False
    assert got["union OR"][0] is False
    assert got["C++ OR x"][0] is False
    assert got["a OR  b"] == (True, ["a", "b"])
    assert got[None] == (False, None)
    blanks = one_col(spark, ["", "  \t", None, "x"]).select(is_blank("x").alias("b")).collect()
    assert [r.b for r in blanks] == [True, True, True, False]


def test_form_encoding(spark):
    df = one_col(spark, ["a b/c+\"é~*_.-"]).select(form_encode("x").alias("e"))
    assert df.collect()[0].e == "a+b%2Fc%2B%22%C3%A9%7E*_.-"


def test_instants_and_days(spark):
    cases = {
        "2024-01-01T23:30:00-07:00": dt.datetime(2024, 1, 2, 6, 30),
        "2024-01-31T23:30:00-07:00": dt.datetime(2024, 2, 1, 6, 30),
        "2024-01-01T00:00:00.1234567Z": dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
        "2024-01-01T00:00:00.5+05:30": dt.datetime(2023, 12, 31, 18, 30, 0, 500000),
        "2024-01-01T00:00:00+18:30": None,
        "2024-01-01T00:00:00.Z": None,
        "2024-02-30T00:00:00Z": None,
        "2024-01-01T24:00:00Z": None,
        "2024-01-01 00:00:00Z": None,
        "2024-01-01T00:00:00": None,
        "not a date": None,
    }
    df = one_col(spark, list(cases)).select("x", parse_instant("x").alias("t"))
    df = df.select("x", F.date_format("t", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"), utc_day("t").alias("d"))
    for r in df.collect():
        want = cases[r.x]
        assert r.t == (want.strftime("%Y-%m-%d %H:%M:%S.%f") if want else None)
        assert r.d == (want.date() if want else None)
    dates = one_col(spark, ["2024-02-29", "2023-02-29", "2024/01/01", " 2024-01-01", "2024-1-01"])
    assert [r.d for r in dates.select(parse_calendar_date("x").alias("d")).collect()] == [
        dt.date(2024, 2, 29), None, None, None, None]
