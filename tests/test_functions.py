"""Column expressions: text repair, splitting, matching, dates, rendering."""

import datetime as dt
import random

from pyspark.sql import functions as F

import model
from parley.functions import dates, render, terms as term_fns, text


def _one(spark, col_expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col_expr.alias("r")).first()["r"]


def test_decode_utf8_matches_python_replacement(spark):
    rnd = random.Random(7)
    alphabet = [b"\x80", b"\xbf", b"\xc2", b"\xe0", b"\xed", b"\xf0", b"\xf4", b"\xff", b"a", b"\xa0", b"\x9f"]
    cases = [b"a\xe9b", b"\xf0\x9f\x98", b"\xed\xa0\x80x", b"", b"ok\r", b"x\r\r"]
    cases += [b"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8))) for _ in range(500)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, b binary")
    got = {r.i: r.s for r in df.select("i", text.decode_line("b").alias("s")).collect()}
    for i, c in enumerate(cases):
        assert got[i] == model.decode_line(c)


def test_repair_of_a_latin1_byte():
    # bytes 61 E9 62 become 61 EF BF BD 62
    assert model.decode_line(b"\x61\xe9\x62").encode("utf-8") == b"\x61\xef\xbf\xbd\x62"


def test_trim_edge_controls(spark):
    for raw in ["boat", "\tboat ", " scam", "loser\t", "\x00x\x1f", "   ", "", "a b"]:
        assert _one(spark, text.trim_edge_controls("v"), raw) == model.trim_edges(raw)


def test_fold_latin1(spark):
    assert _one(spark, text.fold_latin1("v"), "é€😀") == "é??"
    assert _one(spark, text.fold_latin1("v"), None) is None
    once = _one(spark, text.fold_latin1("v"), "ばか x\n ÿ")
    assert once == "?? x\n ÿ"
    assert _one(spark, text.fold_latin1("v"), once) == once


def test_naive_fields_drop_trailing_empties(spark):
    cases = ["a,b,c,d,e,", "a,b,c,d,e,,z", 'a,b,c,d,e,"x,y"', "", ",,,", "a"]
    for line in cases:
        got = _one(spark, text.naive_fields("v"), line)
        assert list(got) == model.naive_fields(line)


def test_csv_fields_and_unquote(spark):
    line = '"4","1007","Tue","NO_QUERY","di","say ""hi"", ok"'
    fields = _one(spark, text.csv_fields("v"), line)
    assert [model.unquote(f) for f in fields] == ["4", "1007", "Tue", "NO_QUERY", "di", 'say "hi", ok']
    assert _one(spark, text.unquote(F.col("v")), '""') == ""
    assert _one(spark, text.quotes_balanced("v"), '"a,b') is False
    long_field = '"' + "x" * 50000 + '"'
    assert len(_one(spark, text.csv_fields("v"), long_field)) == 1


def test_contains_any_semantics(spark):
    df = spark.createDataFrame(
        [(1, "it seems fine"), (2, "lol"), (3, "abc"), (4, None), (5, "")], "i int, t string"
    )

    def hits(ts):
        return {r.i: r.h for r in df.select("i", term_fns.contains_any("t", ts).alias("h")).collect()}

    assert hits(["see", "LOL"]) == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert hits(["a.c"]) == {1: False, 2: False, 3: False, 4: False, 5: False}
    assert hits([]) == {1: False, 2: False, 3: False, 4: False, 5: False}
    assert hits([""]) == {1: True, 2: True, 3: True, 4: False, 5: True}


def test_contains_any_large_lists_agree(spark):
    words = [f"w{i:05d}" for i in range(6000)] + ["seem"]
    df = spark.createDataFrame([(1, "it seems"), (2, "w00042x"), (3, "none"), (4, None)], "i int, t string")
    small = {r.i: r.h for r in df.select("i", term_fns.contains_any("t", ["seem", "w00042"]).alias("h")).collect()}
    mid = {r.i: r.h for r in df.select("i", term_fns.contains_any("t", words[:3000] + ["seem"]).alias("h")).collect()}
    big = {r.i: r.h for r in df.select("i", term_fns.contains_any("t", words).alias("h")).collect()}
    assert small == mid == big == {1: True, 2: True, 3: False, 4: False}


def test_matching_terms_sorted_by_code_point(spark):
    got = _one(spark, term_fns.matching_terms("v", ["b", "a", "Z", "é", "zz"]), "a b Z é")
    assert list(got) == ["Z", "a", "b", "é"]


def test_dates(spark):
    d = "Sun Mar 02 00:09:21 PST 2025"
    assert _one(spark, dates.send_day("v"), d) == dt.date(2025, 3, 2)
    assert _one(spark, dates.sent_at("v"), d) == dt.datetime(2025, 3, 2, 8, 9, 21)
    assert _one(spark, dates.sent_at("v"), "Tue May 12 23:30:00 PDT 2009") == dt.datetime(2009, 5, 13, 6, 30)
    assert _one(spark, dates.send_day("v"), "Tue Feb 30 00:00:00 PST 2025") is None
    assert _one(spark, dates.send_day("v"), "garbage") is None
    assert _one(spark, dates.sent_at("v"), None) is None


def test_transcript_lines(spark):
    df = spark.createDataFrame(
        [("ok", "d", "u", "t\nx"), ("banned_word", "d", None, "t"), ("user_banned", None, "u", "t")],
        "v string, d string, u string, t string",
    )
    got = [r.l for r in df.select(render.transcript_line("v", "d", "u", "t").alias("l")).collect()]
    assert got == [model.transcript(*r) for r in df.collect()]
