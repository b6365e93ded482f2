"""Property tests against the sequential model: moderation on random chats
whatever the partitioning, versioned lists, quote-aware splitting of random
lines, and payload checks of generated JSON."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

import model
from parley.operators import bans, versions
from parley.schema import CHAT_SCHEMA

AUTHORS = st.sampled_from(["ana", "Ana", "ana ", "bo", None, "cy"])
# invented message texts built from a few fragments, some holding terms
TEXTS = st.one_of(
    st.none(),
    st.lists(st.sampled_from(["boat", "bo", "at", "LOL", "lol", "see", "s", "e", ",", " ", "é", "😀", ""]), max_size=5).map("".join),
)
TERM_LISTS = st.lists(st.sampled_from(["boat", "LOL", "see", "", "a t", "é"]), max_size=4)
CHATS = st.lists(st.tuples(AUTHORS, TEXTS), max_size=25)


def _frame(spark, rows, partitions):
    data = [(i * 3 + 1, 0, i, "d", "f", u, t) for i, (u, t) in enumerate(rows)]
    return spark.createDataFrame(data, CHAT_SCHEMA).repartition(partitions)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=CHATS, terms=TERM_LISTS, partitions=st.integers(1, 5))
def test_moderation_matches_model(spark, rows, terms, partitions):
    df = _frame(spark, rows, partitions)
    got = {r.seq: (r.verdict, r.hit, r.route) for r in bans.moderate_batch(df, terms).collect()}
    expected = model.judge([r.asDict() for r in df.collect()], terms)
    assert got == {s: (v, h, "banned" if h else "accepted") for s, (v, h) in expected.items()}
    authors = [r.user_name for r in df.where(F.col("seq").isin([s for s, g in got.items() if g[0] == "banned_word"])).collect()]
    assert len(authors) == len(set(authors))
    assert len(got) == len(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=CHATS, first=TERM_LISTS, second=TERM_LISTS, cut=st.integers(0, 80))
def test_versioned_lists_match_model(spark, rows, first, second, cut):
    df = _frame(spark, rows, 3)
    table = spark.createDataFrame([(1, 0, first), (2, cut, second)], "version int, from_seq bigint, terms array<string>")
    got = {r.seq: (r.version, r.verdict) for r in versions.replace_term_list(df, table).collect()}
    plain = [r.asDict() for r in df.collect()]
    for r in plain:
        r["version"] = 2 if r["seq"] >= cut else 1
    expected = {}
    for v, terms in ((1, first), (2, second)):
        part = [r for r in plain if r["version"] == v]
        for s, (verdict, _) in model.judge(part, terms).items():
            expected[s] = (v, verdict)
    assert got == expected


# invented raw lines built from quotes, commas and a few characters
LINES = st.lists(st.sampled_from(['"', ",", "a", "b", " ", "é", '""']), max_size=30).map("".join)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINES, min_size=1, max_size=40))
def test_quote_aware_split_matches_model(spark, lines):
    from parley.operators import lines as line_ops

    data = [(i, "f", s.encode("utf-8")) for i, s in enumerate(lines)]
    df = spark.createDataFrame(data, "line_id long, file_name string, line binary")
    reasons = {r.line_id: r.reason for r in line_ops.quarantine_lines(df).collect()}
    parsed = {r.seq: tuple(r)[3:] for r in line_ops.scan_chat_csv(df).collect()}
    naive = {r.line_id: r.n_fields for r in line_ops.split_fields(df).collect()}
    for i, line in enumerate(lines):
        assert reasons[i] == model.line_reason(line)
        assert naive[i] == len(model.naive_fields(line))
        if reasons[i] is None:
            fields = [model.unquote(f) for f in model.csv_fields(line)[:6]]
            assert parsed[i] == tuple(fields[2:6])


# invented payloads: objects with the message keys and extras, some values of other types
VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**70), 2**70), st.text(max_size=8),
    st.lists(st.integers(0, 9), max_size=2), st.dictionaries(st.sampled_from(["x", "y"]), st.integers(0, 9), max_size=2),
)
OBJECTS = st.dictionaries(st.sampled_from(["target", "id", "date", "flag", "user", "text", "extra"]), VALUES, max_size=7)
PAYLOADS = st.one_of(
    OBJECTS.map(lambda o: json.dumps(o, ensure_ascii=False).encode("utf-8")),
    OBJECTS.map(lambda o: json.dumps(o).encode("utf-8")),
    st.tuples(OBJECTS, st.integers(1, 30)).map(lambda t: json.dumps(t[0]).encode("utf-8")[: t[1]]),
    st.sampled_from([b"", b"ping", b"[1, 2]", b"null", b"42", b'"text"']),
)
