"""Raw-line and topic-record operators against the sequential model, on the
dirty tables (odd) and on sf0.01."""

import random
import re

import pytest

import model
from parley.operators import lines as line_ops
from parley.plans import lines as line_plans
from parley.schema import LINES_SCHEMA


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def raw_lines(spark, tables):
    return [(r.line_id, r.file_name, bytes(r.line)) for r in spark.read.parquet(f"{tables}/chat_lines.parquet").collect()]


@pytest.fixture(scope="module")
def terms(spark, tables):
    raw = [r.term for r in spark.read.parquet(f"{tables}/ban_terms.parquet").collect()]
    return model.normalized_terms(raw), raw


def test_split_fields(spark, tables, raw_lines):
    got = {r.line_id: tuple(r)[1:] for r in line_plans.split_fields(spark, tables).collect()}
    for line_id, _, raw in raw_lines:
        f = model.naive_fields(model.decode_line(raw))
        padded = f + [None] * 6
        assert got[line_id] == (len(f), padded[2], padded[4], padded[5])


def test_filter_min_fields(spark, tables, raw_lines):
    got = {r.line_id: r.line for r in line_plans.filter_min_fields(spark, tables).collect()}
    expected = {
        i: model.decode_line(raw) for i, _, raw in raw_lines if len(model.naive_fields(model.decode_line(raw))) >= 6
    }
    assert got == expected


def test_quarantine_and_csv_scan(spark, tables, raw_lines, scratch):
    reasons = {r.line_id: r.reason for r in line_plans.quarantine_bad_lines(spark, tables, scratch + "/q").collect()}
    assert reasons == {i: model.line_reason(model.decode_line(raw)) for i, _, raw in raw_lines}
    scanned = {r.seq: tuple(r)[1:] for r in line_plans.scan_chat_csv(spark, tables).collect()}
    expected = {}
    for i, _, raw in raw_lines:
        line = model.decode_line(raw)
        if model.line_reason(line) is None:
            v = [model.unquote(x) for x in model.csv_fields(line)[:6]]
            expected[i] = (model.as_int(v[0]), model.as_int(v[1]), v[2], v[3], v[4], v[5])
    assert scanned == expected
    loaded = {r.seq for r in line_plans.load_chat_table(spark, tables, scratch + "/load").collect()}
    assert loaded == set(expected)
    again = {r.seq for r in line_plans.load_chat_table(spark, tables, scratch + "/load").collect()}
    assert again == loaded


def test_scan_chat_lines_positions(spark, tables, raw_lines):
    got = {r.seq: r.line for r in line_plans.scan_chat_lines(spark, tables).collect()}
    ordered = sorted(raw_lines)
    assert got == {pos: model.decode_line(raw) for pos, (_, _, raw) in enumerate(ordered)}


def test_scan_chat_lines_with_gaps(spark):
    df = spark.createDataFrame([(10, "f", b"a"), (3, "f", b"b"), (7, "f", b"c\r")], "line_id long, file_name string, line binary")
    got = sorted(tuple(r) for r in line_ops.scan_chat_lines(df).collect())
    assert got == [(0, "b"), (1, "c"), (2, "a")]


def test_file_job_and_reconciliation(spark, tables, raw_lines, terms, scratch):
    norm, _ = terms
    kept = []
    for i, name, raw in raw_lines:
        line = model.decode_line(raw)
        f = model.naive_fields(line)
        if len(f) >= 6:
            kept.append({"line_id": i, "line": line, "date": f[2], "user": f[4], "text": f[5], "file": name})
    verdicts = model.judge(kept, norm, key=lambda r: r["user"], order=lambda r: r["line_id"], text=lambda r: r["text"])
    out = scratch + "/job"
    got = {r.line_id: r for r in line_plans.file_moderation_job(spark, tables, out).collect()}
    assert set(got) == set(verdicts)
    for r in kept:
        g = got[r["line_id"]]
        v, h = verdicts[r["line_id"]]
        assert (g.verdict, g.hit, g.route) == (v, h, "banned" if h else "accepted")
        assert g.transcript == model.transcript(v, r["date"], r["user"], r["text"])
    routed = spark.read.text(out + "/routes")
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sum(counts.values()) == len(kept)
    transcript = [r.value for r in spark.read.text(out + "/transcript").collect()]
    assert len(transcript) == len(kept)
    rec = {r.file_name: tuple(r)[1:] for r in line_plans.file_job_reconciliation(spark, tables).collect()}
    for name, (n_lines, n_dropped, n_accepted, n_banned) in rec.items():
        assert n_lines == n_dropped + n_accepted + n_banned
        assert n_lines == sum(1 for _, f, _ in raw_lines if f == name)
        assert n_banned == sum(1 for r in kept if r["file"] == name and verdicts[r["line_id"]][1])


def test_split_mismatch_report(spark, tables, raw_lines, terms):
    norm, _ = terms
    expected = {}
    for i, _, raw in raw_lines:
        line = model.decode_line(raw)
        nf = model.naive_fields(line)
        qf = model.csv_fields(line) if line else None
        if len(nf) >= 6 and qf is not None and len(qf) >= 6:
            a, b = model.hit(nf[5], norm), model.hit(model.unquote(qf[5]), norm)
            if a != b:
                expected[i] = (a, b)
    got = {r.line_id: (r.naive_hit, r.quoted_hit) for r in line_plans.split_mismatch_report(spark, tables).collect()}
    assert got == expected


def test_repair_utf8_writes_in_order(spark, tables, raw_lines, scratch):
    out = scratch + "/repair"
    table = {r.line_id: r.line_text for r in line_plans.repair_utf8(spark, tables, out).collect()}
    assert table == {i: model.decode_line(raw) for i, _, raw in raw_lines}
    written = [r.value for r in spark.read.text(out + "/corpus").collect()]
    assert len(written) == len(raw_lines)


@pytest.fixture(scope="module")
def records(spark, tables):
    return [
        (r.partition, r.offset, r.timestamp, None if r.value is None else bytes(r.value))
        for r in spark.read.parquet(f"{tables}/chat_topic.parquet").collect()
    ]


def test_accepted_and_banned_line_filters(spark, tables, raw_lines, terms):
    from parley.operators.matching import filter_accepted, filter_banned
    from parley.plans.lines import judge_lines

    norm, _ = terms
    judged = judge_lines(spark.read.parquet(f"{tables}/chat_lines.parquet"), norm)
    accepted = {r.line for r in filter_accepted(judged).collect()}
    banned = {r.line for r in filter_banned(judged).collect()}
    kept = [model.decode_line(raw) for _, _, raw in raw_lines if len(model.naive_fields(model.decode_line(raw))) >= 6]
    assert accepted | banned == set(kept)
    assert all(model.hit(model.naive_fields(line)[5], norm) for line in banned)
    assert not any(model.hit(model.naive_fields(line)[5], norm) for line in accepted)


def test_messages_that_span_lines(spark, scratch):
    """Against a reader that goes through each file line by line; all lines are made up."""
    draw = random.Random(6)
    kinds = [b'"4","%d","Mon","f","u","one line"', b'"4","%d","Mon","f","u","open', b'"4","%d","short', b'more, text\r', b"", b'end ""quoted"" "', b'end"', b'a "b" c', b'4,x']
    raw = [(k, f"chat-{k // 40}.csv", (line % k if b"%d" in line else line)) for k, line in enumerate(draw.choices(kinds, k=1000))]
    want, used = [], set()
    for name in {row[1] for row in raw}:
        own, at = [(k, model.decode_line(line)) for k, file, line in raw if file == name], 0
        begins = lambda line: re.match('"[0-9]+",', line)
        while at < len(own):
            end = at + 1
            if begins(own[at][1]):
                text = own[at][1]
                while text.count('"') % 2 and end < len(own) and not begins(own[end][1]):
                    text += "\n" + own[end][1]
                    end += 1
                fields = model.csv_fields(text)
                if end > at + 1 and fields and len(fields) >= 6:
                    values = [model.unquote(x) for x in fields[:6]]
                    want.append((own[at][0], own[end - 1][0], int(values[0]), int(values[1]), *values[2:]))
                    used |= {k for k, _ in own[at:end]}
            at = end
    assert len(want) > 20
    lines = spark.createDataFrame(raw, LINES_SCHEMA).repartition(4)
    line_plans.write_checked(line_ops.quarantine_lines(lines), f"{scratch}/0")
    tables = []
    for run in (1, 2):
        assert sorted(map(tuple, line_plans.recover_split_messages(spark, lines, f"{scratch}/{run - 1}", f"{scratch}/{run}").collect())) == sorted(want)
        tables.append(sorted(map(tuple, spark.read.parquet(f"{scratch}/{run}").select("status", "line_id", "text", "reason").collect()), key=str))
    assert tables[0] == tables[1]
    assert {row[1] for row in tables[0]} == set(range(1000)) - used | {row[0] for row in want}
    assert {row[1] for row in tables[0] if row[0] == "rejected"}.isdisjoint(used)
    assert line_plans.recover_split_messages(spark, lines.limit(0), f"{scratch}/0", f"{scratch}/3").count() == 0
