"""Reviews of moderation and the live run against plain Python, on made-up odd rows."""

import json
import re
from datetime import datetime
from pathlib import Path

import model
import pytest
from pyspark.sql import functions as F

from parley.operators import audits
from parley.plans import live
from parley.schema import CHAT_SCHEMA, LINES_SCHEMA, TOPIC_SCHEMA
from parley.streaming import jobs

TERMS = ["spam", "SPAM", "wire me", "idiøt", "ばか"]
TEXTS = ["hello", "spam", "Spam!", "wire\t \n ME now", "a wire me b", "IDIØT", None, "", "wireme", "ばか", "sPaM wire  me", "ok"]
USERS = ["bob", "Bob", " bob", "BOB\t", "ann", None, "", " ", "Ånn", "ånn"]


@pytest.fixture(scope="module")
def rows():
    return [(3 * k + 1, USERS[k * 7 % len(USERS)], TEXTS[k * k % 11 if k % 3 else 0]) for k in range(70)]


@pytest.fixture(scope="module")
def messages(spark, rows):
    return spark.createDataFrame([(seq, 4, seq, "d", "f", user, text) for seq, user, text in rows], CHAT_SCHEMA).repartition(3)


def loose(text):
    return re.sub(r"[\x09-\x0D\x20]+", " ", text.lower())


def same(got, want):
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def verdicts(rows, terms, key=lambda row: row[1]):
    banned, out = set(), []
    for row in rows:
        hit = model.hit(row[2], terms)
        out.append("user_banned" if key(row) in banned else "banned_word" if hit else "ok")
        banned |= {key(row)} if hit else set()
    return out


def test_disguised_terms(messages, rows):
    want = [(seq, term, user) for seq, user, text in rows for term in TERMS
            if text is not None and not model.hit(text, TERMS) and loose(term) in loose(text)]
    assert len(want) > 5
    same(audits.disguised_term_report(messages, TERMS), want)
    same(audits.disguised_term_report(messages, []), [])


def test_ban_evasion(messages, rows):
    judged = list(zip(rows, verdicts(rows, TERMS), strict=True))
    edges = "".join(map(chr, range(33)))
    want = []
    for (at, banned, _), verdict in judged:
        for other in USERS:
            if verdict == "banned_word" and None not in (banned, other) and other != banned and other.strip(edges).lower() == banned.strip(edges).lower():
                later = [(seq, shown == "ok") for (seq, user, _), shown in judged if user == other and seq > at]
                if later:
                    want.append((banned, other, at, len(later), sum(ok for _, ok in later), later[0][0]))
    assert len(want) > 3
    same(audits.ban_evasion_report(messages, TERMS), want)


# made-up raw lines: quoted commas, emoji, torn bytes, blank and short lines
LINES = [b'"4","1","Mon","f","u1","hi, spam"', b'"4","2","Mon","f","u1","ok"\r', b"", b",,,", b'"4","3","Mon","f","u2",""', b"short,line",
         b'4,4,Mon,f,"u1",plain', b'"4","5","Mon","f","u3","a ""spam"""', "\"4\",\"6\",\"Mon\",\"f\",\"u3\",\"café \U0001f600\"".encode(),
         b'"4","7","Mon","f","u4","bad \xff byte"', b'"4","8","Mon","f","u4","x", ', b'"4","9","Mon","f","u5","\xe3\x81\xb0\xe3\x81\x8b"', b'"4","10","Mon","f","u5","?"']


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(k, f"chat-{k // 7}.csv", line) for k, line in enumerate(LINES)], LINES_SCHEMA).repartition(2)


def published():
    """(line number, user, text as published) of the lines that load."""
    out = []
    for k, raw in enumerate(LINES):
        fields = model.csv_fields(model.decode_line(raw)) if raw else None
        if fields and len(fields) >= 6:
            plain = [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]
            out.append((k, plain[4], re.sub("[^\x00-\xff]", "?", plain[5]), plain[2]))
    return out


def test_produce_and_moderate(spark, lines, scratch):
    live.publish_lines(lines, f"{scratch}/checked", folder=f"{scratch}/topic", partitions=3)
    records = spark.read.parquet(f"{scratch}/topic").orderBy("partition", "offset").collect()
    by_user = {}
    for record in records:
        by_user.setdefault(record.key, []).append((record.partition, record.seq))
        assert set(json.loads(record.value)) == {"target", "id", "date", "flag", "user", "text"}
    assert all(places == sorted(places) and len({p for p, _ in places}) == 1 for places in by_user.values())
    live.consume(spark, TERMS, f"{scratch}/out", f"{scratch}/ck", folder=f"{scratch}/topic", trigger={"availableNow": True}).awaitTermination()
    want = published()
    want = [(k, user, verdict, model.transcript(verdict, date, user, text)) for (k, user, text, date), verdict in zip(want, verdicts(want, TERMS), strict=True)]
    same(spark.read.parquet(f"{scratch}/out").select("seq", "user_name", "verdict", "line"), want)


def test_compared_jobs(lines):
    naive = [(k, *[dict(enumerate(model.naive_fields(model.decode_line(raw)))).get(i) for i in (4, 5)])
             for k, raw in enumerate(LINES) if len(model.naive_fields(model.decode_line(raw))) >= 6]
    judged = [{row[0]: (model.hit(row[2], TERMS), verdict) for row, verdict in zip(rows, verdicts(rows, TERMS), strict=True)} for rows in (naive, published())]
    want = []
    for k in range(len(LINES)):
        (file_hit, file_verdict), (topic_hit, topic_verdict) = [job.get(k, (None, None)) for job in judged]
        if file_verdict != topic_verdict:
            want.append((k, file_hit, topic_hit, file_verdict, topic_verdict))
    assert want
    same(audits.compare_job_verdicts(lines, TERMS, TERMS), want)


@pytest.fixture(scope="module")
def records(spark):
    # made-up topic: three partitions, some retries, bad payloads and equal times
    out = []
    for k in range(60):
        user, text = f"u{k * k % 7}", TEXTS[k * 5 % 12]
        value = [None, b"", b"ping"][k // 20] if k % 20 == 7 else json.dumps({"id": str(k // 4), "date": "Mon Mar 03 09:00:00 PST 2025" if k % 5 else "x", "user": user, "text": text}).encode()
        out.append((None, out[-3][1] if k % 9 == 8 else value, "chat", k % 3, k // 3, datetime(2025, 3, 4, 0, k // 2), 1))
    return out


def test_consumer_group_leaks(spark, records):
    rows = []
    for _, value, _, partition, offset, at, _ in sorted(records, key=lambda r: (r[5], r[3], r[4])):
        payload = json.loads(value) if value and value[:1] == b"{" else {}
        if payload.get("text") is not None:
            rows.append((partition, payload["user"], payload["text"]))
    shared, alone = verdicts(rows, TERMS), verdicts(rows, TERMS, key=lambda row: row[:2])
    want = []
    for part in range(3):
        here = [(row[1], a != "ok", a != "ok" and b == "ok") for row, a, b in zip(rows, shared, alone, strict=True) if row[0] == part]
        want.append((part, len(here), sum(b for _, b, _ in here), sum(c for *_, c in here), len({user for user, _, leaked in here if leaked})))
    assert sum(row[3] for row in want)
    same(audits.consumer_group_leak_report(spark.createDataFrame(records, TOPIC_SCHEMA), TERMS), want)


def test_archive_keeps_each_payload_once(spark, records, scratch):
    from parley.sources.topic import read_topic_files_stream

    table = spark.createDataFrame(records, TOPIC_SCHEMA)
    for low, high in ((0, 9), (9, 15), (15, 20), (20, 20)):
        if low < high:
            table.where(F.col("offset").between(low, high - 1)).write.mode("append").parquet(f"{scratch}/topic")
        query = jobs.run_archive(read_topic_files_stream(spark, f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/ck", {"availableNow": True})
        query.awaitTermination()
    seen, want, rejected = set(), [], 0
    for _, value, _, partition, offset, at, _ in sorted(records, key=lambda r: (r[5], r[3], r[4])):
        payload = json.loads(value) if value and value[:1] == b"{" else {}
        if payload.get("text") is None:
            rejected += 1
        elif value not in seen:
            seen.add(value)
            day = datetime(2025, 3, 3).date() if payload["date"] != "x" else None
            want.append((partition, offset, day, None, int(payload["id"]), payload["date"], None, payload["user"], payload["text"]))
    same(jobs.read_archive(spark, f"{scratch}/out"), want)
    assert spark.read.parquet(f"{scratch}/out/rejects").count() == rejected


def test_archive_rejects_need_no_history(spark, records, scratch, monkeypatch):
    from parley.sources.topic import read_topic_files_stream

    store, plans = jobs.batch_folder, []

    def watched(out, *columns):
        def write(batch, batch_id):
            plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
            store(out, *columns)(batch, batch_id)
        return write

    monkeypatch.setattr(jobs, "batch_folder", watched)
    spark.createDataFrame(records, TOPIC_SCHEMA).write.parquet(f"{scratch}/topic")
    jobs.run_archive(read_topic_files_stream(spark, f"{scratch}/topic"), f"{scratch}/out", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    assert plans and not any("Join" in plan for plan in plans)
    assert spark.read.parquet(f"{scratch}/out/rejects").count() > 0


def test_repeated_texts(spark):
    texts = ["Buy  NOW http://a.example/1", "buy now https://b.example", " buy now http://", "buy now", None, " \t", "http://x", "HTTPS://y z", "spam", "spam "]
    rows = [(k, 4, k // 2 % 5, "d", "f", USERS[k // 2 % 4] if k % 8 else None, texts[k // 2 * 7 % 10]) for k in range(60)]
    bans, sent, want = {}, {}, {}
    for seq, _, number, date, _, user, text in rows:
        if model.hit(text, TERMS):
            bans.setdefault(user, seq)
        sent.setdefault((number, date, user, text), seq)
    for (_, _, user, text), seq in sent.items():
        plain = re.sub(r"[\x09-\x0D\x20]+", " ", re.sub(r"https?://[^\x09-\x0D\x20]*", "<link>", (text or "").lower())).strip(" ")
        if plain:
            want.setdefault(plain, []).append((seq, user))
    want = [(plain, len(found), len({user for _, user in found}), sum(seq < bans.get(user, 99) for seq, user in found), min(found, key=lambda f: f[0])[0])
            for plain, found in want.items() if len(found) > 1]
    assert len(want) > 2
    same(audits.repeated_text_report(spark.createDataFrame(rows, CHAT_SCHEMA), TERMS), want)


def test_wrongful_bans(spark):
    terms = ["see", "#ad", "(x)", "\\E1", "ß"]
    texts = ["it seems", "I see", "x#ad", "#ads", "a(x)b", "see2 see", "oversee", "fine", None, "\\E1", "\\E12", "aß", "ß!"]
    rows = [(k, 4, k, "d", "f", f"u{k % 9}" if k % 9 else None, texts[k * k % 13]) for k in range(120)]

    def alone(text, term):
        at = text.find(term)
        while at >= 0:
            end = at + len(term)
            if not (at and text[at - 1].isalnum() and term[0].isalnum()) and not (end < len(text) and text[end].isalnum() and term[-1].isalnum()):
                return True
            at = text.find(term, at + 1)
        return False

    want = []
    for user in {row[5] for row in rows}:
        own = [(seq, text or "") for seq, *_, name, text in rows if name == user]
        at = next((seq for seq, text in own if model.hit(text, terms)), None)
        fair = next((seq for seq, text in own if any(alone(text, term) for term in terms)), None)
        if at is not None and at != fair:
            want.append((user, at, sorted(term for term in terms if term in dict(own)[at]), fair, sum(at <= seq < (fair or 999) for seq, _ in own)))
    assert len(want) > 2
    same(audits.wrongful_ban_report(spark.createDataFrame(rows, CHAT_SCHEMA), terms), want)


def test_latencies(spark, records):
    seen, late = set(), []
    for _, value, *_, at, _ in sorted(records, key=lambda r: (r[5], r[3], r[4])):
        if value and value not in seen and value[:1] == b"{" and json.loads(value)["date"] != "x":
            late.append((at - datetime(2025, 3, 3, 17)).total_seconds() * 1000)  # nine o'clock PST in UTC
        seen.add(value)
    late.sort()
    ranks = [late[-(-len(late) * rank // 1000) - 1] for rank in (500, 950, 990, 999)]
    got = audits.topic_latency_report(spark.createDataFrame(records, TOPIC_SCHEMA)).collect()
    assert [tuple(row) for row in got] == [(datetime(2025, 3, 4).date(), len(late), pytest.approx(sum(late) / len(late)), late[-1], *ranks)]


def test_archive_keeps_days_in_few_files(spark, records, scratch, monkeypatch):
    from parley.sources.topic import read_topic_files_stream

    def files(name):
        jobs.run_archive(read_topic_files_stream(spark, f"{scratch}/topic"), f"{scratch}/{name}", f"{scratch}/{name}-ck", {"availableNow": True}).awaitTermination()
        return [len(list(day.glob("*.parquet"))) for day in Path(scratch, name, "messages").glob("batch_id=*/day=*")]

    spark.createDataFrame(records, TOPIC_SCHEMA).write.parquet(f"{scratch}/topic")
    assert files("together") == [1, 1]
    monkeypatch.setattr(jobs, "ARCHIVE_BLOCK", 3)
    assert max(files("busy")) > 1


def test_archived_bans_hold_from_the_first_record(spark, records, scratch):
    from parley.sources.topic import read_topic_files_stream

    table = spark.createDataFrame(records, TOPIC_SCHEMA)
    banned = spark.createDataFrame([("u1", 3), (None, 4)], "user_name string, first_hit_seq long")
    for low, high in ((0, 7), (7, 20)):
        table.where(F.col("offset").between(low, high - 1)).write.mode("append").parquet(f"{scratch}/topic")
        jobs.run_seeded_topic_moderation(read_topic_files_stream(spark, f"{scratch}/topic"), TERMS, banned, f"{scratch}/out", f"{scratch}/ck", {"availableNow": True}).awaitTermination()
    rows = []
    for _, value, _, partition, offset, at, _ in sorted(records, key=lambda r: (r[5], r[3], r[4])):
        payload = json.loads(value) if value and value[:1] == b"{" else {}
        if payload.get("text") is not None:
            rows.append((partition, payload["user"], payload["text"], offset))
    want = [(part, offset, user, user == "u1", "user_banned" if user == "u1" else verdict) for (part, user, _, offset), verdict in zip(rows, verdicts(rows, TERMS), strict=True)]
    same(spark.read.parquet(f"{scratch}/out").select("partition", "offset", "user_name", "banned_in_archive", "verdict"), want)


def test_term_candidates(messages, rows):
    word = lambda text: set(re.findall(r"[^\W_]+", text or ""))
    listed = set().union(*map(word, TERMS))
    want = []
    for found in set().union(*(word(text) for _, _, text in rows)):
        having = [(user, model.hit(text, TERMS)) for _, user, text in rows if found in word(text)]
        hits = [user for user, hit in having if hit]
        if hits and found not in listed and not model.hit(found, TERMS):
            want.append((found, len(having), len(hits), len(set(hits)), len(hits) / len(having)))
    assert want
    same(audits.term_candidate_report(messages, TERMS), want)
    same(audits.term_candidate_report(messages, []), [])


def shuffled_rows(plan):
    """Rows that the shuffles of a finished query wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(plan.children().apply(k)) for k in range(plan.children().size()))


def test_term_candidates_shuffle_authors_of_hits_only(spark):
    # made-up messages: 500 authors write the same harmless words, three messages hold a term
    rows = [(k, 4, k, "d", "f", f"user{k}", "good day") for k in range(500)]
    rows += [(500, 4, 500, "d", "f", None, "spam day"), (501, 4, 501, "d", "f", None, "spam day"), (502, 4, 502, "d", "f", "ann", "day spam"), (503, 4, 503, "d", "f", None, None)]
    report = audits.term_candidate_report(spark.createDataFrame(rows, CHAT_SCHEMA).coalesce(2), TERMS)
    same(report, [("day", 503, 3, 2, 3 / 503)])
    assert 0 < shuffled_rows(report._jdf.queryExecution().executedPlan()) < 20


def test_term_candidates_read_words_of_texts_only(messages):
    # the words of the terms are settled while planning, not anew for each word of each message
    report = audits.term_candidate_report(messages, TERMS)
    assert report._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
