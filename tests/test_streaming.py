"""Streams equal batch over several micro-batches and across restarts."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import model
from parley.operators import bans, reports
from parley.schema import CHAT_SCHEMA
from parley.streaming import jobs

TERMS = ["boat", "LOL", "see"]
ONCE = {"availableNow": True}
# invented chat: (seq, user_name, text, date_text); row 2 is dated a year before row 1
ROWS = [
    (0, "ana", "good morning", "Sun Mar 02 00:00:00 PST 2025"),
    (1, "bo", "nice boat", "Sun Mar 02 00:01:00 PST 2025"),
    (2, "bo", "sorry", "Sat Mar 02 00:02:00 PST 2024"),
    (3, "bo", "LOL", "Sun Mar 02 00:03:00 PST 2025"),
    (4, "cy", "lol", "Sun Mar 02 00:04:00 PST 2025"),
    (5, "cy", "it seems fine", "Sun Mar 02 00:05:00 PST 2025"),
    (6, "di", "hello, nice boat", "Sun Mar 02 00:06:00 PST 2025"),
    (7, "di", "bye", "Sun Mar 02 00:07:00 PST 2025"),
    (8, None, "a boat", "Sun Mar 02 00:08:00 PST 2025"),
    (9, None, None, "bad date"),
    (10, "ana", "boat LOL", "Sun Mar 02 00:10:00 PST 2025"),
]
CUTS = [(0, 2), (2, 7), (7, 11)]


def chat_df(spark, lo=0, hi=len(ROWS)):
    rows = [(s, 4, s, d, "NO_QUERY", u, t) for s, u, t, d in ROWS[lo:hi]]
    return spark.createDataFrame(rows, CHAT_SCHEMA)


def drain(spark, scratch, start):
    """Land each cut as new files and run the query once per cut (a restart each time)."""
    landing = f"{scratch}/landing"
    for lo, hi in CUTS:
        chat_df(spark, lo, hi).write.mode("append").parquet(landing)
        q = start(jobs.read_chat_stream(spark, landing))
        q.awaitTermination(600)
        assert q.exception() is None


def expected_verdicts():
    rows = [{"seq": s, "user_name": u, "text": t} for s, u, t, _ in ROWS]
    return {s: v for s, (v, _) in model.judge(rows, TERMS).items()}


def test_moderation_stream_equals_batch_across_restarts(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_moderation(s, TERMS, f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = {r.seq: (r.verdict, r.route) for r in spark.read.parquet(f"{scratch}/out").collect()}
    batch = {r.seq: (r.verdict, r.route) for r in bans.moderate_batch(chat_df(spark), TERMS).collect()}
    assert got == batch
    assert {s: v for s, (v, _) in got.items()} == expected_verdicts()


def test_late_messages_are_kept_in_arrival_order(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_late_tolerant(s, TERMS, f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = {r.seq: (r.sent_at, r.verdict) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert len(got) == len(ROWS)
    assert got[2][1] == "user_banned" and got[2][0].year == 2024 and got[9][0] is None


def test_route_transcript_and_counts(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_route(s, TERMS, f"{scratch}/route", f"{scratch}/ck1", ONCE))
    routes = {r.seq: r.route for r in spark.read.parquet(f"{scratch}/route").collect()}
    assert routes == {s: ("banned" if model.hit(t, TERMS) else "accepted") for s, _, t, _ in ROWS}


def test_transcript_stream(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_transcript(s, TERMS, f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = {r.seq: r.line for r in spark.read.parquet(f"{scratch}/out/keyed").collect()}
    verdicts = expected_verdicts()
    assert got == {s: model.transcript(verdicts[s], d, u, t) for s, u, t, d in ROWS}
    assert spark.read.text(f"{scratch}/out/text").count() == len(ROWS)


def test_verdict_counts_stream(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_verdict_counts(s, TERMS, f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = {r.verdict: r.n_messages for r in jobs.verdict_totals(spark, f"{scratch}/out").collect()}
    counts = {}
    for v in expected_verdicts().values():
        counts[v] = counts.get(v, 0) + 1
    assert got == counts


def test_callback_is_idempotent_on_redelivery(spark, scratch):
    store = jobs.keyed_store(f"{scratch}/store")
    drain(spark, scratch, lambda s: jobs.run_callback(s, TERMS, store, f"{scratch}/ck", ONCE))
    first = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/store").collect())
    # deliver batch 1 again, as after a failure
    again = spark.read.parquet(f"{scratch}/store").where("batch_id = 1").drop("batch_id")
    store(spark.createDataFrame(again.collect(), again.schema), 1)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/store").collect()) == first
    assert {r[0]: r[1] for r in first} == expected_verdicts()


def test_ban_table_upsert_stream(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_ban_table_upsert(s, TERMS, f"{scratch}/bans", f"{scratch}/ck", ONCE))
    got = {r.user_name: r.first_hit_seq for r in spark.read.parquet(f"{scratch}/bans").collect()}
    assert got == {"bo": 1, "cy": 5, "di": 6, None: 8, "ana": 10}


def test_ban_table_stream_remembers_offenders_only(spark, scratch):
    chat_df(spark).write.parquet(f"{scratch}/landing")
    q = jobs.run_ban_table_upsert(jobs.read_chat_stream(spark, f"{scratch}/landing"), ["LOL"], f"{scratch}/out", f"{scratch}/ck", ONCE)
    q.awaitTermination(600)
    kept = max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"])
    authors = {r.user_name for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert authors == {"bo", "ana"} and kept == 2


def test_term_list_updates_stream(spark, scratch):
    versions = spark.createDataFrame([(1, 0, TERMS), (2, 2, ["bye"])], "version int, from_seq bigint, terms array<string>")
    drain(spark, scratch, lambda s: jobs.run_term_list_updates(s, versions, f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = {r.seq: r.verdict for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert {s for s, v in got.items() if v != "ok"} == {1, 7}


def test_dedupe_and_quarantine_streams(spark, scratch):
    # invented topic records: a retry, an empty payload, a bad one and a null text
    base = "2025-03-02 00:00:0{}"
    values = [b'{"user":"a","text":"x"}', b'{"user":"a","text":"x"}', b"", b"ping", b'{"user":"b","text":null}',
              b'{"user":"a","text":"x"}', None, b""]
    rows = [(None, v, "chat", 0, i, base.format(i), 1) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp string, timestampType int"
    df = spark.createDataFrame(rows, schema).withColumn("timestamp", F.to_timestamp("timestamp"))
    landing = f"{scratch}/landing"
    from parley.sources.topic import read_topic_files_stream

    for lo, hi in [(0, 2), (2, 6), (6, 8)]:
        df.where((F.col("offset") >= lo) & (F.col("offset") < hi)).write.mode("append").parquet(landing)
        for make in (
            lambda s: jobs.run_dedupe(s, f"{scratch}/dedupe", f"{scratch}/ck1", ONCE),
            lambda s: jobs.run_quarantine(s, f"{scratch}/quar", f"{scratch}/ck2", ONCE),
        ):
            q = make(read_topic_files_stream(spark, landing))
            q.awaitTermination(600)
            assert q.exception() is None
    kept = sorted(r.offset for r in spark.read.parquet(f"{scratch}/dedupe").collect())
    assert kept == [0, 2, 3, 4, 6, 7]
    reasons = {r.offset: r.reason for r in spark.read.parquet(f"{scratch}/quar").collect()}
    assert reasons == {0: None, 1: None, 2: "empty", 3: "not_json_object", 4: "null_text", 5: None, 6: "empty", 7: "empty"}


def test_file_moderation_stream_carries_bans_across_files(spark, scratch):
    # invented raw lines in two files; the second file's line of "u1" follows its ban
    lines = [
        (0, "chat-00000.csv", b'"4","1","d","f","u1","a boat"'),
        (1, "chat-00000.csv", b'"4","2","d","f","u2","hi"'),
        (2, "chat-00000.csv", b"short,line"),
        (3, "chat-00001.csv", b'"4","3","d","f","u1","clean"\r'),
        (4, "chat-00001.csv", b'"4","4","d","f","u2","x, boat"'),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line binary")
    landing = f"{scratch}/landing"
    for name in ("chat-00000.csv", "chat-00001.csv"):
        df.where(F.col("file_name") == name).write.mode("append").parquet(landing)
        q = jobs.run_file_moderation(jobs.read_line_stream(spark, landing), TERMS, f"{scratch}/out", f"{scratch}/ck", ONCE)
        q.awaitTermination(600)
        assert q.exception() is None
    got = {r.line_id: (r.verdict, r.route) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {
        0: ("banned_word", "banned"),
        1: ("ok", "accepted"),
        3: ("user_banned", "accepted"),
        4: ("ok", "accepted"),
    }


def test_user_report_stream(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_user_report(s, TERMS, f"{scratch}/out", f"{scratch}/ck", ONCE))
    got = sorted(map(tuple, jobs.user_report(spark, f"{scratch}/out").collect()), key=repr)
    batch = reports.user_moderation_report(bans.moderate(chat_df(spark), TERMS)).select("user_name", "n_messages", "n_hits", "n_ok", "n_user_banned", "first_hit_seq")
    assert got == sorted(map(tuple, batch.collect()), key=repr)


def test_a_batch_delivered_again_gives_the_same_rows(spark, scratch):
    def fail_once(judged, batch_id):
        rows = sorted(map(tuple, judged.select("seq", "verdict").collect()))
        seen.append((batch_id, rows))
        if batch_id == 1 and len(seen) == 2:
            raise RuntimeError("made-up failure after the state was updated")

    seen, landing = [], f"{scratch}/landing"
    for lo, hi in [*CUTS[:2], (0, 0), CUTS[2]]:
        if hi:
            chat_df(spark, lo, hi).write.mode("append").parquet(landing)
        query = jobs.run_callback(jobs.read_chat_stream(spark, landing), TERMS, fail_once, f"{scratch}/ck", ONCE)
        try:
            query.awaitTermination(600)
        except StreamingQueryException:
            pass
    assert [batch_id for batch_id, _ in seen] == [0, 1, 1, 2] and seen[1] == seen[2]
    assert {seq: verdict for _, rows in seen for seq, verdict in rows} == expected_verdicts()


def test_few_bans_are_sent_to_the_messages(spark, scratch):
    def look(judged, batch_id):
        plans.append(judged._jdf.queryExecution().executedPlan().toString())
        verdicts.update({row.seq: row.verdict for row in judged.collect()})

    plans, verdicts = [], {}
    drain(spark, scratch, lambda s: jobs.run_callback(s, TERMS, look, f"{scratch}/ck", ONCE))
    assert len(plans) == len(CUTS) and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)
    assert verdicts == expected_verdicts()


def test_hot_author_share_per_batch(spark, scratch):
    drain(spark, scratch, lambda s: jobs.run_hot_author_share(s, f"{scratch}/out", f"{scratch}/ck", ONCE, top=2))
    got = {r.batch_id: r for r in spark.read.parquet(f"{scratch}/out").collect()}
    # cuts: seq 0-1 (ana, bo), 2-6 (bo, bo, cy, cy, di), 7-10 (di, null, null, ana)
    assert [(got[b].min_seq, got[b].max_seq, got[b].n_messages, got[b].n_authors) for b in range(3)] == [
        (0, 1, 2, 2), (2, 6, 5, 3), (7, 10, 4, 3)
    ]
    assert got[1].top_author_share == 0.4 and got[1].top_share == 0.8
    assert got[2].top_author_share == 0.5 and got[2].top_share == 0.75
