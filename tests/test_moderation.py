"""Ban-on-first-offence, routes, joins and reports on a hand-built chat."""

import pytest
from pyspark.sql import functions as F

import model
from parley.operators import bans, matching, ordering, reports, versions
from parley.schema import CHAT_SCHEMA

TERMS = ["boat", "LOL", "see"]

# (seq, user_name, text, verdict, route) of a small invented chat.
GOLDEN = [
    (0, "ana", "good morning", "ok", "accepted"),
    (1, "bo", "nice boat", "banned_word", "banned"),
    (2, "bo", "sorry", "user_banned", "accepted"),
    (3, "bo", "LOL", "user_banned", "banned"),
    (4, "cy", "lol", "ok", "accepted"),
    (5, "cy", "it seems fine", "banned_word", "banned"),
    (6, "di", "hello, nice boat", "banned_word", "banned"),
    (7, "di", "bye", "user_banned", "accepted"),
    (8, "Bo", "hi", "ok", "accepted"),
    (9, "boat", "hi", "ok", "accepted"),
    (10, "ana", "boat LOL", "banned_word", "banned"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(s, 4, 1000 + s, f"Sun Mar 02 00:00:{s:02d} PST 2025", "NO_QUERY", u, t) for s, u, t, _, _ in GOLDEN]
    return spark.createDataFrame(rows, CHAT_SCHEMA)


def odd_chat(spark):
    # invented rows: null authors, null and empty texts, names differing by case or a space
    rows = [
        (1, None, "nice boat"),
        (2, None, "hello"),
        (3, "eve", None),
        (4, "eve", ""),
        (5, "eve ", "boat"),
        (6, "Eve", "boat"),
        (7, "eve", "boat"),
        (8, "eve", "boat again"),
        (9, None, None),
    ]
    return spark.createDataFrame(
        [(s, 0, s, "Sun Mar 02 00:00:00 PST 2025", "f", u, t) for s, u, t in rows], CHAT_SCHEMA
    )


def test_golden_verdicts_and_routes(golden):
    got = {r.seq: (r.verdict, r.route) for r in bans.moderate_batch(golden, TERMS).collect()}
    assert got == {s: (v, r) for s, _, _, v, r in GOLDEN}


def test_verdicts_do_not_depend_on_partitioning(golden):
    base = sorted(map(tuple, bans.moderate_batch(golden, TERMS).collect()))
    for n in (1, 3, 7):
        shuffled = golden.repartition(n, F.rand(n))
        assert sorted(map(tuple, bans.moderate_batch(shuffled, TERMS).collect())) == base


def test_null_author_and_null_text(spark):
    chat = odd_chat(spark)
    got = {r.seq: r.verdict for r in bans.moderate_batch(chat, TERMS).collect()}
    rows = [r.asDict() for r in chat.collect()]
    expected = {s: v for s, (v, _) in model.judge(rows, TERMS).items()}
    assert got == expected
    assert got[1] == "banned_word" and got[2] == "user_banned" and got[9] == "user_banned"
    assert got[5] == got[6] == got[7] == "banned_word"


def test_each_author_has_at_most_one_banned_word(spark, data_dir):
    chat = spark.read.parquet(f"{data_dir}/odd/chat_messages.parquet")
    raw = [r.term for r in spark.read.parquet(f"{data_dir}/odd/ban_terms.parquet").collect()]
    terms = model.normalized_terms(raw)
    judged = bans.moderate_batch(chat, terms)
    worst = judged.where(F.col("verdict") == "banned_word").groupBy("user_name").count().agg(F.max("count")).first()[0]
    assert worst in (None, 1)
    rows = [r.asDict() for r in chat.collect()]
    expected = model.judge(rows, terms)
    got = {r.seq: (r.verdict, r.hit) for r in judged.collect()}
    assert got == expected


def test_lookup_and_banned_users(golden):
    looked = {r.seq: r.was_banned for r in bans.banned_user_lookup(golden, TERMS).collect()}
    assert looked == {s: v == "user_banned" for s, _, _, v, _ in GOLDEN}
    table = {r.user_name: (r.first_hit_seq, r.n_hits) for r in bans.banned_users(golden, TERMS).collect()}
    assert table == {"bo": (1, 2), "cy": (5, 1), "di": (6, 1), "ana": (10, 1)}


def test_semi_and_anti_join_partition_the_chat(spark):
    chat = odd_chat(spark)
    semi = {r.seq for r in matching.term_semi_join(chat, TERMS).collect()}
    anti = {r.seq for r in matching.term_anti_join(chat, TERMS).collect()}
    assert semi.isdisjoint(anti) and semi | anti == set(range(1, 10))
    assert 3 in anti and 9 in anti


def test_term_pairs_and_counts(spark, golden):
    pairs = {(r.seq, r.term) for r in matching.term_hit_pairs(golden, TERMS).collect()}
    assert pairs == {(1, "boat"), (3, "LOL"), (5, "see"), (6, "boat"), (10, "boat"), (10, "LOL")}
    counts = {r.term: (r.n_messages, r.n_authors) for r in matching.term_hit_counts(spark, golden, TERMS + ["zzz"]).collect()}
    assert counts == {"boat": (3, 3), "LOL": (2, 2), "see": (1, 1), "zzz": (0, 0)}


def test_first_hit_terms(golden):
    got = {r.user_name: (r.first_hit_seq, list(r.terms)) for r in bans.first_hit_terms(golden, TERMS).collect()}
    assert got == {"bo": (1, ["boat"]), "cy": (5, ["see"]), "di": (6, ["boat"]), "ana": (10, ["LOL", "boat"])}


def test_replace_term_list(spark, golden):
    # the list becomes "bye" from seq 2; bans of the first list end there
    versions_df = spark.createDataFrame([(1, 0, TERMS), (2, 2, ["bye"])], "version int, from_seq bigint, terms array<string>")
    got = {r.seq: r.verdict for r in versions.replace_term_list(golden, versions_df).collect()}
    expected = {s: "ok" for s, *_ in GOLDEN}
    expected[1] = "banned_word"
    expected[7] = "banned_word"
    assert got == expected


def test_replace_term_list_before_first_version(spark, golden):
    versions_df = spark.createDataFrame(
        [(1, 3, ["boat", "see"]), (2, 6, []), (3, 8, [""])], "version int, from_seq bigint, terms array<string>"
    )
    rows = [tuple(r) for r in versions.replace_term_list(golden, versions_df).collect()]
    assert len(rows) == len(GOLDEN)
    got = {r[0]: (r[2], r[4]) for r in rows}
    assert got[0] == (None, "ok") and got[5] == (1, "banned_word") and got[6] == (2, "ok")
    assert got[8] == (3, "banned_word") and got[9] == (3, "banned_word") and got[10] == (3, "banned_word")


@pytest.mark.parametrize("n,size", [(3, 3), (0, 0), (99, 11), (-2, 9), (-11, 0), (-99, 0)])
def test_head(golden, n, size):
    got = [r.seq for r in ordering.head(golden, n).collect()]
    assert sorted(got) == list(range(size))


def test_head_narrows_down_uneven_values(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COUNTED_RANGES", 3)
    values = [-9, -8, 0, 1, 2, 3, 4, 40, 41, 10**12, 10**12 + 1]
    rows = spark.createDataFrame([(v,) for v in values[::-1]], "seq long")
    for n in range(-12, 13):
        assert sorted(r.seq for r in ordering.head(rows, n).collect()) == (values[:n] if n else [])


def test_global_positions_are_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k")).repartition(5)
    got = sorted((r.position, r.k) for r in ordering.global_positions(df, ["k"], n_buckets=6).collect())
    assert got == [(i, i * 7 + 3) for i in range(5000)]


def test_running_max_before(spark):
    rows = [(1, 5), (2, 3), (3, None), (4, 9), (5, 1), (6, 9)]
    df = spark.createDataFrame(rows, "s long, v long")
    got = {r.s: r.m for r in ordering.running_max_before(df, "s", "v", "m", n_buckets=3).collect()}
    assert got == {1: None, 2: 5, 3: 5, 4: 5, 5: 9, 6: 9}


def test_reports(spark, golden):
    judged = bans.moderate(golden, TERMS)
    counts = {(r.verdict, r.route): r.n_messages for r in reports.verdict_counts(judged).collect()}
    assert sum(counts.values()) == len(GOLDEN)
    assert counts[("user_banned", "accepted")] == 2
    report = {r.user_name: tuple(r)[1:] for r in reports.user_moderation_report(judged).collect()}
    assert report["bo"] == (3, 2, 0, 2, 1) and report["Bo"] == (1, 0, 1, 0, None)
    quant = {r.q: (r.messages, r.max_messages) for r in reports.approx_author_activity_quantiles(golden).collect()}
    assert quant[0.5] == (2, 3) and set(quant) == {0.5, 0.9, 0.99, 0.999}


def test_late_message_report(spark):
    dates = [
        "Sun Mar 02 10:00:00 PST 2025",
        "Sun Mar 02 11:00:00 PST 2025",
        "Sun Mar 02 09:00:00 PST 2025",
        "bad date",
        "Sun Mar 02 10:30:00 PST 2025",
        "Sun Mar 02 12:00:00 PST 2025",
    ]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "seq long, date_text string")
    got = {r.seq: r.lag_seconds for r in reports.late_message_report(df).collect()}
    assert got == {2: 7200, 4: 1800}


def test_term_version_impact(spark, golden):
    versions_df = spark.createDataFrame(
        [(1, 0, ["boat"]), (2, 4, ["see", "boat"]), (3, 8, ["see"]), (4, 100, ["x"])],
        "version int, from_seq bigint, terms array<string>",
    )
    got = {r.version: tuple(r)[1:] for r in versions.term_version_impact(golden, versions_df).collect()}
    assert got == {
        1: (0, 4, 1, 0, 1, 0),
        2: (4, 4, 2, 1, 1, 0),
        3: (8, 3, 0, 1, 0, 1),
        4: (100, 0, 0, 0, 0, 0),
    }


def test_ban_table_merges_keep_the_earliest_ban(spark, golden, scratch):
    from parley.plans.chat import merge_slice_into_ban_table

    def merge(stored, messages, out):
        table = merge_slice_into_ban_table(spark, stored and f"{scratch}/{stored}", messages, TERMS, f"{scratch}/{out}")
        return {r.user_name: r.first_hit_seq for r in table.collect()}

    assert merge(None, golden.where("seq >= 5"), "late") == {"cy": 5, "di": 6, "ana": 10}
    both = {"bo": 1, "cy": 5, "di": 6, "ana": 10}
    assert merge("late", golden.where("seq < 5"), "both") == both
    assert merge("both", golden, "again") == both
    assert merge("both", golden.where("seq < 0"), "nothing") == both
    with pytest.raises(ValueError, match="overlaps the input"):
        merge("both", golden, "both")


def _tagged(messages, rows):
    """(seq, version, hit) of each message, one by one."""
    out = []
    for seq, text in messages:
        version, terms = None, []
        for v, start, words in sorted(rows, key=lambda r: r[1]):
            if seq >= start:
                version, terms = v, words
        out.append((seq, version, text is not None and any(t in text for t in terms)))
    return sorted(out)


@pytest.mark.parametrize("many", [False, True])
def test_versions_match_a_sequential_search(spark, golden, many):
    # small invented versions: some start before, between and after the rows, or a thousand of them
    rows = [(v, f, t) for v, (f, t) in enumerate([(-5, ["boat"]), (2, []), (3, ["LOL", "see"]), (6, [""]), (7, ["o"]),
                                                  (9, ["boat"]), (40, ["x"])], start=1)]
    if many:
        rows = [(v, v - 995, ["boat", f"w{v}"] if v % 2 else ["see"]) for v in range(1000)]
    table = spark.createDataFrame(rows, "version int, from_seq bigint, terms array<string>")
    got = sorted((r.seq, r.version, r.hit) for r in versions.replace_term_list(golden, table).collect())
    assert got == _tagged([(r.seq, r.text) for r in golden.collect()], rows)


def test_few_versions_do_not_gather_messages_in_few_tasks(spark, golden, monkeypatch):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if Spark took the table of lists for a large one
    try:
        spans = versions.version_spans(spark.createDataFrame(
            [(1, 0, TERMS), (2, 2, ["bye"])], "version int, from_seq bigint, terms array<string>"))
        found = {}
        for limit, join in ((versions.BROADCAST_BYTES, "BroadcastHashJoin"), (-1, "SortMergeJoin")):
            monkeypatch.setattr(versions, "BROADCAST_BYTES", limit)
            tagged = versions.tag_versions(golden.select("seq", "text"), spans)
            assert join in tagged._jdf.queryExecution().sparkPlan().toString()
            found[join] = sorted(tagged.collect(), key=lambda r: r.seq)
    finally:
        spark.conf.set(threshold, before)
    assert found["BroadcastHashJoin"] == found["SortMergeJoin"]
