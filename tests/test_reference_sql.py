"""Jobs against their reference SQL, run by DuckDB over the same sf0.01 tables."""

import glob
import os

import duckdb
import pytest

from parley.plans import chat


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_authors_within_five_percent(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from parley.functions.dates import send_day
    from parley.operators import bans
    from parley.sources.tables import load_terms, read_chat

    tables = os.path.join(data_dir, folder)
    judged = bans.moderate(read_chat(spark, tables).select("seq", "user_name", "text", "date_text"), load_terms(spark, tables))
    blocked = F.col("verdict").isin("banned_word", "user_banned")
    exact = judged.withColumn("day", send_day("date_text")).groupBy("day").agg(
        F.countDistinct("user_name").alias("a"), F.countDistinct(F.when(blocked, F.col("user_name"))).alias("b")
    )
    estimates = {r.day: (r.authors, r.blocked_authors) for r in chat.approx_distinct_authors(spark, tables).collect()}
    rows = exact.collect()
    assert len(rows) == len(estimates)
    for r in rows:
        authors, blocked_authors = estimates[r.day]
        assert abs(authors - r.a) <= 0.05 * r.a
        assert abs(blocked_authors - r.b) <= 0.05 * r.b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_quantiles_within_one_percent_of_ranks(spark, data_dir, folder):
    import math

    tables = os.path.join(data_dir, folder)
    chat_rows = spark.read.parquet(os.path.join(tables, "chat_messages.parquet"))
    counts = sorted(r["count"] for r in chat_rows.groupBy("user_name").count().collect())
    n = len(counts)
    got = {r.q: r for r in chat.approx_author_activity_quantiles(spark, tables).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, r in got.items():
        target = math.ceil(q * n)
        allowed = {counts[k - 1] for k in range(1, n + 1) if abs(k - target) <= 0.01 * n}
        assert r.messages in allowed
        assert r.max_messages == counts[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_message_report_brute_force(spark, data_dir, folder):
    import datetime as dt
    import re

    pattern = re.compile(
        r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
        r"([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (PST|PDT) ([0-9]{4})\Z"
    )

    def parse(text):
        m = pattern.match(text or "")
        if not m:
            return None
        try:
            local = dt.datetime.strptime(f"{m[6]} {m[2]} {m[3]} {m[4]}", "%Y %b %d %H:%M:%S")
        except ValueError:
            return None
        return local + dt.timedelta(hours=8 if m[5] == "PST" else 7)

    tables = os.path.join(data_dir, folder)
    rows = spark.read.parquet(os.path.join(tables, "chat_messages.parquet")).select("seq", "date_text").collect()
    latest, expected = None, {}
    for r in sorted(rows, key=lambda r: r.seq):
        t = parse(r.date_text)
        if t is None:
            continue
        if latest is not None and t < latest:
            expected[r.seq] = (t, int((latest - t).total_seconds()))
        latest = t if latest is None or t > latest else latest
    got = {r.seq: (r.sent_at, r.lag_seconds) for r in chat.late_message_report(spark, tables).collect()}
    assert got == expected
