"""Moderation reports: counts by verdict, day, author and term; late messages.

Every report is a grouped aggregation over judged rows, combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parley.functions.dates import send_day, sent_at
from parley.operators.ordering import running_max_before
from parley.schema import VERDICT_BANNED_WORD, VERDICT_OK, VERDICT_USER_BANNED

QUANTILES = [0.5, 0.9, 0.99, 0.999]
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _count() -> F.Column:
    return F.count(F.lit(1))


def verdict_counts(judged: DataFrame) -> DataFrame:
    """verdict, route, n_messages."""
    return judged.groupBy("verdict", "route").agg(_count().alias("n_messages"))


def daily_moderation_counts(judged: DataFrame) -> DataFrame:
    """day (as written in date_text), verdict, n_messages."""
    return (
        judged.withColumn("day", send_day("date_text"))
        .groupBy("day", "verdict")
        .agg(_count().alias("n_messages"))
    )


def user_moderation_report(judged: DataFrame) -> DataFrame:
    """Per author: n_messages, n_hits, n_ok, n_user_banned, first_hit_seq."""
    v = F.col("verdict")
    return judged.groupBy("user_name").agg(
        _count().alias("n_messages"),
        F.count(F.when(F.col("hit"), 1)).alias("n_hits"),
        F.count(F.when(v == VERDICT_OK, 1)).alias("n_ok"),
        F.count(F.when(v == VERDICT_USER_BANNED, 1)).alias("n_user_banned"),
        F.min(F.when(F.col("hit"), F.col("seq"))).alias("first_hit_seq"),
    )


def approx_distinct_authors(judged: DataFrame) -> DataFrame:
    """Per day: estimated distinct authors and distinct blocked authors (HyperLogLog++)."""
    blocked = F.col("verdict").isin(VERDICT_BANNED_WORD, VERDICT_USER_BANNED)
    return (
        judged.withColumn("day", send_day("date_text"))
        .groupBy("day")
        .agg(
            F.approx_count_distinct("user_name", DISTINCT_RSD).cast("double").alias("authors"),
            F.approx_count_distinct(F.when(blocked, F.col("user_name")), DISTINCT_RSD)
            .cast("double")
            .alias("blocked_authors"),
        )
    )


def approx_author_activity_quantiles(messages: DataFrame) -> DataFrame:
    """q, messages (approximate q-quantile of messages per author), max_messages (exact)."""
    per_author = messages.groupBy("user_name").agg(_count().alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = per_author.agg(
        F.percentile_approx("n", qs, QUANTILE_ACCURACY).alias("est"), F.max("n").alias("max_messages")
    )
    return summary.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("est").alias("messages"))).alias("z"), "max_messages"
    ).select(
        F.col("z.q").cast("double").alias("q"),
        F.col("z.messages").cast("bigint").alias("messages"),
        F.col("max_messages").cast("bigint").alias("max_messages"),
    )


def late_message_report(messages: DataFrame) -> DataFrame:
    """seq, sent_at, lag_seconds for rows sent before an earlier-arriving row."""
    timed = messages.select("seq", sent_at("date_text").alias("sent_at"))
    ran = running_max_before(timed, "seq", "sent_at", "_latest")
    late = ran.where(F.col("sent_at") < F.col("_latest"))
    lag = F.col("_latest").cast("long") - F.col("sent_at").cast("long")
    return late.select("seq", "sent_at", lag.cast("bigint").alias("lag_seconds"))


def ban_latency_report(judged: DataFrame) -> DataFrame:
    """Per banned author: how long and how many messages it took to catch them.

    user_name, first_seq (their first message), first_hit_seq,
    messages_before_ban, first_sent_at, ban_sent_at and seconds_to_ban (by send
    dates, so a late first message can make it negative). Every message before
    an author's first hit is ``ok``, so the count of ``ok`` rows is the number
    of messages before the ban. One map-side-combined aggregation.
    """
    timed = judged.withColumn("sent_at", sent_at("date_text"))
    per_author = timed.groupBy("user_name").agg(
        F.min(F.struct("seq", "sent_at")).alias("first"),
        F.min(F.when(F.col("hit"), F.struct("seq", "sent_at"))).alias("ban"),
        F.count(F.when(F.col("verdict") == VERDICT_OK, 1)).alias("messages_before_ban"),
    )
    banned = per_author.where(F.col("ban").isNotNull())
    gap = F.col("ban.sent_at").cast("long") - F.col("first.sent_at").cast("long")
    return banned.select(
        "user_name",
        F.col("first.seq").alias("first_seq"),
        F.col("ban.seq").alias("first_hit_seq"),
        "messages_before_ban",
        F.col("first.sent_at").alias("first_sent_at"),
        F.col("ban.sent_at").alias("ban_sent_at"),
        gap.cast("bigint").alias("seconds_to_ban"),
    )
