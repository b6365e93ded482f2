"""Versioned term lists: each new list replaces the old one and clears all bans.

A row's version is the one with the greatest ``from_seq`` not above its seq.
Bans are keyed by (author, version), so a ban ends when the version changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parley.operators.bans import judge
from parley.operators.ordering import global_positions
from parley.session import cut_lineage

# Term lists are sent to every task up to this size in all; beyond that, messages are shuffled to them.
BROADCAST_BYTES = 64 << 20


def version_spans(versions: DataFrame) -> DataFrame:
    """Each version with the start of the next one and the terms of the one before.

    Neighbours are joined by their position in the order of ``from_seq``, so no task
    holds all lists. The result is stored, since each micro-batch of a stream reads it.
    """
    placed = global_positions(versions.where("from_seq is not null").select("version", "from_seq", "terms"), ["from_seq", "version"], "_at")
    following = placed.select((F.col("_at") - 1).alias("_at"), F.col("from_seq").alias("_to"))
    older = placed.select((F.col("_at") + 1).alias("_at"), F.col("terms").alias("_old_terms"))
    spans = placed.join(following, "_at", "left").join(older, "_at", "left")
    return cut_lineage(spans.select(F.col("version").alias("_v"), F.col("from_seq").alias("_from"), "_to", F.col("terms").alias("_terms"), "_old_terms"))


def tag_versions(messages: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``version``, ``hit`` and ``hit_before`` by an as-of join on bucket equality.

    ``hit`` tells whether the version's list matches the text, ``hit_before`` whether
    the list it replaced would (terms verbatim; an empty list matches nothing).

    Each row of ``version_spans`` is the span [from_seq, next from_seq), the last one
    without end. Seq values between the first and the last from_seq are cut into as many
    buckets as there are versions, and each span is listed once per bucket it overlaps
    (spans are disjoint, so there are at most twice as many rows as versions). Messages
    join those rows on their bucket before the span test keeps the one version that holds
    them. Few versions make few buckets, which as shuffle keys would leave all messages to
    a few tasks, so the lists go to the messages unless they are very large. Messages may
    be a stream.
    """
    size = F.octet_length(F.concat_ws("", "_terms", "_old_terms"))
    stats = spans.agg(F.min("_from").alias("lo"), F.max("_from").alias("hi"), F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first()
    if not stats["n"]:
        return messages.select("*", F.lit(None).cast("int").alias("version"), F.lit(False).alias("hit"), F.lit(False).alias("hit_before"))
    lo, hi = stats["lo"], stats["hi"]
    width = (hi - lo) // stats["n"] + 1

    def bucket(c):
        return F.least(F.floor((c - F.lit(lo)) / F.lit(width)), F.lit((hi - lo) // width)).cast("long")

    held = spans.where("_to is null or _to > _from")
    listed = held.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_from")), bucket(F.coalesce(F.col("_to") - 1, F.lit(hi))))))
    if stats["bytes"] <= BROADCAST_BYTES:
        listed = F.broadcast(listed)
    inside = (F.col("seq") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("seq") < F.col("_to")))
    joined = messages.join(listed, (bucket(F.col("seq")) == F.col("_bucket")) & inside, "left")

    def holds(terms):
        return F.coalesce(F.exists(terms, lambda t: F.contains(F.col("text"), t)), F.lit(False))

    return joined.select(*messages.columns, F.col("_v").alias("version"), holds("_terms").alias("hit"), holds("_old_terms").alias("hit_before"))


def replace_term_list(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """seq, user_name, version, hit, verdict under versioned term lists."""
    tagged = tag_versions(messages.select("seq", "user_name", "text"), version_spans(versions))
    judged = judge(tagged, keys=("user_name", "version"))
    return judged.select("seq", "user_name", "version", "hit", "verdict")


def term_version_impact(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Per version: what its list catches compared with the list it replaced.

    version, from_seq, n_messages (rows in its range), n_hits (rows its list
    hits), n_hits_previous (rows the previous list would hit; none for the
    first version), n_newly_hit and n_released (hit only by the new list, or
    only by the old one). Every version appears, with zeros when no row falls
    in its range. One map-side-combined aggregation over the messages.
    """
    tagged = tag_versions(messages.select("seq", "text"), version_spans(versions))
    flagged = tagged.where(F.col("version").isNotNull()).select("version", F.col("hit").alias("now"), F.col("hit_before").alias("before"))
    counts = flagged.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("now"), 1)).alias("n_hits"),
        F.count(F.when(F.col("before"), 1)).alias("n_hits_previous"),
        F.count(F.when(F.col("now") & ~F.col("before"), 1)).alias("n_newly_hit"),
        F.count(F.when(~F.col("now") & F.col("before"), 1)).alias("n_released"),
    )
    every = versions.select("version", "from_seq")
    zero = F.lit(0).cast("bigint")
    return every.join(counts, "version", "left").select(
        "version",
        "from_seq",
        *[F.coalesce(c, zero).alias(c) for c in ("n_messages", "n_hits", "n_hits_previous", "n_newly_hit", "n_released")],
    )
