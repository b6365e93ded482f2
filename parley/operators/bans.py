"""Ban-on-first-offence, as aggregations and joins.

For each author, in arrival order: once a message holds a term, that message is
``banned_word`` and every later message of the author is ``user_banned``;
earlier and other messages are ``ok``. A verdict depends only on the position
of the author's first hit, so the rule splits into

1. a grouped ``min`` of the order key over hit rows (the ban table), which
   combines map-side, so an author who writes a third of all messages still
   sends one partial row per partition through the shuffle; and
2. a null-safe left join of the messages to that table. Adaptive execution
   broadcasts the ban table when its measured size is under the broadcast
   threshold, and otherwise runs a sort-merge join whose skewed partitions it
   splits.

No per-author window is used: it would put all of one author's messages in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from parley.functions.terms import contains_any, matching_terms
from parley.operators.matching import route_of
from parley.schema import VERDICT_BANNED_WORD, VERDICT_OK, VERDICT_USER_BANNED

FIRST_HIT = "first_hit_seq"


def first_hits(
    flagged: DataFrame,
    keys: Sequence[str] = ("user_name",),
    order: str = "seq",
    hit: str = "hit",
    name: str = FIRST_HIT,
) -> DataFrame:
    """The ban table: per key, the least order value among hit rows."""
    return flagged.where(F.col(hit)).groupBy(*keys).agg(F.min(order).alias(name))


def attach_first_hit(
    rows: DataFrame,
    bans: DataFrame,
    keys: Sequence[str] = ("user_name",),
    name: str = FIRST_HIT,
) -> DataFrame:
    """Left join rows to a ban table on the keys, treating null as one key."""
    renamed = bans.select(
        *[F.col(k).alias(f"_ban_key_{i}") for i, k in enumerate(keys)], F.col(name).alias("_ban_first")
    )
    cond = [rows[k].eqNullSafe(renamed[f"_ban_key_{i}"]) for i, k in enumerate(keys)]
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"_ban_key_{i}" for i in range(len(keys))]).withColumnRenamed("_ban_first", name)


def verdict_of(order: str = "seq", first: str = FIRST_HIT) -> F.Column:
    o, f = F.col(order), F.col(first)
    return (
        F.when(o == f, F.lit(VERDICT_BANNED_WORD))
        .when(o > f, F.lit(VERDICT_USER_BANNED))
        .otherwise(F.lit(VERDICT_OK))
    )


def judge(
    flagged: DataFrame,
    keys: Sequence[str] = ("user_name",),
    order: str = "seq",
    hit: str = "hit",
    keep_first_hit: bool = False,
) -> DataFrame:
    """Add ``verdict`` to rows that carry a ``hit`` flag; ``order`` must be unique per key."""
    bans = first_hits(flagged, keys, order, hit, "_first")
    judged = attach_first_hit(flagged, bans, keys, "_first").withColumn("verdict", verdict_of(order, "_first"))
    if keep_first_hit:
        return judged.withColumnRenamed("_first", FIRST_HIT)
    return judged.drop("_first")


# --- chat-table jobs ----------------------------------------------------------


def banned_users(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Every author with a hit: user_name, first_hit_seq, n_hits (repeats included)."""
    hits = messages.where(contains_any("text", terms))
    return hits.groupBy("user_name").agg(
        F.min("seq").alias(FIRST_HIT), F.count(F.lit(1)).alias("n_hits")
    )


def merge_bans(*tables: DataFrame) -> DataFrame:
    """One ban table from several: per author (null is one author) the least first_hit_seq."""
    return reduce(DataFrame.unionByName, tables).groupBy("user_name").agg(F.min(FIRST_HIT).alias(FIRST_HIT))


def banned_user_lookup(messages: DataFrame, terms: list[str]) -> DataFrame:
    """seq, user_name, was_banned: the author's first hit came before this row."""
    flagged = messages.select("seq", "user_name", contains_any("text", terms).alias("hit"))
    bans = first_hits(flagged)
    looked = attach_first_hit(flagged.select("seq", "user_name"), bans)
    was = F.coalesce(F.col("seq") > F.col(FIRST_HIT), F.lit(False))
    return looked.select("seq", "user_name", was.alias("was_banned"))


def moderate(messages: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Add ``hit``, ``verdict`` and ``route`` to chat rows (seq, user_name, text, ...)."""
    flagged = messages.withColumn("hit", contains_any(text_col, terms))
    return judge(flagged).withColumn("route", route_of("hit"))


def moderate_batch(messages: DataFrame, terms: list[str]) -> DataFrame:
    """seq, user_name, hit, verdict, route for every chat row."""
    narrow = messages.select("seq", "user_name", "text")
    return moderate(narrow, terms).select("seq", "user_name", "hit", "verdict", "route")


def first_hit_terms(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Per banned author: the first offending row (seq, date_text, text) and the terms in it.

    ``min`` over a struct led by ``seq`` picks the whole first row in one
    map-side-combined aggregation, with no join back to the messages.
    """
    hits = messages.where(contains_any("text", terms))
    first = hits.groupBy("user_name").agg(F.min(F.struct("seq", "date_text", "text")).alias("r"))
    return first.select(
        "user_name",
        F.col("r.seq").alias(FIRST_HIT),
        F.col("r.date_text").alias("date_text"),
        F.col("r.text").alias("text"),
        matching_terms("r.text", terms).alias("terms"),
    )
