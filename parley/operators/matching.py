"""Term hits: flags, semi and anti joins, (message, term) pairs and per-term counts.

The term list is small and compiled into the plan (see ``functions.terms``), so
the "joins" with it are filters and array expressions: no shuffle of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parley.functions.terms import contains_any, matching_terms, terms_frame
from parley.schema import ACCEPTED, BANNED


def flag_term_hit(messages: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Add ``hit`` (text holds some term; false for null text) and ``accepted``."""
    hit = contains_any(text_col, terms)
    return messages.withColumn("hit", hit).withColumn("accepted", ~F.col("hit"))


def route_of(hit_col: str = "hit") -> F.Column:
    """'banned' when the text holds a term, else 'accepted'; author bans play no part."""
    return F.when(F.col(hit_col), F.lit(BANNED)).otherwise(F.lit(ACCEPTED))


def filter_accepted(tagged: DataFrame, line_col: str = "line", hit_col: str = "hit") -> DataFrame:
    """The raw lines of rows whose text holds no term (the accepted output)."""
    return tagged.where(~F.col(hit_col)).select(line_col)


def filter_banned(tagged: DataFrame, line_col: str = "line", hit_col: str = "hit") -> DataFrame:
    """The raw lines of rows whose text holds a term (the banned output)."""
    return tagged.where(F.col(hit_col)).select(line_col)


def term_semi_join(messages: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Messages whose text holds at least one term, once each."""
    return messages.where(contains_any(text_col, terms))


def term_anti_join(messages: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """Messages whose text holds no term; null text is kept."""
    return messages.where(~contains_any(text_col, terms))


def term_hit_pairs(messages: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    """One row per message and distinct term found in its text (+ ``term``).

    Only matching pairs are produced: the terms found are computed per message
    as an array and exploded, so no message-by-term product is ever formed.
    """
    return messages.withColumn("term", F.explode(matching_terms(text_col, terms)))


def term_hit_counts(
    spark: SparkSession,
    messages: DataFrame,
    terms: list[str],
    text_col: str = "text",
    author_col: str = "user_name",
) -> DataFrame:
    """Per term: messages containing it and distinct authors (null is one author).

    Terms never found appear with zeros. The first aggregation is keyed by
    (term, author) and combines map-side, so a very active author costs one
    row per term and partition, not one per message.
    """
    pairs = term_hit_pairs(messages.select(text_col, author_col), terms, text_col)
    per_author = pairs.groupBy("term", author_col).agg(F.count(F.lit(1)).alias("n"))
    per_term = per_author.groupBy("term").agg(
        F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_authors")
    )
    every = terms_frame(spark, terms)
    return every.join(per_term, "term", "left").select(
        "term",
        F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
        F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors"),
    )
