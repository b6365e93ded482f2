"""Reviews of moderation: what slips past the term list, the bans or one of the jobs."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, functions as F

from parley.functions.dates import sent_at
from parley.functions.terms import contains_any, matching_terms
from parley.functions.text import fold_latin1, trim_edge_controls
from parley.operators.bans import attach_first_hit, first_hits, judge
from parley.operators.lines import naive_messages, scan_chat_csv
from parley.operators.ordering import global_positions
from parley.operators.payloads import checked_records, with_payload
from parley.sources.topic import ARRIVAL_ORDER


def loose_form(text: str | Column) -> Column:
    """Lower-cased text with each run of white space as one space."""
    return F.regexp_replace(F.lower(text), r"[\x09-\x0D\x20]+", " ")


def disguised_term_report(messages: DataFrame, terms: list[str]) -> DataFrame:
    """seq, term, user_name: terms that a message without any exact term holds in other case or spacing."""
    listed = F.array(*[F.lit(term) for term in dict.fromkeys(terms) if term is not None]).cast("array<string>")
    missed = messages.where(F.col("text").isNotNull() & ~contains_any("text", terms)).select("seq", "user_name", loose_form("text").alias("loose"))
    found = F.filter(listed, lambda term: F.contains(F.col("loose"), loose_form(term)))
    return missed.select("seq", F.explode(found).alias("term"), "user_name")


def ban_evasion_report(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Banned authors and look-alikes that wrote after the ban.

    Two handles look alike when they differ only in case or outer white space and control
    characters. Per pair: when the ban came, how many messages of the look-alike came
    later, how many of them were shown, and the first of them.
    """
    rows = messages.where("user_name is not null").select("seq", "user_name", contains_any("text", terms).alias("hit"))
    # one row per author first, so that only handles are paired, never messages
    authors = rows.groupBy("user_name").agg(F.min(F.when(F.col("hit"), F.col("seq"))).alias("first_hit"))
    authors = authors.withColumn("folded", F.lower(trim_edge_controls("user_name")))
    banned = authors.where("first_hit is not null").select(F.col("user_name").alias("banned_user"), F.col("first_hit").alias("banned_at_seq"), "folded")
    pairs = authors.join(banned, "folded").where("user_name != banned_user").drop("folded")
    later = rows.select("seq", "user_name").join(pairs, "user_name").where("seq > banned_at_seq")
    return later.groupBy("banned_user", F.col("user_name").alias("lookalike"), "banned_at_seq").agg(
        F.count("*").alias("n_after"), F.count(F.when(F.expr("first_hit is null or seq < first_hit"), 1)).alias("n_shown"), F.min("seq").alias("first_after_seq"))


def compare_job_verdicts(lines: DataFrame, file_terms: list[str], topic_terms: list[str]) -> DataFrame:
    """line_id and both judgements of the raw lines that the file job and the topic job judge differently.

    The file job splits at every comma. The topic job reads quoted fields and sees the text
    as it is published. Each keeps its own bans; a line that a job drops has no judgement there.
    """
    by_file = judge(naive_messages(lines).select("line_id", "user_name", contains_any("text", file_terms).alias("hit")), order="line_id")
    published = scan_chat_csv(lines).select(F.col("seq").alias("line_id"), "user_name", contains_any(fold_latin1("text"), topic_terms).alias("hit"))
    by_topic = judge(published, order="line_id")
    both = by_file.select("line_id", F.col("hit").alias("file_hit"), F.col("verdict").alias("file_verdict")).join(
        by_topic.select("line_id", F.col("hit").alias("topic_hit"), F.col("verdict").alias("topic_verdict")), "line_id", "full")
    return both.where("not file_verdict <=> topic_verdict").select("line_id", "file_hit", "topic_hit", "file_verdict", "topic_verdict")


def consumer_group_leak_report(records: DataFrame, terms: list[str]) -> DataFrame:
    """Per topic partition: messages that a consumer knowing only its own bans would show although they are blocked.

    n_messages, n_blocked (by one consumer of all partitions), n_leaked and the number of
    authors with a leaked message.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    checked = checked_records(records).withColumn("valid", F.col("reason").isNull())
    rows = checked.select("partition", "valid", "user_name", arrival.alias("at"), (F.col("valid") & contains_any("text", terms)).alias("hit"))
    shared = attach_first_hit(rows, first_hits(rows, order="at", name="banned_at"), name="banned_at")
    alone = first_hits(rows, ("partition", "user_name"), "at", name="banned_here")
    both = attach_first_hit(shared, alone, ("partition", "user_name"), "banned_here")
    blocked = F.col("valid") & F.coalesce(F.col("at") >= F.col("banned_at"), F.lit(False))
    leaked = blocked & F.coalesce(F.col("at") < F.col("banned_here"), F.lit(True))
    # authors are counted after adding up their messages, so a busy one is a few rows
    authors = both.groupBy("partition", "user_name").agg(
        F.count(F.when(F.col("valid"), 1)).alias("n"), F.count(F.when(blocked, 1)).alias("blocked"), F.count(F.when(leaked, 1)).alias("leaked"))
    return authors.groupBy("partition").agg(
        F.sum("n").alias("n_messages"), F.sum("blocked").alias("n_blocked"), F.sum("leaked").alias("n_leaked"),
        F.count(F.when(F.col("leaked") > 0, 1)).alias("n_leaking_authors"))


def repeated_text_report(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Texts that several messages share, whatever their case, spacing and link targets.

    plain_text, n_messages, n_authors (null is one author), n_shown and first_seq. Rows equal
    in id, date, author and text are one message sent again; it counts at its least seq.
    """
    sent = messages.groupBy("msg_id", "date_text", "user_name", "text").agg(F.min("seq").alias("seq"))
    bans = first_hits(messages.select("seq", "user_name", contains_any("text", terms).alias("hit")))
    linked = F.regexp_replace(F.lower("text"), r"https?://[^\x09-\x0D\x20]*", "<link>")
    plain = F.trim(F.regexp_replace(linked, r"[\x09-\x0D\x20]+", " "))
    rows = attach_first_hit(sent.select("seq", "user_name", plain.alias("plain_text")).where("plain_text != ''"), bans)
    shown = F.count(F.when(F.expr("first_hit_seq is null or seq < first_hit_seq"), 1))
    # by author first, so that one busy author or one flood is a few rows
    authors = rows.groupBy("plain_text", "user_name").agg(F.count("*").alias("n"), shown.alias("shown"), F.min("seq").alias("seq"))
    return authors.groupBy("plain_text").agg(
        F.sum("n").alias("n_messages"), F.count("*").alias("n_authors"), F.sum("shown").alias("n_shown"), F.min("seq").alias("first_seq")).where("n_messages > 1")


def _in_word(letter: str) -> bool:
    return unicodedata.category(letter)[0] in "LN"


def stands_alone(text: str, terms: list[str]) -> Column:
    """True when some term occurs in the text without beginning or ending inside a word."""
    patterns = []
    for term in dict.fromkeys(term for term in terms if term is not None):
        quoted = "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        before = r"(?<![\p{L}\p{N}])" if term and _in_word(term[0]) else ""
        after = r"(?![\p{L}\p{N}])" if term and _in_word(term[-1]) else ""
        patterns.append(before + quoted + after)
    return F.coalesce(F.rlike(F.col(text), F.lit("|".join(patterns))), F.lit(False)) if patterns else F.lit(False)


def wrongful_ban_report(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Authors banned by a term inside a longer word: user_name, banned_at_seq, terms, fair_ban_seq, n_freed.

    ``fair_ban_seq`` is the first message in which a term stands alone, ``n_freed`` counts
    the messages from the ban up to it, or all from the ban on if there is none.
    """
    rows = messages.select("seq", "user_name", "text", contains_any("text", terms).alias("hit"), stands_alone("text", terms).alias("fair"))
    authors = rows.where("hit").groupBy(F.col("user_name").alias("author")).agg(
        F.min("seq").alias("banned_at_seq"), F.min(F.when(F.col("fair"), F.col("seq"))).alias("fair_ban_seq"))
    wronged = authors.where("fair_ban_seq is null or fair_ban_seq > banned_at_seq")
    freed = rows.join(wronged, F.col("user_name").eqNullSafe(F.col("author")) & F.expr("seq >= banned_at_seq and (fair_ban_seq is null or seq < fair_ban_seq)"))
    first = F.when(F.col("seq") == F.col("banned_at_seq"), matching_terms("text", terms))
    return freed.groupBy("user_name", "banned_at_seq", "fair_ban_seq").agg(F.first(first, ignorenulls=True).alias("terms"), F.count("*").alias("n_freed")).select(
        "user_name", "banned_at_seq", "terms", "fair_ban_seq", "n_freed")


WORD = r"[\p{L}\p{M}\p{N}]+"


def term_candidate_report(messages: DataFrame, terms: list[str]) -> DataFrame:
    """Words of offending messages that are not on the term list, as candidates for it.

    word, n_messages with it, n_hits (those that hold a term), n_authors of the hits (null
    is one author) and hit_share. A word is a run of letters, marks and digits; it counts
    once a message. Words that hold a term, or belong to one, are left out.
    """
    words = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word")
    # the text is matched before its words are listed, once a message and not once a word
    rows = messages.select("user_name", "text", contains_any("text", terms).alias("hit")).select("user_name", "hit", words)
    # only authors of hits are counted, so all other messages with a word are one row per task
    author = F.when(F.col("hit"), F.col("user_name")).alias("author")
    authors = rows.groupBy("word", "hit", author).agg(F.count("*").alias("n"))
    found = authors.groupBy("word").agg(
        F.sum("n").alias("n_messages"), F.sum(F.when(F.col("hit"), F.col("n"))).alias("n_hits"), F.count(F.when(F.col("hit"), 1)).alias("n_authors")).where("n_hits > 0")
    # an expression of literals alone, which Spark evaluates once while planning
    known = F.flatten(F.array(*[F.regexp_extract_all(F.lit(term), F.lit(WORD), F.lit(0)) for term in dict.fromkeys(terms) if term is not None]).cast("array<array<string>>"))
    return found.where(~contains_any("word", terms) & ~F.array_contains(known, F.col("word"))).withColumn("hit_share", F.col("n_hits") / F.col("n_messages"))


#: Percentiles of the latency report, in thousandths.
LATENCY_RANKS = {"p50_ms": 500, "p95_ms": 950, "p99_ms": 990, "p999_ms": 999}


def topic_latency_report(records: DataFrame) -> DataFrame:
    """Per UTC day of arrival: messages, mean, greatest and percentile latency from sending to the topic, in ms.

    Retries count once. A percentile is the least latency that so many of the day's do not
    exceed. Latencies get their rank from one distributed order of all days, so no task
    holds a whole day.
    """
    real = records.where(F.length("value") > 0).groupBy(F.sha2("value", 256)).agg(F.min_by("value", F.struct(*ARRIVAL_ORDER)).alias("value"), F.min("timestamp").alias("timestamp"))
    sent = sent_at(F.col("p.date"))
    rows = with_payload(real).select(F.to_date(F.date_trunc("day", "timestamp")).alias("day"), (F.unix_micros("timestamp") - F.unix_micros(sent)).alias("late"), "p.is_object")
    ranked = global_positions(rows.where("is_object and late is not null").select("day", "late"), ["day", "late"], "at")
    days = ranked.groupBy("day").agg(F.min("at").alias("first"), F.count("*").alias("n_messages"), F.sum("late").alias("total"), F.max("late").alias("most"))
    wanted = days.select("day", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.expr(f"first + (n_messages * {rank} + 999) div 1000 - 1").alias("at")) for name, rank in LATENCY_RANKS.items()])).alias("rank"))
    found = wanted.select("day", "rank.*").join(ranked.select("at", "late"), "at").groupBy("day").agg(
        *[F.max(F.when(F.col("name") == name, F.col("late") / 1000)).alias(name) for name in LATENCY_RANKS])
    return days.join(found, "day").select(
        "day", "n_messages", (F.col("total") / F.col("n_messages") / 1000).alias("avg_ms"), (F.col("most") / 1000).alias("max_ms"), *LATENCY_RANKS)
