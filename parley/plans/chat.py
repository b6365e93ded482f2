"""Jobs over the chat table (``chat_messages``) and the term list (``ban_terms``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that also
write outputs take ``out_dir`` (default: a fresh folder under
``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parley.functions.render import transcript_line
from parley.operators import bans, matching, ordering, payloads, reports, versions
from parley.plans.sql import DAY_EXPR, FLAGGED_CTE, JUDGED_CTE, NORMALIZED_TERMS_CTE, SENT_AT_EXPR, with_ctes
from parley.plans.live import publish_messages
from parley.session import new_run_dir
from parley.sinks.files import guard_not_input, read_written, read_topic_files, write_ndjson, write_ordered_text
from parley.sources.tables import load_terms, read_chat, read_term_versions


def _chat_and_terms(spark: SparkSession, tables_dir: str):
    return read_chat(spark, tables_dir), load_terms(spark, tables_dir)


def _judged(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    chat, terms = _chat_and_terms(spark, tables_dir)
    return bans.moderate(chat.select("seq", "user_name", "text", *extra), terms)


# --- flags and term joins -----------------------------------------------------


def flag_term_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, hit, accepted: does the text contain a forbidden term?"""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return matching.flag_term_hit(chat.select("seq", "text"), terms).select("seq", "hit", "accepted")


FLAG_TERM_HIT_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE, body="SELECT seq, hit, NOT hit AS accepted FROM flagged"
)


def term_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, user_name, text of messages holding at least one term."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return matching.term_semi_join(chat.select("seq", "user_name", "text"), terms)


TERM_SEMI_JOIN_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE, body="SELECT seq, user_name, text FROM flagged WHERE hit"
)


def term_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, user_name, text of messages holding no term (null text included)."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return matching.term_anti_join(chat.select("seq", "user_name", "text"), terms)


TERM_ANTI_JOIN_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE, body="SELECT seq, user_name, text FROM flagged WHERE NOT hit"
)


def term_hit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, term for every message and distinct term found in it."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return matching.term_hit_pairs(chat.select("seq", "text"), terms).select("seq", "term")


TERM_HIT_PAIRS_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    body="SELECT m.seq, t.term FROM chat_messages m JOIN terms t ON contains(m.text, t.term)",
)


def term_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term, n_messages, n_authors; terms never found included with zeros."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return matching.term_hit_counts(spark, chat, terms)


TERM_HIT_COUNTS_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    body="""SELECT t.term,
       count(m.seq) AS n_messages,
       count(DISTINCT m.user_name) + max(CASE WHEN m.seq IS NOT NULL AND m.user_name IS NULL THEN 1 ELSE 0 END) AS n_authors
FROM terms t LEFT JOIN chat_messages m ON contains(m.text, t.term)
GROUP BY t.term""",
)


# --- bans and verdicts ----------------------------------------------------------


def banned_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_name, first_hit_seq, n_hits for every author who wrote a term."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return bans.banned_users(chat.select("seq", "user_name", "text"), terms)


BANNED_USERS_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    body="SELECT user_name, min(seq) AS first_hit_seq, count(*) AS n_hits FROM flagged WHERE hit GROUP BY user_name",
)


def banned_user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, user_name, was_banned: was the author banned before this message?"""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return bans.banned_user_lookup(chat.select("seq", "user_name", "text"), terms)


BANNED_USER_LOOKUP_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    JUDGED_CTE,
    body="SELECT seq, user_name, verdict = 'user_banned' AS was_banned FROM judged",
)


def moderate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, user_name, hit, verdict, route: ban-on-first-offence over the chat table."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return bans.moderate_batch(chat, terms)


MODERATE_BATCH_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE, JUDGED_CTE, body="SELECT seq, user_name, hit, verdict, route FROM judged"
)


def first_hit_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per banned author: first offending row and the sorted distinct terms in it."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    return bans.first_hit_terms(chat, terms)


FIRST_HIT_TERMS_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    """
firsts AS (
  SELECT * FROM flagged WHERE hit
  QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY seq) = 1
)""",
    body="""SELECT f.user_name, f.seq AS first_hit_seq, f.date_text, f.text,
       list_sort(list(DISTINCT t.term)) AS terms
FROM firsts f JOIN terms t ON contains(f.text, t.term)
GROUP BY f.user_name, f.seq, f.date_text, f.text""",
)


def replace_term_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, user_name, version, hit, verdict under versioned term lists."""
    chat = read_chat(spark, tables_dir)
    return versions.replace_term_list(chat, read_term_versions(spark, tables_dir))


REPLACE_TERM_LIST_SQL = r"""
WITH tagged AS (
  SELECT m.seq, m.user_name, m.text,
         (SELECT v.version FROM term_versions v WHERE v.from_seq <= m.seq ORDER BY v.from_seq DESC LIMIT 1) AS version
  FROM chat_messages m
),
flagged AS (
  SELECT t.*,
         coalesce((SELECT bool_or(contains(t.text, x.term))
                   FROM (SELECT unnest(v.terms) AS term FROM term_versions v WHERE v.version = t.version) x), false) AS hit
  FROM tagged t
)
SELECT seq, user_name, version, hit,
       CASE
         WHEN coalesce(bool_or(hit) OVER (PARTITION BY user_name, version ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) THEN 'user_banned'
         WHEN hit THEN 'banned_word'
         ELSE 'ok'
       END AS verdict
FROM flagged
"""


def term_version_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term-list version: messages caught and released compared with the list it replaced."""
    chat = read_chat(spark, tables_dir)
    return versions.term_version_impact(chat, read_term_versions(spark, tables_dir))


TERM_VERSION_IMPACT_SQL = r"""
WITH v AS (
  SELECT version, from_seq, terms,
         lag(terms) OVER (ORDER BY from_seq) AS prev_terms
  FROM term_versions
),
tagged AS (
  SELECT m.seq, m.text,
         (SELECT v.version FROM v WHERE v.from_seq <= m.seq ORDER BY v.from_seq DESC LIMIT 1) AS version
  FROM chat_messages m
),
flagged AS (
  SELECT t.version,
         coalesce((SELECT bool_or(contains(t.text, x.term))
                   FROM (SELECT unnest(v.terms) AS term FROM v WHERE v.version = t.version) x), false) AS now,
         coalesce((SELECT bool_or(contains(t.text, x.term))
                   FROM (SELECT unnest(v.prev_terms) AS term FROM v WHERE v.version = t.version) x), false) AS before
  FROM tagged t WHERE t.version IS NOT NULL
)
SELECT v.version, v.from_seq,
       count(f.version) AS n_messages,
       count(*) FILTER (WHERE f.now) AS n_hits,
       count(*) FILTER (WHERE f.before) AS n_hits_previous,
       count(*) FILTER (WHERE f.now AND NOT f.before) AS n_newly_hit,
       count(*) FILTER (WHERE f.before AND NOT f.now) AS n_released
FROM v LEFT JOIN flagged f ON f.version = v.version
GROUP BY v.version, v.from_seq
"""


# --- outputs ------------------------------------------------------------------------


def route_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """seq, route; writes accepted and banned messages to their own folders in one pass."""
    chat, terms = _chat_and_terms(spark, tables_dir)
    out = f"{out_dir or new_run_dir(spark, 'route_messages')}/routes"
    routed = matching.flag_term_hit(chat, terms).withColumn("route", matching.route_of("hit"))
    routed = routed.drop("hit", "accepted")
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return read_written(spark, out, routed).select("seq", F.col("route").cast("string").alias("route"))


ROUTE_MESSAGES_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE, JUDGED_CTE, body="SELECT seq, route FROM judged"
)


def render_transcript(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """seq, verdict, line; writes the transcript as text in seq order."""
    judged = _judged(spark, tables_dir, "date_text")
    lines = judged.select(
        "seq", "verdict", transcript_line("verdict", "date_text", "user_name", "text").alias("line")
    )
    out = f"{out_dir or new_run_dir(spark, 'render_transcript')}"
    lines.write.mode("overwrite").parquet(f"{out}/judged")
    written = spark.read.parquet(f"{out}/judged")
    write_ordered_text(written, "seq", "line", f"{out}/transcript")
    return written


RENDER_TRANSCRIPT_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    JUDGED_CTE,
    body=r"""SELECT seq, verdict,
       CASE verdict
         WHEN 'ok' THEN coalesce(date_text, 'null') || ' || ' || coalesce(user_name, 'null') || ': ' || coalesce(text, 'null')
         WHEN 'banned_word' THEN chr(27) || '[31m' || coalesce(date_text, 'null') || ' || ' || coalesce(user_name, 'null') || ': Message contains banned word' || chr(27) || '[0m'
         ELSE chr(27) || '[31m' || coalesce(date_text, 'null') || ' || ' || coalesce(user_name, 'null') || ': User Banned' || chr(27) || '[0m'
       END AS line
FROM judged""",
)


def head_messages(spark: SparkSession, tables_dir: str, n: int = -25, out_dir: str | None = None) -> DataFrame:
    """The first ``n`` chat rows by seq (all but the last ``-n`` when negative), written to a new path."""
    chat = read_chat(spark, tables_dir)
    out = f"{out_dir or new_run_dir(spark, 'head_messages')}/messages"
    ordering.head(chat, n).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


HEAD_MESSAGES_SQL = """
SELECT * FROM chat_messages
QUALIFY row_number() OVER (ORDER BY seq DESC) > 25
"""


def sink_ndjson(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the chat as newline-delimited JSON (nulls kept) and read it back."""
    chat = read_chat(spark, tables_dir)
    out = f"{out_dir or new_run_dir(spark, 'sink_ndjson')}/ndjson"
    record = chat.select(
        F.col("target"),
        F.col("msg_id").alias("id"),
        F.col("date_text").alias("date"),
        "flag",
        F.col("user_name").alias("user"),
        "text",
    )
    write_ndjson(record, out)
    schema = "target int, id bigint, date string, flag string, user string, text string"
    return spark.read.schema(schema).json(out)


SINK_NDJSON_SQL = (
    "SELECT target, msg_id AS id, date_text AS date, flag, user_name AS \"user\", text FROM chat_messages"
)


def publish_chat_to_topic(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, partitions: int | None = None
) -> DataFrame:
    """The producer: chat rows as keyed JSON topic records, ordered per author, in topic-shaped Parquet files."""
    out = f"{out_dir or new_run_dir(spark, 'publish_chat_to_topic')}/topic"
    publish_messages(read_chat(spark, tables_dir), folder=out, partitions=partitions)
    return read_topic_files(spark, out).select("seq", "key", "value", "topic")


def encode_messages_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, value: six-key JSON payload of every chat row."""
    return payloads.encode_messages_json(read_chat(spark, tables_dir))


def sanitize_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, text folded to Latin-1."""
    return payloads.sanitize_latin1(read_chat(spark, tables_dir))


SANITIZE_LATIN1_SQL = r"SELECT seq, regexp_replace(text, '[^\x{00}-\x{FF}]', '?', 'g') AS text FROM chat_messages"


# --- reports ------------------------------------------------------------------------


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """verdict, route, n_messages."""
    return reports.verdict_counts(_judged(spark, tables_dir))


VERDICT_COUNTS_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    JUDGED_CTE,
    body="SELECT verdict, route, count(*) AS n_messages FROM judged GROUP BY verdict, route",
)


def user_moderation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: n_messages, n_hits, n_ok, n_user_banned, first_hit_seq."""
    return reports.user_moderation_report(_judged(spark, tables_dir)).select(
        "user_name", "n_messages", "n_hits", "n_ok", "n_user_banned", "first_hit_seq"
    )


USER_MODERATION_REPORT_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    JUDGED_CTE,
    body="""SELECT user_name, count(*) AS n_messages,
       count(*) FILTER (WHERE hit) AS n_hits,
       count(*) FILTER (WHERE verdict = 'ok') AS n_ok,
       count(*) FILTER (WHERE verdict = 'user_banned') AS n_user_banned,
       min(seq) FILTER (WHERE hit) AS first_hit_seq
FROM judged GROUP BY user_name""",
)


def daily_moderation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """day, verdict, n_messages."""
    return reports.daily_moderation_counts(_judged(spark, tables_dir, "date_text"))


DAILY_MODERATION_COUNTS_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    JUDGED_CTE,
    body=f"SELECT {DAY_EXPR} AS day, verdict, count(*) AS n_messages FROM judged GROUP BY ALL",
)


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """day, authors, blocked_authors (HyperLogLog estimates, about 1% error)."""
    return reports.approx_distinct_authors(_judged(spark, tables_dir, "date_text"))


def approx_author_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """q, messages, max_messages: skew of messages per author."""
    return reports.approx_author_activity_quantiles(read_chat(spark, tables_dir))


def ban_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per banned author: first message, first hit, messages and seconds until the ban."""
    return reports.ban_latency_report(_judged(spark, tables_dir, "date_text"))


BAN_LATENCY_REPORT_SQL = with_ctes(
    NORMALIZED_TERMS_CTE,
    FLAGGED_CTE,
    JUDGED_CTE,
    f"""
timed AS (
  SELECT *, {SENT_AT_EXPR} AS sent_at FROM judged
),
firsts AS (
  SELECT user_name, seq AS first_seq, sent_at AS first_sent_at FROM timed
  QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY seq) = 1
),
bans AS (
  SELECT user_name, seq AS first_hit_seq, sent_at AS ban_sent_at FROM timed WHERE hit
  QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY seq) = 1
)""",
    body="""SELECT b.user_name, f.first_seq, b.first_hit_seq,
       (SELECT count(*) FROM timed t WHERE t.user_name IS NOT DISTINCT FROM b.user_name AND t.seq < b.first_hit_seq)
         AS messages_before_ban,
       f.first_sent_at, b.ban_sent_at,
       CAST(epoch(b.ban_sent_at) - epoch(f.first_sent_at) AS BIGINT) AS seconds_to_ban
FROM bans b JOIN firsts f ON f.user_name IS NOT DISTINCT FROM b.user_name""",
)


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, sent_at, lag_seconds for messages that arrived after later-sent ones."""
    return reports.late_message_report(read_chat(spark, tables_dir))


def merge_slice_into_ban_table(spark: SparkSession, stored: str | None, messages: DataFrame, terms: list[str], out: str) -> DataFrame:
    """Merge the bans found in a slice of chat into a stored ban table; writes and returns the merged table.

    Each author keeps the earliest first hit, so merging a slice again changes nothing. The
    merged table goes to ``out``; the stored one (none at first) stays as it is.
    """
    found = bans.banned_users(messages.select("seq", "user_name", "text"), terms).select("user_name", bans.FIRST_HIT)
    if stored:
        guard_not_input(spark, [out], stored)
        found = bans.merge_bans(spark.read.parquet(stored), found)
    found.write.mode("overwrite").parquet(out)
    return read_written(spark, out, found)
