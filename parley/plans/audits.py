"""Jobs that review moderation over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.operators import audits
from parley.plans.sql import FLAGGED_CTE, JUDGED_CTE, NORMALIZED_TERMS_CTE, with_ctes
from parley.sources.tables import load_terms, read_chat, read_lines, read_topic


def disguised_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq, term, user_name: spellings that the term list misses by case or spacing."""
    return audits.disguised_term_report(read_chat(spark, tables_dir), load_terms(spark, tables_dir))


DISGUISED_TERM_REPORT_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE,
    body=r"""SELECT m.seq, t.term, m.user_name
FROM chat_messages m
JOIN flagged f ON f.seq = m.seq AND NOT f.hit AND m.text IS NOT NULL
JOIN terms t ON contains(regexp_replace(lower(m.text), '[\x09-\x0D\x20]+', ' ', 'g'), regexp_replace(lower(t.term), '[\x09-\x0D\x20]+', ' ', 'g'))""",
)


def ban_evasion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banned authors and the look-alike handles that wrote after their ban."""
    return audits.ban_evasion_report(read_chat(spark, tables_dir), load_terms(spark, tables_dir))


BAN_EVASION_REPORT_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE, JUDGED_CTE,
    body=r"""SELECT b.user_name AS banned_user, l.user_name AS lookalike, b.seq AS banned_at_seq, count(*) AS n_after,
       count(*) FILTER (l.verdict = 'ok') AS n_shown, min(l.seq) AS first_after_seq
FROM judged b
JOIN judged l ON l.user_name <> b.user_name AND l.seq > b.seq
  AND lower(regexp_replace(l.user_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = lower(regexp_replace(b.user_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
WHERE b.verdict = 'banned_word'
GROUP BY ALL""",
)


def compare_job_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that the file job and the topic job judge differently."""
    return audits.compare_job_verdicts(
        read_lines(spark, tables_dir), load_terms(spark, tables_dir), load_terms(spark, tables_dir, normalized=False))


def consumer_group_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages that consumers with separate bans would let through."""
    return audits.consumer_group_leak_report(read_topic(spark, tables_dir), load_terms(spark, tables_dir, normalized=False))


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that are posted over and over, changing links aside."""
    return audits.repeated_text_report(read_chat(spark, tables_dir), load_terms(spark, tables_dir))


def wrongful_ban_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors banned only because a term lies inside a longer word."""
    return audits.wrongful_ban_report(read_chat(spark, tables_dir), load_terms(spark, tables_dir))


def term_candidate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that turn up in offending messages though they are not on the term list."""
    return audits.term_candidate_report(read_chat(spark, tables_dir), load_terms(spark, tables_dir))


TERM_CANDIDATE_REPORT_SQL = with_ctes(
    NORMALIZED_TERMS_CTE, FLAGGED_CTE,
    body=r"""SELECT w.word, count(*) AS n_messages, count(*) FILTER (w.hit) AS n_hits,
       count(DISTINCT w.user_name) FILTER (w.hit) + max(CASE WHEN w.hit AND w.user_name IS NULL THEN 1 ELSE 0 END) AS n_authors,
       count(*) FILTER (w.hit) / count(*) AS hit_share
FROM (SELECT m.user_name, f.hit, unnest(list_distinct(regexp_extract_all(m.text, '[\p{L}\p{M}\p{N}]+'))) AS word
      FROM chat_messages m JOIN flagged f ON f.seq = m.seq) w
WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE contains(w.word, t.term) OR list_contains(regexp_extract_all(t.term, '[\p{L}\p{M}\p{N}]+'), w.word))
GROUP BY w.word
HAVING count(*) FILTER (w.hit) > 0""",
)


def topic_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of arrival, how long messages took from sending to the topic."""
    return audits.topic_latency_report(read_topic(spark, tables_dir))
