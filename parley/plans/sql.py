"""Reference SQL (DuckDB dialect) shared by the jobs' own tests.

Each job module keeps its reference query beside its code; these fragments
state the shared rules once: the normalised term list, the hit flag and the
ban-on-first-offence verdict, written as a window over earlier rows (the jobs
themselves use an aggregation and a join, so the two formulations check each
other).
"""

# ban_terms lines trimmed of U+0000-U+0020 at both ends, deduplicated.
NORMALIZED_TERMS_CTE = r"""
terms AS (
  SELECT DISTINCT regexp_replace(term, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
  FROM ban_terms
)"""

# Every chat row with its hit flag (null text never hits).
FLAGGED_CTE = r"""
flagged AS (
  SELECT m.*,
         coalesce((SELECT bool_or(contains(m.text, t.term)) FROM terms t), false) AS hit
  FROM chat_messages m
)"""

# Verdict: banned when any earlier row of the same author (null is one author) hit.
JUDGED_CTE = r"""
judged AS (
  SELECT f.*,
         CASE
           WHEN coalesce(bool_or(hit) OVER (PARTITION BY user_name ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
             THEN 'user_banned'
           WHEN hit THEN 'banned_word'
           ELSE 'ok'
         END AS verdict,
         CASE WHEN hit THEN 'banned' ELSE 'accepted' END AS route
  FROM flagged f
)"""

# Calendar day and UTC instant of 'Www Mmm dd HH:MM:SS ZZZ yyyy' (PST/PDT).
DATE_PARTS_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (PST|PDT) ([0-9]{4})$"
)
DAY_EXPR = (
    "try_strptime(regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 6) || ' ' || "
    "regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 2) || ' ' || "
    "regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 3), '%Y %b %d')::DATE"
)

SENT_AT_EXPR = (
    "try_strptime(regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 6) || ' ' || "
    "regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 2) || ' ' || "
    "regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 3) || ' ' || "
    "regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 4), '%Y %b %d %H:%M:%S') + "
    "CASE regexp_extract(date_text, '" + DATE_PARTS_PATTERN + "', 5) "
    "WHEN 'PST' THEN INTERVAL 8 HOUR ELSE INTERVAL 7 HOUR END"
)


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
