"""parley: chat moderation on Spark DataFrames and Structured Streaming.

Messages come from tables, raw CSV lines or message-topic records. Their text
is repaired, matched against a list of forbidden terms, and every author is
banned from their first offending message onward. Messages are routed to
accepted and banned outputs, rendered as a moderated transcript, and summarised
in reports. Batch and streaming jobs share every stateless step.

Subpackages:

* ``functions`` - column expressions (text repair, splitting, matching, dates,
  JSON payloads, transcript lines).
* ``sources`` / ``sinks`` - readers and writers for tables, lines, topics.
* ``operators`` - DataFrame-to-DataFrame building blocks (matching, bans,
  payload checks, ordering, reports, run statistics).
* ``plans`` - runnable jobs of ``(spark, tables_dir)`` composed from operators.
* ``streaming`` - stateful moderation and the streaming jobs.
"""

from parley.schema import (
    BANNED,
    ACCEPTED,
    VERDICT_OK,
    VERDICT_BANNED_WORD,
    VERDICT_USER_BANNED,
)

__all__ = [
    "BANNED",
    "ACCEPTED",
    "VERDICT_OK",
    "VERDICT_BANNED_WORD",
    "VERDICT_USER_BANNED",
]
