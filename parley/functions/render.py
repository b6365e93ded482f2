"""Transcript lines and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from parley.schema import (
    ANSI_RED,
    ANSI_RESET,
    NOTICE_BANNED_WORD,
    NOTICE_USER_BANNED,
    TRANSCRIPT_SEPARATOR,
    VERDICT_BANNED_WORD,
    VERDICT_USER_BANNED,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _printed(c) -> Column:
    """A field as printed: null becomes the four letters ``null``."""
    return F.coalesce(_col(c), F.lit("null"))


def transcript_line(verdict, date_text, user_name, text, color: bool = True) -> Column:
    """``<date> || <user>: <text>``, or a red notice instead of blocked text."""
    head = F.concat(_printed(date_text), F.lit(TRANSCRIPT_SEPARATOR), _printed(user_name), F.lit(": "))
    red = F.lit(ANSI_RED if color else "")
    reset = F.lit(ANSI_RESET if color else "")
    v = _col(verdict)
    return (
        F.when(v == VERDICT_BANNED_WORD, F.concat(red, head, F.lit(NOTICE_BANNED_WORD), reset))
        .when(v == VERDICT_USER_BANNED, F.concat(red, head, F.lit(NOTICE_USER_BANNED), reset))
        .otherwise(F.concat(head, _printed(text)))
    )


def message_payload(
    target="target",
    msg_id="msg_id",
    date_text="date_text",
    flag="flag",
    user_name="user_name",
    text="text",
) -> Column:
    """A six-key JSON object; null columns are written as JSON null."""
    return F.to_json(
        F.struct(
            _col(target).alias("target"),
            _col(msg_id).alias("id"),
            _col(date_text).alias("date"),
            _col(flag).alias("flag"),
            _col(user_name).alias("user"),
            _col(text).alias("text"),
        ),
        {"ignoreNullFields": "false"},
    )
