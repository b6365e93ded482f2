"""Text repair and field splitting, as built-in column expressions.

Everything here stays inside the JVM (whole-stage codegen); no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java's String.trim removes these from both ends: every code point from
# U+0000 to U+0020 (space, tab, line breaks and other control characters).
_EDGE_CONTROLS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# One CSV field under "commas outside double quotes separate fields", behind its
# comma: a run of quoted chunks and unquoted characters. Possessive quantifiers keep the regex
# engine from recursing per character on very long texts.
CSV_FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++)*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(raw) -> Column:
    """Bytes to text, each maximal invalid UTF-8 subpart becoming U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def strip_one_cr(text) -> Column:
    """Remove one trailing carriage return (the CR of a CRLF line end)."""
    return F.regexp_replace(_col(text), r"\r\z", "")


def decode_line(raw) -> Column:
    """A raw file line as text: repaired UTF-8, one trailing CR removed."""
    return strip_one_cr(decode_utf8(raw))


def trim_edge_controls(text) -> Column:
    """Trim code points U+0000-U+0020 at both ends; inner white space stays.

    ``F.trim`` only removes spaces, so tabs and control characters would stay.
    """
    return F.regexp_replace(_col(text), _EDGE_CONTROLS, "")


def fold_latin1(text) -> Column:
    """Replace every code point above U+00FF with one '?'.

    The regex engine matches a supplementary character (such as an emoji) as
    one code point, so it yields a single '?'. Null stays null.
    """
    return F.regexp_replace(_col(text), r"[^\x00-\xFF]", "?")


# --- naive split: every comma separates, quotes are ordinary characters -----


def naive_fields(line) -> Column:
    """Split at every comma and drop trailing empty fields.

    Matches Java's ``String.split(",")``: quotes stay in the fields and trailing
    empty strings are discarded, so ``a,b,,`` has two fields and ``,,`` none. A line
    without a comma is one field, a blank line too.
    """
    stripped = F.regexp_replace(_col(line), r",+\z", "")
    return F.when((stripped == "") & (_col(line) != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def field(fields, position: int) -> Column:
    """1-based field of an array of fields; null when absent."""
    return F.get(_col(fields), position - 1)


# --- quote-aware split --------------------------------------------------------


def quote_count(line) -> Column:
    return F.length(_col(line)) - F.length(F.replace(_col(line), F.lit('"'), F.lit("")))


def quotes_balanced(line) -> Column:
    """True when every quoted field is closed (an even number of quotes)."""
    return (quote_count(line) % 2) == 0


def csv_fields(line) -> Column:
    """Raw fields of a line, split at commas outside double quotes.

    Only meaningful when ``quotes_balanced(line)``; each field keeps its quotes. A
    comma is put before the line so that the first field is found like all others,
    even when it is empty.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(CSV_FIELD_PATTERN), 1)


def unquote(raw_field) -> Column:
    """A CSV field's value: outer quotes removed, doubled quotes undone."""
    f = _col(raw_field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
