"""Send dates written as ``Www Mmm dd HH:MM:SS ZZZ yyyy`` with zone PST or PDT."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# English day and month abbreviations and the two Pacific zone names.
DATE_TEXT_PATTERN = (
    r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (PST|PDT) ([0-9]{4})\z"
)
# UTC offsets of the zone names.
ZONE_OFFSETS = {"PST": "-08:00", "PDT": "-07:00"}


def _part(date_text: Column, group: int) -> Column:
    return F.regexp_extract(date_text, DATE_TEXT_PATTERN, group)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def send_day(date_text) -> Column:
    """The calendar date as written (no zone conversion); null when unparseable."""
    d = _col(date_text)
    matched = d.rlike(DATE_TEXT_PATTERN)
    ymd = F.concat_ws("-", _part(d, 6), _part(d, 2), _part(d, 3))
    return F.when(matched, F.try_to_date(ymd, "yyyy-MMM-dd"))


def sent_at(date_text) -> Column:
    """The send instant (zone converted to UTC); null when unparseable."""
    d = _col(date_text)
    matched = d.rlike(DATE_TEXT_PATTERN)
    zone = _part(d, 5)
    offset = F.when(zone == "PST", F.lit(ZONE_OFFSETS["PST"])).otherwise(
        F.lit(ZONE_OFFSETS["PDT"])
    )
    stamp = F.concat_ws(" ", _part(d, 6), _part(d, 2), _part(d, 3), _part(d, 4), offset)
    return F.when(
        matched, F.try_to_timestamp(stamp, F.lit("yyyy MMM dd HH:mm:ss XXX"))
    )
