"""Personal data in texts, found by anchors and read by small local parsers.

One Aho-Corasick pass over a text finds the characters and words that personal data
cannot do without: at-signs, plus signs, digits, URL schemes and cues such as
``password``. From each anchor a parser reads outwards as far as the syntax allows and
checks the result (number ranges, digit counts, check digits).
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.session import table_path

#: Kinds in the order in which spans are listed: email and internet addresses, payment
#: cards, telephone numbers, user parts of URLs, and passwords, tokens and keys.
KINDS = ("email", "ip", "card", "phone", "login", "secret")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/@:]+(?::[^\s/@]*)?)@")
_WORD_REST = re.compile(r"\w*")
_SECRET = re.compile(r"\"?\s{0,3}[=:]\s{0,3}[\"']?([^\s\"',;]{8,})")
_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for word in ("@", "+", "://", "AKIA", *"0123456789", *_CUES, *map(str.upper, _CUES), *map(str.capitalize, _CUES)):
        anchors.add_word(word, word)
    anchors.make_automaton()
    return anchors


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(number of the kind, start, end) of all personal data, by kind, then start.

    Spans of one kind never overlap: a parser does not read back into what it has
    already read, whether or not that passed its checks.
    """
    spans = []
    email = address = number = phone = secret = word = 0
    for last, anchor in anchors.iter(text):
        at = last + 1 - len(anchor)
        if anchor == "@":
            start = at
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                email = m.end()
                spans.append((0, start, email))
        elif anchor == "+":
            if at >= phone and (m := _PHONE.match(text, at)):
                phone = m.end()
                if 8 <= sum("0" <= x <= "9" for x in m[0]) <= 15:
                    spans.append((3, at, phone))
        elif "0" <= anchor <= "9":
            if at >= address:
                if m := _ADDRESS.match(text, at):
                    if all(len(x) <= 3 and int(x) <= 255 for x in (part.lstrip("0") or "0" for part in m[0].split("."))):
                        spans.append((1, at, m.end()))
                    address = m.end()
                else:
                    address = _DIGITS.match(text, at).end()
            if at >= number:
                m = _NUMBER.match(text, at)
                number = m.end() if m else at + 1
                if m and m.end() - at <= 37:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and _luhn(digits):
                        spans.append((2, at, number))
        elif anchor == "://":
            if m := _LOGIN.match(text, at):
                spans.append((4, *m.span(1)))
        elif at >= secret:
            if anchor == "AKIA":
                m, group = _KEY.match(text, at), 0
            elif last < word:  # the same word as at the cue before, which no secret follows
                continue
            else:
                word = _WORD_REST.match(text, last + 1).end()
                m, group = _SECRET.match(text, word), 1
            if m:
                secret = m.end()
                spans.append((5, *m.span(group)))
    return sorted(spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): kind, start and end in code points of all personal data.

    One row for each input row, repeated rows included; an empty list where there is
    none. A null text is empty. Texts are read whole.
    """
    def run(batches):
        anchors, names = _automaton(), pa.array(KINDS)
        for batch in batches:
            found = [find_spans(text, anchors) if text else [] for text in batch["text"].to_pylist()]
            flat = np.array([span for spans in found for span in spans], np.int32).reshape(-1, 3)
            spans = pa.StructArray.from_arrays([names.take(pa.array(flat[:, 0])), pa.array(flat[:, 1]), pa.array(flat[:, 2])], ["kind", "start", "end"])
            cuts = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(cuts), spans)], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def redact(documents: DataFrame, column: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind in brackets.

    Overlapping spans become one, named after the first. Null texts stay null; all
    other columns are unchanged.
    """
    @F.pandas_udf("string")
    def clean(texts):
        anchors = _automaton()

        def one(text):
            out, done = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in find_spans(text, anchors)):
                if start >= done:
                    out += [text[done:start], f"[{KINDS[kind]}]"]
                done = max(done, end)
            return "".join(out) + text[done:]

        return texts.map(one, na_action="ignore")

    return documents.withColumn(column, clean(F.col(column)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of the main kinds of personal data and where each piece stands."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    base = KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(_listed(F.filter("spans", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
