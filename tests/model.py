"""A small sequential model of the moderation rules, in plain Python.

Tests compare the Spark jobs with it row by row. It processes messages one at
a time, the way a single consumer reading in arrival order would.
"""

from __future__ import annotations

import json

RED = "\u001b[31m"
RESET = "\u001b[0m"


def trim_edges(term: str) -> str:
    """Java's String.trim: strip code points U+0000-U+0020 at both ends."""
    start, end = 0, len(term)
    while start < end and ord(term[start]) <= 0x20:
        start += 1
    while end > start and ord(term[end - 1]) <= 0x20:
        end -= 1
    return term[start:end]


def normalized_terms(raw: list[str]) -> list[str]:
    return sorted({trim_edges(t) for t in raw})


def hit(text, terms) -> bool:
    return text is not None and any(t in text for t in terms)


def judge(rows, terms, key=lambda r: r["user_name"], order=lambda r: r["seq"], text=lambda r: r["text"]):
    """Verdict of every row, by a single pass in arrival order."""
    banned = set()
    out = {}
    for r in sorted(rows, key=order):
        k = key(r)
        h = hit(text(r), terms)
        if k in banned:
            v = "user_banned"
        elif h:
            v = "banned_word"
            banned.add(k)
        else:
            v = "ok"
        out[order(r)] = (v, h)
    return out


def _printed(value) -> str:
    return "null" if value is None else value


def transcript(verdict, date, user, text) -> str:
    p = _printed
    head = f"{p(date)} || {p(user)}: "
    if verdict == "banned_word":
        return f"{RED}{head}Message contains banned word{RESET}"
    if verdict == "user_banned":
        return f"{RED}{head}User Banned{RESET}"
    return head + p(text)


def decode_line(raw: bytes) -> str:
    s = raw.decode("utf-8", "replace")
    return s[:-1] if s.endswith("\r") else s


def naive_fields(line: str) -> list[str]:
    if not line:
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def csv_fields(line: str):
    """Fields split at commas outside quotes, or None when a quote is left open."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if quoted:
        return None
    fields.append("".join(cur))
    return fields


def unquote(f: str) -> str:
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def line_reason(line: str):
    if line == "":
        return "blank"
    fields = csv_fields(line)
    if fields is None:
        return "unbalanced_quotes"
    if len(fields) < 6:
        return "too_few_fields"
    return None


def as_int(text):
    try:
        return int(text.strip()) if text is not None else None
    except ValueError:
        return None


def parse_payload(raw):
    """(is_object, dict of the six keys as text) as the consumers read a payload."""
    if raw is None or len(raw) == 0:
        return False, {}
    text = raw.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return False, {}
    if not isinstance(obj, dict):
        return False, {}

    def as_text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    return True, {k: as_text(obj.get(k)) for k in ("target", "id", "date", "flag", "user", "text")}


def payload_reason(raw):
    if raw is None or len(raw) == 0:
        return "empty"
    ok, fields = parse_payload(raw)
    if not ok:
        return "not_json_object"
    if fields["text"] is None:
        return "null_text"
    return None
